SELECT app_id,
       coalesce(revolving_util, -1) AS revolving_util, coalesce(age, -1) AS age,
       coalesce(late_30_59, -1) AS late_30_59, coalesce(debt_ratio, -1) AS debt_ratio,
       coalesce(monthly_income, -1) AS monthly_income, coalesce(open_lines, -1) AS open_lines,
       coalesce(late_90, -1) AS late_90, coalesce(real_estate_loans, -1) AS real_estate_loans,
       coalesce(late_60_89, -1) AS late_60_89, coalesce(dependents, -1) AS dependents
FROM (SELECT DISTINCT * FROM credit_applications)
