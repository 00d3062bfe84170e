SELECT column_name, count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (
  UNPIVOT (
    SELECT CAST(revolving_util AS DOUBLE) AS revolving_util, CAST(age AS DOUBLE) AS age,
           CAST(late_30_59 AS DOUBLE) AS late_30_59, CAST(debt_ratio AS DOUBLE) AS debt_ratio,
           CAST(monthly_income AS DOUBLE) AS monthly_income, CAST(open_lines AS DOUBLE) AS open_lines,
           CAST(late_90 AS DOUBLE) AS late_90, CAST(real_estate_loans AS DOUBLE) AS real_estate_loans,
           CAST(late_60_89 AS DOUBLE) AS late_60_89, CAST(dependents AS DOUBLE) AS dependents
    FROM (SELECT DISTINCT * FROM credit_applications)
  ) ON revolving_util, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90, real_estate_loans, late_60_89, dependents INTO NAME column_name VALUE value
)
GROUP BY column_name
