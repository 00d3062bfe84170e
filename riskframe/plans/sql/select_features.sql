SELECT app_id, serious_dlq_2y AS target, revolving_util, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90, real_estate_loans, late_60_89, dependents
FROM credit_applications
