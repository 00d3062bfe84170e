SELECT upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS branch_code,
       date_trunc('month', timezone('UTC', applied_at)) AS month,
       count(*)::BIGINT AS n_apps, sum(CASE WHEN serious_dlq_2y = 1 THEN 1 ELSE 0 END)::BIGINT AS n_bad
FROM (SELECT DISTINCT * FROM credit_applications)
GROUP BY 1, 2
