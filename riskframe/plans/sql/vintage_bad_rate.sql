SELECT date_trunc('month', timezone('UTC', applied_at)) AS month, count(*)::BIGINT AS n,
       sum(CASE WHEN serious_dlq_2y = 1 THEN 1 ELSE 0 END)::BIGINT AS n_bad,
       sum(CASE WHEN serious_dlq_2y = 1 THEN 1 ELSE 0 END) / count(*) AS bad_rate
FROM (SELECT DISTINCT * FROM credit_applications)
GROUP BY 1
