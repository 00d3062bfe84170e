SELECT upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS branch_code,
       CAST(timezone('UTC', requested_at) AS DATE) AS day,
       count(DISTINCT request_id)::BIGINT AS n_requests, count(DISTINCT customer_ref)::BIGINT AS n_customers
FROM score_requests
GROUP BY 1, 2
