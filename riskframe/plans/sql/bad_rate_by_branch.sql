WITH apps AS (
  SELECT upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS branch_code, serious_dlq_2y
  FROM (SELECT DISTINCT * FROM credit_applications)
), ref AS (
  SELECT upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS branch_code, region, channel FROM branches
), per AS (
  SELECT branch_code, count(*)::BIGINT AS n, sum(CASE WHEN serious_dlq_2y = 1 THEN 1 ELSE 0 END)::BIGINT AS n_bad
  FROM apps GROUP BY branch_code
)
SELECT per.branch_code, ref.region, ref.channel, n, n_bad, n_bad / n AS bad_rate
FROM per LEFT JOIN ref ON per.branch_code = ref.branch_code
