WITH apps AS (
  SELECT DISTINCT ON (app_id) * FROM credit_applications WHERE ('0x' || md5('split66:' || app_id)[1:8])::BIGINT % 100 >= 30
), named AS (
  SELECT serious_dlq_2y AS y, lower(regexp_replace(trim(purpose, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')) AS purpose, region, channel
  FROM apps a LEFT JOIN branches b ON upper(trim(a.branch_code, E' \t\n\r\f\x0B')) = upper(trim(b.branch_code, E' \t\n\r\f\x0B'))
), long AS (
  SELECT 'purpose' AS variable, purpose AS category, y FROM named
  UNION ALL SELECT 'region', region, y FROM named
  UNION ALL SELECT 'channel', channel, y FROM named
), filled AS (
  SELECT variable, coalesce(nullif(category, ''), 'missing') AS category, y FROM long
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY variable, category) AS n, count(*) OVER (PARTITION BY variable) AS rows FROM filled
), counts AS (
  SELECT variable, CASE WHEN n < 0.05 * rows THEN 'other' ELSE category END AS category, count(*) AS total, sum(y)::BIGINT AS num_bad
  FROM sized GROUP BY ALL
), shares AS (
  SELECT *, num_bad / sum(num_bad) OVER v AS b, (total - num_bad) / sum(total - num_bad) OVER v AS g FROM counts WINDOW v AS (PARTITION BY variable)
), evidence AS (
  SELECT *, CASE WHEN b > 0 AND g > 0 THEN ln(b / g) END AS woe FROM shares
)
SELECT variable, category, total, num_bad, woe, (b - g) * woe AS iv, sum((b - g) * woe) OVER (PARTITION BY variable) AS iv_sum FROM evidence
