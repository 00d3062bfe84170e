WITH apps AS (
  SELECT *, upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS code
  FROM (SELECT DISTINCT * FROM credit_applications)
), known AS (
  SELECT DISTINCT upper(regexp_replace(branch_code, '^\s+|\s+$', '', 'g')) AS code FROM branches
), marked AS (
  SELECT apps.*,
         CASE WHEN apps.code IS NULL THEN 'no_branch'
              WHEN known.code IS NULL THEN 'unknown_branch'
              WHEN age < 18 THEN 'bad_age'
              WHEN late_30_59 IN (96, 98) OR late_60_89 IN (96, 98) OR late_90 IN (96, 98) THEN 'bureau_code'
         END AS reason
  FROM apps LEFT JOIN known ON apps.code = known.code
)
SELECT app_id, code AS branch_code, timezone('UTC', applied_at) AS applied_at, reason IS NULL AS is_valid, reason,
       received_at > applied_at + INTERVAL 30 DAY AS late_load
FROM marked
