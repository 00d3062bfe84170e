WITH apps AS (SELECT DISTINCT * FROM credit_applications),
latest AS (
  SELECT app_id, field_name, new_value FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, field_name ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM app_corrections
  ) WHERE rn = 1
),
counts AS (SELECT app_id, count(*) AS n FROM app_corrections GROUP BY app_id)
SELECT a.app_id,
       CASE WHEN mi.app_id IS NOT NULL THEN mi.new_value ELSE a.monthly_income END AS monthly_income,
       CASE WHEN de.app_id IS NOT NULL THEN CAST(trunc(de.new_value) AS INTEGER) ELSE a.dependents END AS dependents,
       CASE WHEN dr.app_id IS NOT NULL THEN dr.new_value ELSE a.debt_ratio END AS debt_ratio,
       CASE WHEN ag.app_id IS NOT NULL THEN CAST(trunc(ag.new_value) AS INTEGER) ELSE a.age END AS age,
       coalesce(c.n, 0)::BIGINT AS n_corrections
FROM apps a
LEFT JOIN latest mi ON mi.app_id = a.app_id AND mi.field_name = 'monthly_income'
LEFT JOIN latest de ON de.app_id = a.app_id AND de.field_name = 'dependents'
LEFT JOIN latest dr ON dr.app_id = a.app_id AND dr.field_name = 'debt_ratio'
LEFT JOIN latest ag ON ag.app_id = a.app_id AND ag.field_name = 'age'
LEFT JOIN counts c ON c.app_id = a.app_id
