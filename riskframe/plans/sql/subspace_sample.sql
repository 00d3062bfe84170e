WITH ex AS (SELECT DISTINCT exam_id FROM vet_exams),
n AS (SELECT CAST(round(0.3 * count(*)) AS BIGINT) AS k FROM ex),
trees AS (SELECT CAST(range AS INTEGER) AS tree_id FROM range(20)),
rows AS (
  SELECT tree_id, exam_id FROM (
    SELECT t.tree_id, e.exam_id,
           row_number() OVER (PARTITION BY t.tree_id
             ORDER BY ('0x' || substr(md5('rows' || CAST(2000 + t.tree_id AS VARCHAR) || ':' || CAST(e.exam_id AS VARCHAR)), 1, 8))::UBIGINT, e.exam_id) AS rn
    FROM trees t, ex e
  ) WHERE rn <= (SELECT k FROM n)
),
names AS (SELECT unnest(['surgery', 'age_code', 'rectal_temp', 'pulse', 'resp_rate', 'extremity_temp', 'peripheral_pulse', 'mucous_membrane', 'capillary_refill', 'pain', 'peristalsis', 'abdominal_distension', 'tube_gas', 'reflux', 'reflux_ph', 'rectal_exam', 'abdomen', 'cell_volume', 'total_protein', 'abdomo_appearance', 'abdomo_protein']) AS feature),
feats AS (
  SELECT tree_id, feature FROM (
    SELECT t.tree_id, f.feature,
           row_number() OVER (PARTITION BY t.tree_id
             ORDER BY ('0x' || substr(md5('features' || CAST(1000 + t.tree_id AS VARCHAR) || ':' || f.feature), 1, 8))::UBIGINT, f.feature) AS rn
    FROM trees t, names f
  ) WHERE rn <= 5
)
SELECT tree_id, 'row' AS kind, exam_id, CAST(NULL AS VARCHAR) AS feature FROM rows
UNION ALL
SELECT tree_id, 'feature' AS kind, CAST(NULL AS BIGINT) AS exam_id, feature FROM feats
