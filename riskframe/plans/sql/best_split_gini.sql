WITH tr AS (
  SELECT * FROM (SELECT DISTINCT * FROM vet_exams) WHERE ('0x' || substr(md5('colic:' || CAST(exam_id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 30
), long AS (
  UNPIVOT (SELECT CAST(outcome = 1 AS INTEGER) AS y, surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein FROM tr) ON surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein INTO NAME variable VALUE v
), h AS (
  SELECT variable, v, count(*) AS n, sum(y) AS s1 FROM long GROUP BY variable, v
), cum AS (
  SELECT variable, v,
         sum(n) OVER w AS ln, sum(s1) OVER w AS l1,
         sum(n) OVER (PARTITION BY variable) AS tn, sum(s1) OVER (PARTITION BY variable) AS t1,
         max(v) OVER (PARTITION BY variable) AS vmax
  FROM h WINDOW w AS (PARTITION BY variable ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT variable, v,
         (ln * (2 * (l1 / ln) * (1 - l1 / ln)) + (tn - ln) * (2 * ((t1 - l1) / (tn - ln)) * (1 - (t1 - l1) / (tn - ln)))) / tn AS g
  FROM cum WHERE v < vmax
), best AS (
  SELECT variable, v AS threshold, g AS gini FROM (
    SELECT *, row_number() OVER (PARTITION BY variable ORDER BY round(g, 9), v) AS rn FROM c
  ) WHERE rn = 1
)
SELECT variable, threshold, gini FROM best
