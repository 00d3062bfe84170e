WITH tr AS (
  SELECT * FROM (SELECT DISTINCT * FROM vet_exams) WHERE ('0x' || substr(md5('colic:' || CAST(exam_id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 30
), long AS (
  UNPIVOT (SELECT surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein FROM tr) ON surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein INTO NAME variable VALUE v
), edges AS (
  SELECT variable, round(quantile_cont(v, 1.0 / 3), 6) AS e1, round(quantile_cont(v, 2.0 / 3), 6) AS e2
  FROM long GROUP BY variable HAVING count(DISTINCT v) > 3
), everyone AS (
  UNPIVOT (SELECT exam_id, surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein FROM (SELECT DISTINCT * FROM vet_exams)) ON surgery, age_code, rectal_temp, pulse, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein INTO NAME feature VALUE v
)
SELECT x.exam_id, x.feature,
       CASE WHEN e.variable IS NULL THEN x.v ELSE CAST(x.v > e.e1 AS DOUBLE) + CAST(x.v > e.e2 AS DOUBLE) END AS code
FROM everyone x LEFT JOIN edges e ON x.feature = e.variable
