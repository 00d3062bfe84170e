SELECT variable, sum(sq) AS sse FROM (
  SELECT variable, v, greatest(sum(pulse * pulse) - sum(pulse) * sum(pulse) / count(*), 0) AS sq
  FROM (
    UNPIVOT (
      SELECT pulse, surgery, age_code, rectal_temp, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein
      FROM (SELECT DISTINCT * FROM vet_exams)
    ) ON surgery, age_code, rectal_temp, resp_rate, extremity_temp, peripheral_pulse, mucous_membrane, capillary_refill, pain, peristalsis, abdominal_distension, tube_gas, reflux, reflux_ph, rectal_exam, abdomen, cell_volume, total_protein, abdomo_appearance, abdomo_protein INTO NAME variable VALUE v
  )
  GROUP BY variable, v
)
GROUP BY variable
