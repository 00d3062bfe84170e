WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM raw_lines WHERE file_name LIKE '%.tsv'
), p AS (
  SELECT file_name, line_no, string_split(t, chr(9)) AS f,
         t != '' AND len(string_split(t, chr(9))) = 22
           AND len(list_filter(string_split(t, chr(9)),
                 lambda x: NOT (x = '?' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))) = 0 AS ok
  FROM l
)
SELECT file_name, line_no, NOT ok AS is_bad, CASE WHEN ok AND f[1] != '?' THEN CAST(f[1] AS DOUBLE) END AS surgery, CASE WHEN ok AND f[2] != '?' THEN CAST(f[2] AS DOUBLE) END AS age_code, CASE WHEN ok AND f[3] != '?' THEN CAST(f[3] AS DOUBLE) END AS rectal_temp, CASE WHEN ok AND f[4] != '?' THEN CAST(f[4] AS DOUBLE) END AS pulse, CASE WHEN ok AND f[5] != '?' THEN CAST(f[5] AS DOUBLE) END AS resp_rate, CASE WHEN ok AND f[6] != '?' THEN CAST(f[6] AS DOUBLE) END AS extremity_temp, CASE WHEN ok AND f[7] != '?' THEN CAST(f[7] AS DOUBLE) END AS peripheral_pulse, CASE WHEN ok AND f[8] != '?' THEN CAST(f[8] AS DOUBLE) END AS mucous_membrane, CASE WHEN ok AND f[9] != '?' THEN CAST(f[9] AS DOUBLE) END AS capillary_refill, CASE WHEN ok AND f[10] != '?' THEN CAST(f[10] AS DOUBLE) END AS pain, CASE WHEN ok AND f[11] != '?' THEN CAST(f[11] AS DOUBLE) END AS peristalsis, CASE WHEN ok AND f[12] != '?' THEN CAST(f[12] AS DOUBLE) END AS abdominal_distension, CASE WHEN ok AND f[13] != '?' THEN CAST(f[13] AS DOUBLE) END AS tube_gas, CASE WHEN ok AND f[14] != '?' THEN CAST(f[14] AS DOUBLE) END AS reflux, CASE WHEN ok AND f[15] != '?' THEN CAST(f[15] AS DOUBLE) END AS reflux_ph, CASE WHEN ok AND f[16] != '?' THEN CAST(f[16] AS DOUBLE) END AS rectal_exam, CASE WHEN ok AND f[17] != '?' THEN CAST(f[17] AS DOUBLE) END AS abdomen, CASE WHEN ok AND f[18] != '?' THEN CAST(f[18] AS DOUBLE) END AS cell_volume, CASE WHEN ok AND f[19] != '?' THEN CAST(f[19] AS DOUBLE) END AS total_protein, CASE WHEN ok AND f[20] != '?' THEN CAST(f[20] AS DOUBLE) END AS abdomo_appearance, CASE WHEN ok AND f[21] != '?' THEN CAST(f[21] AS DOUBLE) END AS abdomo_protein,
       CASE WHEN ok AND f[22] != '?' THEN CAST(trunc(CAST(f[22] AS DOUBLE)) AS INTEGER) END AS y
FROM p
