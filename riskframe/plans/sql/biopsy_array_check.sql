SELECT sample_id, reason IS NULL AS is_valid, reason FROM (
  SELECT sample_id,
         CASE WHEN len(features) != 30 THEN 'wrong_length'
              WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_value'
              WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan_value'
         END AS reason
  FROM biopsy_features
)
