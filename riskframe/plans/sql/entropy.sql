WITH s AS (
  SELECT DISTINCT screening_id, lower(regexp_replace(regexp_replace(age_band, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS age_band,
         lower(regexp_replace(regexp_replace(has_job, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS has_job,
         lower(regexp_replace(regexp_replace(owns_house, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS owns_house,
         coalesce(lower(regexp_replace(regexp_replace(credit_rating, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'missing') AS credit_rating,
         approved
  FROM loan_screenings
), long AS (
  UNPIVOT (SELECT age_band, has_job, owns_house, credit_rating, CAST(approved AS VARCHAR) AS approved FROM s)
  ON age_band, has_job, owns_house, credit_rating, approved INTO NAME column_name VALUE v
), c AS (
  SELECT column_name, v, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS t FROM long GROUP BY column_name, v
)
SELECT column_name, sum(-(n / t) * log2(n / t)) AS entropy FROM c GROUP BY column_name
