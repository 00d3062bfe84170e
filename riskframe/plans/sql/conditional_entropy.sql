WITH s AS (
  SELECT DISTINCT screening_id, lower(regexp_replace(regexp_replace(age_band, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS age_band,
         lower(regexp_replace(regexp_replace(has_job, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS has_job,
         lower(regexp_replace(regexp_replace(owns_house, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS owns_house,
         coalesce(lower(regexp_replace(regexp_replace(credit_rating, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'missing') AS credit_rating,
         approved
  FROM loan_screenings
), long AS (
  UNPIVOT (SELECT age_band, has_job, owns_house, credit_rating, approved FROM s)
  ON age_band, has_job, owns_house, credit_rating INTO NAME variable VALUE v
), c AS (
  SELECT variable, v, approved, count(*) AS n FROM long GROUP BY variable, v, approved
), w AS (
  SELECT variable, v, n, sum(n) OVER (PARTITION BY variable, v) AS nv, sum(n) OVER (PARTITION BY variable) AS nt FROM c
)
SELECT variable, sum((nv / nt) * (-(n / nv) * log2(n / nv))) AS cond_entropy FROM w GROUP BY variable
