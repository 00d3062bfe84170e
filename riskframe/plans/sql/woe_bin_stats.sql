WITH tr AS (
  SELECT app_id, serious_dlq_2y AS y,
         CAST(coalesce(revolving_util, -1) AS DOUBLE) AS revolving_util, CAST(coalesce(age, -1) AS DOUBLE) AS age,
         CAST(coalesce(late_30_59, -1) AS DOUBLE) AS late_30_59, CAST(coalesce(debt_ratio, -1) AS DOUBLE) AS debt_ratio,
         CAST(coalesce(monthly_income, -1) AS DOUBLE) AS monthly_income, CAST(coalesce(open_lines, -1) AS DOUBLE) AS open_lines,
         CAST(coalesce(late_90, -1) AS DOUBLE) AS late_90, CAST(coalesce(real_estate_loans, -1) AS DOUBLE) AS real_estate_loans,
         CAST(coalesce(late_60_89, -1) AS DOUBLE) AS late_60_89, CAST(coalesce(dependents, -1) AS DOUBLE) AS dependents
  FROM (SELECT DISTINCT * FROM credit_applications)
  WHERE ('0x' || substr(md5('split66:' || CAST(app_id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 30
), long AS (
  UNPIVOT (SELECT y, revolving_util, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90, real_estate_loans, late_60_89, dependents FROM tr) ON revolving_util, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90, real_estate_loans, late_60_89, dependents INTO NAME variable VALUE value
), nd AS (
  SELECT variable, count(DISTINCT value) AS nd FROM long GROUP BY variable
), qv AS (
  SELECT variable, unnest(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS q
  FROM long WHERE variable IN (SELECT variable FROM nd WHERE nd > 10) GROUP BY variable
), edges AS (
  SELECT DISTINCT qv.variable, (SELECT max(l.value) FROM long l WHERE l.variable = qv.variable AND l.value <= qv.q) AS e
  FROM qv
), qbins AS (
  SELECT l.variable, l.value, l.y,
         (SELECT count(*) FROM edges e WHERE e.variable = l.variable AND e.e < l.value) AS bin,
         (SELECT min(e.e) FROM edges e WHERE e.variable = l.variable AND e.e >= l.value) AS upper
  FROM long l WHERE l.variable IN (SELECT variable FROM nd WHERE nd > 10)
), dbins AS (
  SELECT l.variable, l.value, l.y, CAST(dense_rank() OVER (PARTITION BY l.variable ORDER BY l.value) - 1 AS BIGINT) AS bin,
         l.value AS upper
  FROM long l WHERE l.variable IN (SELECT variable FROM nd WHERE nd <= 10)
), allbins AS (
  SELECT * FROM qbins UNION ALL SELECT * FROM dbins
), b AS (
  SELECT variable, bin, min(value) AS min, max(value) AS max, count(*)::BIGINT AS total,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::BIGINT AS num_bad
  FROM allbins GROUP BY variable, bin
), t AS (
  SELECT *, sum(num_bad) OVER (PARTITION BY variable) AS bb, sum(total - num_bad) OVER (PARTITION BY variable) AS gg,
         sum(total) OVER (PARTITION BY variable) AS nn
  FROM b
), w AS (
  SELECT *, CASE WHEN num_bad > 0 AND total - num_bad > 0 THEN ln((num_bad / (total - num_bad)) / (bb / gg)) END AS woe FROM t
), iv AS (
  SELECT *, (num_bad / bb - (total - num_bad) / gg) * woe AS iv FROM w
)
SELECT variable, CAST(bin AS INTEGER) AS bin, min, max, total, num_bad, num_bad / total AS bad_rate, total / nn AS group_rate,
       woe, iv, sum(iv) OVER (PARTITION BY variable) AS iv_sum
FROM iv
