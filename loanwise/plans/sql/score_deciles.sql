-- include: common
vals AS (SELECT loan_score FROM loan_scores WHERE loan_score IS NOT NULL),
n AS (SELECT count(*) AS n FROM vals),
d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(1, 10)),
result AS (
  SELECT d.decile, CAST(min(v.loan_score) AS DOUBLE) AS boundary
  FROM d, n, vals v
  WHERE 10 * (SELECT count(*) FROM vals w WHERE w.loan_score <= v.loan_score) >= d.decile * n.n
  GROUP BY d.decile)
SELECT * FROM result
