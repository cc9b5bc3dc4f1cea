WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC, batch_id DESC) AS rn FROM loan_extract) WHERE rn = 1),
flags AS (
  SELECT grade,
    (lower(loan_status) LIKE '%charged off%' OR lower(loan_status) = 'default') AS bad,
    lower(loan_status) LIKE '%fully paid%' AS paid
  FROM latest
)
SELECT grade, count(*) AS loans, count(*) FILTER (WHERE bad) AS bad_loans, count(*) FILTER (WHERE paid) AS paid_loans,
  CASE WHEN count(*) FILTER (WHERE bad) + count(*) FILTER (WHERE paid) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE bad)) / (count(*) FILTER (WHERE bad) + count(*) FILTER (WHERE paid)) END AS bad_rate
FROM flags GROUP BY grade
