WITH d AS (
  SELECT DISTINCT loan_id, update_id, update_ts, loan_status FROM status_updates WHERE loan_status IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN lag(loan_status) OVER w = loan_status THEN 0 ELSE 1 END AS s
  FROM d WINDOW w AS (PARTITION BY loan_id ORDER BY update_ts, update_id)
),
numbered AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY loan_id ORDER BY update_ts, update_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version_no
  FROM flagged
),
versions AS (
  SELECT loan_id, version_no, arg_min(loan_status, (update_ts, update_id)) AS loan_status,
    min(update_ts) AS valid_from, count(*) AS updates
  FROM numbered GROUP BY loan_id, version_no
)
SELECT loan_id, version_no, loan_status, valid_from,
  lead(valid_from) OVER (PARTITION BY loan_id ORDER BY version_no) AS valid_to,
  lead(version_no) OVER (PARTITION BY loan_id ORDER BY version_no) IS NULL AS is_current,
  updates
FROM versions
