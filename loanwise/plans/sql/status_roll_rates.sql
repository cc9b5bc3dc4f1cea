WITH d AS (
  SELECT DISTINCT loan_id, update_id, update_ts, loan_status FROM status_updates WHERE loan_status IS NOT NULL
),
flagged AS (
  SELECT *, lag(loan_status) OVER (PARTITION BY loan_id ORDER BY update_ts, update_id) AS prev FROM d
),
t AS (
  SELECT loan_id, prev AS from_status, loan_status AS to_status FROM flagged
  WHERE prev IS NOT NULL AND prev <> loan_status
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT loan_id) AS loans
FROM t GROUP BY from_status, to_status
