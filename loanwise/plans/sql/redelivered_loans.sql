WITH ordered AS (
  SELECT id, batch_id, loan_status,
    row_number() OVER (PARTITION BY id ORDER BY extract_ts, batch_id) AS rn_first,
    row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC, batch_id DESC) AS rn_last,
    count(DISTINCT batch_id) OVER (PARTITION BY id) AS versions
  FROM loan_extract
)
SELECT f.id, f.versions, f.batch_id AS first_batch, l.batch_id AS last_batch,
  f.loan_status AS first_status, l.loan_status AS last_status
FROM ordered f JOIN ordered l ON f.id = l.id AND l.rn_last = 1
WHERE f.rn_first = 1 AND f.versions >= 2
