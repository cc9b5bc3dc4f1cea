WITH delivered AS (SELECT DISTINCT id AS loan_id, batch_id, extract_ts, loan_status AS extract_status FROM loan_extract),
known AS (
  SELECT d.loan_id, d.batch_id, u.loan_status, u.update_id, u.update_ts,
    row_number() OVER (PARTITION BY d.loan_id, d.batch_id ORDER BY u.update_ts DESC, u.update_id DESC) AS place
  FROM delivered d JOIN status_updates u ON u.loan_id = d.loan_id AND u.received_ts <= d.extract_ts
  WHERE u.loan_status IS NOT NULL
)
SELECT d.loan_id, d.batch_id, d.extract_ts, d.extract_status, k.loan_status AS servicer_status, k.update_id, k.update_ts,
  k.loan_status IS NOT NULL AND trim(lower(k.loan_status)) IS DISTINCT FROM trim(lower(d.extract_status)) AS outdated
FROM delivered d LEFT JOIN known k ON k.loan_id = d.loan_id AND k.batch_id = d.batch_id AND k.place = 1
