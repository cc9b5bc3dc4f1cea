SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY update_ts DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM status_updates)
) WHERE rn = 1
