SELECT DISTINCT update_id, loan_id, update_ts, servicer FROM status_updates
WHERE loan_id NOT IN (SELECT id FROM loan_extract)
