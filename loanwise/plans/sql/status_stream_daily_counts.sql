SELECT CAST(date_trunc('day', timezone('UTC', update_ts)) AS TIMESTAMP) AS day_start, loan_status,
  count(*) AS updates
FROM (SELECT DISTINCT update_id, update_ts, loan_status FROM status_updates)
GROUP BY ALL
