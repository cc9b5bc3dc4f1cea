SELECT DISTINCT update_id, loan_id, servicer, update_ts, received_ts,
  CAST(trunc((epoch_us(received_ts) - epoch_us(update_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM status_updates
WHERE epoch_us(received_ts) - epoch_us(update_ts) > CAST(259200 AS BIGINT) * 1000000
