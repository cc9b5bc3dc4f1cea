WITH d AS (
  SELECT DISTINCT * FROM status_updates
),
lags AS (
  SELECT lower(regexp_replace(servicer, '^\s+|\s+$', '', 'g')) AS servicer,
    epoch_us(received_ts) - epoch_us(update_ts) AS lag_us,
    loan_id IN (SELECT id FROM loan_extract) AS known
  FROM d
)
SELECT servicer, count(*) AS updates,
  count(*) FILTER (WHERE lag_us > CAST(259200 AS BIGINT) * 1000000) AS late_updates,
  max(CAST(trunc(lag_us / 1000000) AS BIGINT)) AS max_lag_seconds,
  count(*) FILTER (WHERE NOT known) AS orphan_updates
FROM lags GROUP BY servicer
