WITH d AS (
  SELECT DISTINCT update_id, loan_id, update_ts, loan_status IS NULL AS no_status,
    total_rec_prncp IS NULL OR total_rec_int IS NULL OR total_rec_late_fee IS NULL
      OR total_pymnt IS NULL OR last_pymnt_amnt IS NULL AS no_figure,
    lower(regexp_replace(servicer, '^\s+|\s+$', '', 'g')) AS servicer
  FROM status_updates
),
sent AS (
  SELECT lower(regexp_replace(servicer, '^\s+|\s+$', '', 'g')) AS servicer, count(*) AS n
  FROM status_updates GROUP BY 1
),
flagged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM d o WHERE o.loan_id = d.loan_id AND o.update_ts = d.update_ts AND o.update_id <> d.update_id
  ) AS tied FROM d
)
SELECT f.servicer, any_value(s.n) AS "rows", count(*) AS updates,
  avg(CAST(no_status AS INT)) AS null_status_share, avg(CAST(no_figure AS INT)) AS null_figures_share,
  (any_value(s.n) - count(*)) / any_value(s.n) AS repeated_share, avg(CAST(tied AS INT)) AS tied_share
FROM flagged f JOIN sent s ON s.servicer = f.servicer GROUP BY f.servicer
