-- include: common
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY update_ts DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM status_updates)
  ) WHERE rn = 1 AND total_rec_prncp IS NOT NULL AND total_rec_int IS NOT NULL
    AND total_rec_late_fee IS NOT NULL AND total_pymnt IS NOT NULL AND last_pymnt_amnt IS NOT NULL
),
result AS (
  SELECT r.loan_id,
    CASE WHEN u.loan_id IS NULL THEN r.total_principal_received ELSE CAST(u.total_rec_prncp AS DECIMAL(18,2)) END
      AS total_principal_received,
    CASE WHEN u.loan_id IS NULL THEN r.total_interest_received ELSE CAST(u.total_rec_int AS DECIMAL(18,2)) END
      AS total_interest_received,
    CASE WHEN u.loan_id IS NULL THEN r.total_late_fee_received ELSE CAST(u.total_rec_late_fee AS DECIMAL(18,2)) END
      AS total_late_fee_received,
    CASE WHEN u.loan_id IS NULL THEN r.total_payment_received ELSE CAST(u.total_pymnt AS DECIMAL(18,2)) END
      AS total_payment_received,
    CASE WHEN u.loan_id IS NULL THEN r.last_payment_amount ELSE CAST(u.last_pymnt_amnt AS DECIMAL(18,2)) END
      AS last_payment_amount,
    CASE WHEN u.loan_id IS NULL THEN r.last_payment_date
         WHEN TRY_CAST(u.last_pymnt_d AS DOUBLE) = 0 THEN NULL ELSE u.last_pymnt_d END AS last_payment_date,
    CASE WHEN u.loan_id IS NULL THEN r.next_payment_date
         WHEN TRY_CAST(u.next_pymnt_d AS DOUBLE) = 0 THEN NULL ELSE u.next_pymnt_d END AS next_payment_date,
    r.ingest_date,
    u.update_ts AS updated_ts
  FROM repayments_clean r LEFT JOIN latest u ON u.loan_id = r.loan_id
)
SELECT * FROM result
