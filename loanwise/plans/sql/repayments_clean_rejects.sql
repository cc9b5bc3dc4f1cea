-- include: common
reasons AS (
  SELECT id, batch_id,
    CASE WHEN total_rec_prncp IS NULL THEN 'total_rec_prncp' WHEN total_rec_int IS NULL THEN 'total_rec_int'
         WHEN total_rec_late_fee IS NULL THEN 'total_rec_late_fee' WHEN total_pymnt IS NULL THEN 'total_pymnt'
         WHEN last_pymnt_amnt IS NULL THEN 'last_pymnt_amnt' END AS missing
  FROM loan_extract),
result AS (
  SELECT id, batch_id, missing AS reason FROM reasons WHERE missing IS NOT NULL
  UNION ALL
  SELECT loan_id, batch_id, 'zero_total' FROM repay_fixed WHERE new_tot = 0)
SELECT * FROM result
