-- include: common
result AS (
  SELECT loan_id, prn AS total_principal_received, intr AS total_interest_received,
    fee AS total_late_fee_received, new_tot AS repaired_total
  FROM repay_fixed WHERE tot = 0 AND prn <> 0 AND new_tot <> 0)
SELECT * FROM result
