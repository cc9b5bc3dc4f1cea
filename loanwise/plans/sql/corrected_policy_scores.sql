-- include: common
cfh AS (
  SELECT member_id, last_payment_pts, total_payment_pts,
    CASE WHEN x_delinq = 0 THEN 800 WHEN x_delinq BETWEEN 1 AND 2 THEN 250
         WHEN x_delinq BETWEEN 3 AND 5 THEN 100 WHEN x_delinq > 5 OR x_delinq IS NULL THEN 0 END AS delinq_pts,
    public_records_pts, public_bankruptcies_pts, enq_pts, loan_status_pts, home_pts,
    CASE
      WHEN x_funded <= x_limit * 0.10 THEN 800
      WHEN x_funded <= x_limit * 0.20 THEN 650
      WHEN x_funded <= x_limit * 0.30 THEN 500
      WHEN x_funded <= x_limit * 0.50 THEN 250
      WHEN x_funded <= x_limit * 0.70 THEN 100
      ELSE 0 END AS credit_limit_pts,
    grade_pts
  FROM fh_full
),
cscores AS (
  SELECT member_id,
    CAST(last_payment_pts + total_payment_pts AS DECIMAL(18,4)) * 0.20 AS pay,
    CAST(delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts AS DECIMAL(18,4)) * 0.45 AS dflt,
    CAST(loan_status_pts + home_pts + credit_limit_pts + grade_pts AS DECIMAL(18,4)) * 0.35 AS fin
  FROM cfh
),
corrected AS (
  SELECT member_id, CAST(pay AS DOUBLE) AS payment_history_pts, CAST(dflt AS DOUBLE) AS defaulters_history_pts,
    CAST(fin AS DOUBLE) AS financial_health_pts, CAST(pay + dflt + fin AS DOUBLE) AS loan_score,
    CASE WHEN pay + dflt + fin > 2500 THEN 'A' WHEN pay + dflt + fin > 2000 THEN 'B'
         WHEN pay + dflt + fin > 1500 THEN 'C' WHEN pay + dflt + fin > 1000 THEN 'D'
         WHEN pay + dflt + fin > 750 THEN 'E' WHEN pay + dflt + fin <= 750 THEN 'F' END AS loan_final_grade
  FROM cscores
)
SELECT * FROM corrected
