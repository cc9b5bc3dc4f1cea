-- include: common
result AS (
  SELECT member_id, list_filter([
    CASE WHEN last_payment_pts IS NULL THEN 'last_payment_pts' END,
    CASE WHEN total_payment_pts IS NULL THEN 'total_payment_pts' END,
    CASE WHEN delinq_pts IS NULL THEN 'delinq_pts' END,
    CASE WHEN public_records_pts IS NULL THEN 'public_records_pts' END,
    CASE WHEN public_bankruptcies_pts IS NULL THEN 'public_bankruptcies_pts' END,
    CASE WHEN enq_pts IS NULL THEN 'enq_pts' END,
    CASE WHEN loan_status_pts IS NULL THEN 'loan_status_pts' END,
    CASE WHEN home_pts IS NULL THEN 'home_pts' END,
    CASE WHEN credit_limit_pts IS NULL THEN 'credit_limit_pts' END,
    CASE WHEN grade_pts IS NULL THEN 'grade_pts' END], lambda x: x IS NOT NULL) AS null_columns
  FROM fh)
SELECT * FROM result WHERE len(null_columns) > 0
