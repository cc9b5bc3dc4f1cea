-- include: common
result AS (
  SELECT id, batch_id,
    CASE WHEN loan_amnt IS NULL THEN 'loan_amnt' WHEN funded_amnt IS NULL THEN 'funded_amnt'
         WHEN term IS NULL THEN 'term' WHEN int_rate IS NULL THEN 'int_rate'
         WHEN installment IS NULL THEN 'installment' WHEN issue_d IS NULL THEN 'issue_d'
         WHEN loan_status IS NULL THEN 'loan_status' WHEN purpose IS NULL THEN 'purpose' END AS missing_field
  FROM loan_extract)
SELECT * FROM result WHERE missing_field IS NOT NULL
