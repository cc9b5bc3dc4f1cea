-- include: common
result AS (
  SELECT l.loan_id, l.member_id, l.funded_amount, r.total_principal_received,
    CAST(l.funded_amount - r.total_principal_received AS DECIMAL(18,2)) AS remaining_principal,
    CASE WHEN l.funded_amount = 0 THEN NULL
         ELSE CAST(r.total_principal_received AS DOUBLE) / CAST(l.funded_amount AS DOUBLE) END AS paid_ratio
  FROM loans_clean l JOIN repayments_clean r ON l.loan_id = r.loan_id)
SELECT * FROM result
