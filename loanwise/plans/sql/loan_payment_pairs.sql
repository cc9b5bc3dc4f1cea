-- include: common
result AS (
  SELECT loan_id, member_id, funded_amount, monthly_installment, total_payment_received, last_payment_amount
  FROM pairs)
SELECT * FROM result
