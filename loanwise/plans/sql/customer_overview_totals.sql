-- include: common
overview AS (
  SELECT c.member_id, c.address_state, l.loan_purpose, l.funded_amount, r.total_principal_received, d.delinq_amnt
  FROM customers_clean c
  LEFT JOIN loans_clean l ON l.member_id = c.member_id
  LEFT JOIN repayments_clean r ON r.loan_id = l.loan_id
  LEFT JOIN delinquencies_clean d ON d.member_id = c.member_id
  LEFT JOIN record_details_clean k ON k.member_id = c.member_id
)
SELECT address_state, loan_purpose, CAST(count(*) AS DECIMAL(38, 0)) AS overview_rows, count(DISTINCT member_id) AS members,
  sum(funded_amount) AS funded_total, sum(total_principal_received) AS principal_total, sum(delinq_amnt) AS delinquent_total
FROM overview GROUP BY ALL
