-- include: common
result AS (
  SELECT l.loan_status, count(*) AS pairs, count(*) FILTER (WHERE r.total_late_fee_received > 0) AS with_fee,
    CAST(sum(r.total_late_fee_received) AS DECIMAL(28,2)) AS fee_total
  FROM loans_clean l JOIN repayments_clean r ON l.loan_id = r.loan_id GROUP BY l.loan_status)
SELECT * FROM result
