-- include: common
n AS (SELECT count(*) AS c FROM loan_extract),
result AS (
  SELECT 'customers' AS entity, c AS row_count FROM n UNION ALL SELECT 'loans', c FROM n
  UNION ALL SELECT 'repayments', c FROM n UNION ALL SELECT 'defaulters', c FROM n)
SELECT * FROM result
