-- include: common
result AS (
  SELECT address_state, count(*) AS members, CAST(avg(annual_income) AS DOUBLE) AS avg_income,
    max(annual_income) AS max_income
  FROM customers_final GROUP BY address_state)
SELECT * FROM result
