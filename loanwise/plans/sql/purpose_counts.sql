-- include: common
result AS (SELECT loan_purpose, count(*) AS total FROM loans_clean GROUP BY loan_purpose)
SELECT * FROM result ORDER BY total DESC, loan_purpose
