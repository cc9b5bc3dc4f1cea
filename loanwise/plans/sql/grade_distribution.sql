-- include: common
result AS (
  SELECT loan_final_grade, count(*) AS members, avg(loan_score) AS avg_score FROM loan_scores GROUP BY loan_final_grade)
SELECT * FROM result
