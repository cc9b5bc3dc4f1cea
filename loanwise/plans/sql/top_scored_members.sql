-- include: common
result AS (
  SELECT CAST(row_number() OVER (ORDER BY loan_score DESC, member_id) AS INTEGER) AS position,
    member_id, loan_score, loan_final_grade
  FROM loan_scores WHERE loan_score IS NOT NULL)
SELECT * FROM result WHERE position <= 100
