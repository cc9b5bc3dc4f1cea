-- include: common
result AS (
  SELECT c.address_state, count(*) AS members, count(*) FILTER (WHERE s.loan_score IS NULL) AS null_scores,
    avg(s.loan_score) AS avg_score, min(s.loan_score) AS min_score, max(s.loan_score) AS max_score,
    count(*) FILTER (WHERE s.loan_final_grade = 'A') AS grade_a
  FROM loan_scores s JOIN customers_final c ON c.member_id = s.member_id
  GROUP BY c.address_state)
SELECT * FROM result
