-- include: common
result AS (
  SELECT s.member_id, c.address_state, s.loan_score,
    CAST(rank() OVER (PARTITION BY c.address_state ORDER BY s.loan_score DESC) AS INTEGER) AS state_rank,
    count(*) OVER (PARTITION BY c.address_state) AS members_in_state
  FROM loan_scores s JOIN customers_final c ON c.member_id = s.member_id
  WHERE s.loan_score IS NOT NULL)
SELECT * FROM result
