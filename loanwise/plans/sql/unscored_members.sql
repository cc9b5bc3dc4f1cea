-- include: common
universe AS (
  SELECT DISTINCT member_id FROM keyed
  WHERE member_id NOT IN (SELECT member_id FROM bad_members)
    AND member_id NOT IN (SELECT member_id FROM loan_scores)),
result AS (
  SELECT member_id,
    CASE WHEN member_id NOT IN (SELECT member_id FROM pairs) THEN 'no_payment'
         WHEN member_id NOT IN (SELECT member_id FROM delinquencies_final) THEN 'no_delinquency'
         WHEN member_id NOT IN (SELECT member_id FROM customers_final) THEN 'no_customer' END AS reason
  FROM universe)
SELECT * FROM result
