-- include: common
result AS (SELECT member_id, loan_id, last_payment_pts, total_payment_pts FROM ph)
SELECT * FROM result
