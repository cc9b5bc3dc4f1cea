-- include: common
result AS (
  SELECT member_id, last_payment_pts, total_payment_pts, delinq_pts, public_records_pts,
    public_bankruptcies_pts, enq_pts FROM dh)
SELECT * FROM result
