-- include: common
c AS (SELECT member_id, count(*) AS n FROM customers_clean GROUP BY member_id),
d AS (SELECT member_id, count(*) AS n FROM delinquencies_clean GROUP BY member_id),
r AS (SELECT member_id, count(*) AS n FROM record_details_clean GROUP BY member_id),
result AS (
  SELECT b.member_id, coalesce(c.n, 0) AS customer_rows, coalesce(d.n, 0) AS delinquency_rows,
    coalesce(r.n, 0) AS record_rows, coalesce(c.n, 0) > 1 AS in_customers,
    coalesce(d.n, 0) > 1 AS in_delinquencies, coalesce(r.n, 0) > 1 AS in_records
  FROM bad_members b LEFT JOIN c ON c.member_id = b.member_id LEFT JOIN d ON d.member_id = b.member_id
  LEFT JOIN r ON r.member_id = b.member_id)
SELECT * FROM result
