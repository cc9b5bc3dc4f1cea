-- include: common
result AS (
  SELECT count(*) AS total_rows, count(DISTINCT member_id) AS distinct_members,
    (SELECT count(*) FROM (SELECT member_id FROM keyed GROUP BY member_id HAVING count(*) > 1)) AS repeated_members,
    count(DISTINCT id) AS distinct_loans
  FROM keyed)
SELECT * FROM result
