-- include: common
result AS (
  SELECT member_id, count(DISTINCT (emp_title, emp_length, home_ownership, annual_inc, zip_code, addr_state,
    grade, sub_grade, verification_status)) AS tuples, count(*) AS rows
  FROM keyed GROUP BY member_id)
SELECT * FROM result WHERE tuples >= 2
