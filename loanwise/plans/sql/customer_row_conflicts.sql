-- include: common
g AS (
  SELECT member_id, count(*) AS rows,
    count(DISTINCT row(emp_title)) AS n1, count(DISTINCT row(emp_length)) AS n2,
    count(DISTINCT row(home_ownership)) AS n3, count(DISTINCT row(annual_income)) AS n4,
    count(DISTINCT row(address_state)) AS n5, count(DISTINCT row(address_zipcode)) AS n6,
    count(DISTINCT row(address_country)) AS n7, count(DISTINCT row(grade)) AS n8,
    count(DISTINCT row(sub_grade)) AS n9, count(DISTINCT row(verification_status)) AS n10,
    count(DISTINCT row(total_high_credit_limit)) AS n11, count(DISTINCT row(application_type)) AS n12,
    count(DISTINCT row(join_annual_income)) AS n13, count(DISTINCT row(verification_status_joint)) AS n14
  FROM customers_clean GROUP BY member_id HAVING count(*) > 1),
result AS (
  SELECT member_id, rows, list_filter([
    CASE WHEN n1 > 1 THEN 'emp_title' END, CASE WHEN n2 > 1 THEN 'emp_length' END,
    CASE WHEN n3 > 1 THEN 'home_ownership' END, CASE WHEN n4 > 1 THEN 'annual_income' END,
    CASE WHEN n5 > 1 THEN 'address_state' END, CASE WHEN n6 > 1 THEN 'address_zipcode' END,
    CASE WHEN n7 > 1 THEN 'address_country' END, CASE WHEN n8 > 1 THEN 'grade' END,
    CASE WHEN n9 > 1 THEN 'sub_grade' END, CASE WHEN n10 > 1 THEN 'verification_status' END,
    CASE WHEN n11 > 1 THEN 'total_high_credit_limit' END, CASE WHEN n12 > 1 THEN 'application_type' END,
    CASE WHEN n13 > 1 THEN 'join_annual_income' END, CASE WHEN n14 > 1 THEN 'verification_status_joint' END
  ], lambda x: x IS NOT NULL) AS differing_columns
  FROM g)
SELECT * FROM result
