-- include: common
result AS (SELECT avg_emp_length FROM emp_fill)
SELECT * FROM result
