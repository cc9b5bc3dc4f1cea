-- include: common
result AS (SELECT * REPLACE (CAST(grade_pts AS DOUBLE) AS grade_pts) FROM fh)
SELECT * FROM result
