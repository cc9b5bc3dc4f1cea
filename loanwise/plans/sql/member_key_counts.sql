-- include: common
result AS (SELECT member_id, count(*) AS rows FROM keyed GROUP BY member_id)
SELECT * FROM result
