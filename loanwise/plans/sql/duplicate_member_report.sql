-- include: common
result AS (SELECT member_id, count(*) AS total_cnt FROM keyed GROUP BY member_id HAVING count(*) > 1)
SELECT * FROM result ORDER BY total_cnt DESC, member_id
