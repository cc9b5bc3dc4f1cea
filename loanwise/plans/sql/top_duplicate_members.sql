-- include: common
result AS (SELECT member_id, count(*) AS total_cnt FROM keyed GROUP BY member_id HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY total_cnt DESC, member_id) AS INTEGER) AS rank, member_id, total_cnt
FROM result ORDER BY total_cnt DESC, member_id LIMIT 20
