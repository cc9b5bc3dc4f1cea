-- include: common
result AS (SELECT id, member_id FROM keyed)
SELECT * FROM result
