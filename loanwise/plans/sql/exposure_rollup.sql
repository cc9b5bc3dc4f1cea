WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC, batch_id DESC) AS rn FROM loan_extract) WHERE rn = 1)
SELECT 'state_grade' AS level, addr_state, grade, count(*) AS loans, sum(funded_amnt) AS funded_total
FROM latest GROUP BY addr_state, grade
UNION ALL
SELECT 'state', addr_state, NULL, count(*), sum(funded_amnt) FROM latest GROUP BY addr_state
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(funded_amnt) FROM latest
