WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC, batch_id DESC) AS rn FROM loan_extract) WHERE rn = 1)
SELECT grade, sub_grade, count(*) AS loans, sum(funded_amnt) AS funded_total, avg(int_rate) AS avg_int_rate,
  min(int_rate) AS min_int_rate, max(int_rate) AS max_int_rate
FROM latest GROUP BY grade, sub_grade
