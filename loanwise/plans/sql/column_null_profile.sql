WITH nulls AS (
  SELECT count(*) - count(COLUMNS(*)) FROM loan_extract
),
result AS (
  SELECT column_name, null_rows FROM nulls UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, (SELECT count(*) FROM loan_extract) AS total_rows
FROM result
