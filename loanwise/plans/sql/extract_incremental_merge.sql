SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn
  FROM loan_extract
) WHERE rn = 1
