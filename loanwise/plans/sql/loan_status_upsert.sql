-- include: common
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY update_ts DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM status_updates)
  ) WHERE rn = 1 AND loan_status IS NOT NULL
),
result AS (
  SELECT l.loan_id, l.member_id, l.loan_amount, l.funded_amount, l.loan_term_years, l.interest_rate,
    l.monthly_installment, l.issue_date, coalesce(u.loan_status, l.loan_status) AS loan_status,
    l.loan_purpose, l.loan_title, l.ingest_date, u.update_ts AS status_updated_ts
  FROM loans_clean l LEFT JOIN latest u ON u.loan_id = l.loan_id
)
SELECT * FROM result
