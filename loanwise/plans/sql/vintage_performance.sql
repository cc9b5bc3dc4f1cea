WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC, batch_id DESC) AS rn FROM loan_extract) WHERE rn = 1),
parsed AS (
  SELECT funded_amnt,
    CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
      THEN CAST(right(issue_d, 4) AS INTEGER) END AS issue_year,
    CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
      THEN CAST(month(strptime(issue_d, '%b-%Y')) AS INTEGER) END AS issue_month,
    (lower(loan_status) LIKE '%charged off%' OR lower(loan_status) = 'default') AS bad,
    lower(loan_status) LIKE '%fully paid%' AS paid
  FROM latest
)
SELECT issue_year, issue_month, count(*) AS loans, sum(funded_amnt) AS funded_total,
  count(*) FILTER (WHERE bad) AS bad_loans, count(*) FILTER (WHERE paid) AS paid_loans
FROM parsed GROUP BY issue_year, issue_month
