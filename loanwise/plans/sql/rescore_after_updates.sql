-- include: common
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY update_ts DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM status_updates)
  ) WHERE rn = 1
),
loans_merged AS (
  SELECT l.loan_id, l.member_id, l.loan_amount, l.funded_amount, l.loan_term_years, l.interest_rate,
    l.monthly_installment, l.issue_date, coalesce(u.loan_status, l.loan_status) AS loan_status,
    l.loan_purpose, l.loan_title, l.ingest_date
  FROM loans_clean l LEFT JOIN (SELECT * FROM latest WHERE loan_status IS NOT NULL) u ON u.loan_id = l.loan_id
),
applicable AS (
  SELECT * FROM latest
  WHERE total_rec_prncp IS NOT NULL AND total_rec_int IS NOT NULL AND total_rec_late_fee IS NOT NULL
    AND total_pymnt IS NOT NULL AND last_pymnt_amnt IS NOT NULL
),
repayments_merged AS (
  SELECT r.loan_id,
    CASE WHEN u.loan_id IS NULL THEN r.total_payment_received ELSE CAST(u.total_pymnt AS DECIMAL(18,2)) END
      AS total_payment_received,
    CASE WHEN u.loan_id IS NULL THEN r.last_payment_amount ELSE CAST(u.last_pymnt_amnt AS DECIMAL(18,2)) END
      AS last_payment_amount
  FROM repayments_clean r LEFT JOIN applicable u ON u.loan_id = r.loan_id
),
pairs_u AS (
  SELECT l.loan_id, l.member_id, l.funded_amount, l.monthly_installment,
    r.total_payment_received, r.last_payment_amount, l.loan_status
  FROM repayments_merged r JOIN loans_merged l ON l.loan_id = r.loan_id
  WHERE l.member_id NOT IN (SELECT member_id FROM bad_members)
),
ph_u AS (
  SELECT member_id, loan_id, funded_amount, loan_status,
    CASE
      WHEN last_payment_amount < monthly_installment * 0.5 THEN 100
      WHEN last_payment_amount < monthly_installment THEN 100
      WHEN last_payment_amount = monthly_installment THEN 500
      WHEN last_payment_amount <= monthly_installment * 1.5 THEN 650
      WHEN last_payment_amount > monthly_installment * 1.5 THEN 800
      ELSE 0 END AS last_payment_pts,
    CASE
      WHEN total_payment_received >= funded_amount * 0.5 THEN 650
      WHEN total_payment_received > 0 THEN 500
      WHEN total_payment_received = 0 OR total_payment_received IS NULL THEN 0
    END AS total_payment_pts
  FROM pairs_u
),
dh_u AS (
  SELECT p.*,
    d.delinq_2yrs, r.pub_rec, r.pub_rec_bankruptcies, r.inq_last_6mths,
    CASE WHEN d.delinq_2yrs = 0 THEN 800 WHEN d.delinq_2yrs BETWEEN 1 AND 2 THEN 250
         WHEN d.delinq_2yrs BETWEEN 3 AND 5 THEN 100 WHEN d.delinq_2yrs > 5 OR d.delinq_2yrs IS NULL THEN 750 END
      AS delinq_pts,
    CASE WHEN r.pub_rec = 0 THEN 800 WHEN r.pub_rec BETWEEN 1 AND 2 THEN 250
         WHEN r.pub_rec BETWEEN 3 AND 5 THEN 100 WHEN r.pub_rec > 5 OR r.pub_rec IS NULL THEN 100 END
      AS public_records_pts,
    CASE WHEN r.pub_rec_bankruptcies = 0 THEN 800 WHEN r.pub_rec_bankruptcies BETWEEN 1 AND 2 THEN 250
         WHEN r.pub_rec_bankruptcies BETWEEN 3 AND 5 THEN 100
         WHEN r.pub_rec_bankruptcies > 5 OR r.pub_rec_bankruptcies IS NULL THEN 100 END
      AS public_bankruptcies_pts,
    CASE WHEN r.inq_last_6mths = 0 THEN 800 WHEN r.inq_last_6mths BETWEEN 1 AND 2 THEN 250
         WHEN r.inq_last_6mths BETWEEN 3 AND 5 THEN 100 WHEN r.inq_last_6mths > 5 OR r.inq_last_6mths IS NULL THEN 0 END
      AS enq_pts
  FROM ph_u p
  JOIN record_details_final r ON r.member_id = p.member_id
  JOIN delinquencies_final d ON d.member_id = p.member_id
),
fh_full_u AS (
  SELECT l.funded_amount AS x_funded, c.total_high_credit_limit AS x_limit, h.delinq_2yrs AS x_delinq,
    h.member_id, h.last_payment_pts, h.total_payment_pts, h.delinq_pts, h.public_records_pts,
    h.public_bankruptcies_pts, h.enq_pts,
    CASE
      WHEN lower(l.loan_status) LIKE '%fully paid%' THEN 800
      WHEN lower(l.loan_status) LIKE '%current%' THEN 500
      WHEN lower(l.loan_status) LIKE '%in grace period%' THEN 250
      WHEN lower(l.loan_status) LIKE '%late (16-30 days)%' OR lower(l.loan_status) LIKE '%late (31-120 days)%' THEN 100
      ELSE 0 END AS loan_status_pts,
    CASE
      WHEN lower(c.home_ownership) LIKE '%own' THEN 800
      WHEN lower(c.home_ownership) LIKE '%rent' THEN 500
      WHEN lower(c.home_ownership) LIKE '%mortgage' THEN 250
      WHEN lower(c.home_ownership) LIKE '%any' OR c.home_ownership IS NULL THEN 100
    END AS home_pts,
    CASE
      WHEN l.funded_amount <= c.total_high_credit_limit * 0.10 THEN 800
      WHEN l.funded_amount <= c.total_high_credit_limit * 0.20 THEN 650
      WHEN l.funded_amount <= c.total_high_credit_limit * 0.30 THEN 500
      WHEN l.funded_amount <= c.total_high_credit_limit * 0.50 THEN 0
      WHEN l.funded_amount <= c.total_high_credit_limit * 0.70 THEN 100
      ELSE 0 END AS credit_limit_pts,
    CASE
      WHEN c.grade IN ('A', 'B', 'C', 'D', 'E') AND c.sub_grade IN
           (c.grade || '1', c.grade || '2', c.grade || '3', c.grade || '4', c.grade || '5')
      THEN CAST((CASE c.grade WHEN 'A' THEN 800 WHEN 'B' THEN 650 WHEN 'C' THEN 500 WHEN 'D' THEN 250 ELSE 100 END)
           * (CASE right(c.sub_grade, 1) WHEN '1' THEN 1.00 WHEN '2' THEN 0.95 WHEN '3' THEN 0.90
                WHEN '4' THEN 0.85 ELSE 0.80 END) AS DECIMAL(18,2))
      WHEN c.grade IN ('F', 'G') THEN CAST(0 AS DECIMAL(18,2))
    END AS grade_pts
  FROM dh_u h
  JOIN loans_merged l ON l.member_id = h.member_id
  JOIN customers_final c ON c.member_id = h.member_id
),
fh_u AS (SELECT * EXCLUDE (x_funded, x_limit, x_delinq) FROM fh_full_u),
scores_u AS (
  SELECT member_id,
    CAST(last_payment_pts + total_payment_pts AS DECIMAL(18,4)) * 0.20 AS pay,
    CAST(delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts AS DECIMAL(18,4)) * 0.45 AS dflt,
    CAST(loan_status_pts + home_pts + credit_limit_pts + grade_pts AS DECIMAL(18,4)) * 0.35 AS fin
  FROM fh_u
),
loan_scores_u AS (
  SELECT member_id,
    CAST(pay AS DOUBLE) AS payment_history_pts,
    CAST(dflt AS DOUBLE) AS defaulters_history_pts,
    CAST(fin AS DOUBLE) AS financial_health_pts,
    CAST(pay + dflt + fin AS DOUBLE) AS loan_score,
    CASE
      WHEN pay + dflt + fin > 2500 THEN 'A'
      WHEN pay + dflt + fin > 2000 THEN 'B'
      WHEN pay + dflt + fin > 1500 THEN 'C'
      WHEN pay + dflt + fin > 1000 THEN 'D'
      WHEN pay + dflt + fin > 750 THEN 'E'
      WHEN pay + dflt + fin <= 750 THEN 'F'
    END AS loan_final_grade
  FROM scores_u
),
result AS (SELECT * FROM loan_scores_u)
SELECT * FROM result
