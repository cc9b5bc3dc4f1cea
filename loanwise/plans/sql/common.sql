-- Shared common table expressions: the keyed extract and the cleaned tables,
-- written independently of the Spark code from the job descriptions.
WITH
as_of AS (
  SELECT strftime(timezone('UTC', max(extract_ts)), '%Y-%m-%d %H:%M:%S') AS ingest_date
  FROM loan_extract
),
income_text AS (
  SELECT e.*,
    CAST(annual_inc AS VARCHAR) AS inc_s
  FROM loan_extract e
),
keyed AS (
  SELECT t.*,
    sha256(concat_ws('||', emp_title, emp_length, home_ownership,
      CASE
        WHEN annual_inc IS NULL THEN NULL
        WHEN abs(annual_inc) < 10000000 THEN inc_s
        ELSE
          (CASE WHEN annual_inc < 0 THEN '-' ELSE '' END)
          || left(rtrim(replace(split_part(ltrim(inc_s, '-'), '.', 1) || split_part(inc_s, '.', 2), '-', ''), '0'), 1)
          || '.'
          || coalesce(nullif(substr(rtrim(replace(split_part(ltrim(inc_s, '-'), '.', 1) || split_part(inc_s, '.', 2), '-', ''), '0'), 2), ''), '0')
          || 'E' || CAST(length(split_part(ltrim(inc_s, '-'), '.', 1)) - 1 AS VARCHAR)
      END,
      zip_code, addr_state, grade, sub_grade, verification_status)) AS member_id
  FROM income_text t
),
customer_rows AS (
  SELECT DISTINCT member_id, emp_title, emp_length, home_ownership,
    CAST(annual_inc AS DECIMAL(18,2)) AS annual_income,
    addr_state AS address_state, zip_code AS address_zipcode, 'USA' AS address_country,
    grade, sub_grade, verification_status,
    CAST(tot_hi_cred_lim AS DECIMAL(18,2)) AS total_high_credit_limit,
    application_type,
    CAST(annual_inc_joint AS DECIMAL(18,2)) AS join_annual_income,
    verification_status_joint
  FROM keyed
),
customers_pre AS (
  SELECT * REPLACE (
    CASE WHEN regexp_replace(emp_length, '[^0-9]', '', 'g') = '' THEN NULL
         ELSE TRY_CAST(regexp_replace(emp_length, '[^0-9]', '', 'g') AS INTEGER) END AS emp_length)
  FROM customer_rows
  WHERE annual_income IS NOT NULL
),
emp_fill AS (
  SELECT CAST(floor(avg(emp_length)) AS BIGINT) AS avg_emp_length FROM customers_pre
),
customers_clean AS (
  SELECT member_id, emp_title,
    coalesce(p.emp_length, CAST(f.avg_emp_length AS INTEGER)) AS emp_length,
    home_ownership, annual_income,
    CASE WHEN length(address_state) > 2 THEN 'NA' ELSE address_state END AS address_state,
    address_zipcode, address_country, grade, sub_grade, verification_status,
    total_high_credit_limit, application_type, join_annual_income, verification_status_joint,
    a.ingest_date
  FROM customers_pre p, emp_fill f, as_of a
),
loans_clean AS (
  SELECT id AS loan_id, member_id,
    CAST(loan_amnt AS DECIMAL(18,2)) AS loan_amount,
    CAST(funded_amnt AS DECIMAL(18,2)) AS funded_amount,
    CASE WHEN regexp_full_match(trim(replace(term, ' months', '')), '[+-]?[0-9]+')
         THEN TRY_CAST(trunc(TRY_CAST(trim(replace(term, ' months', '')) AS INTEGER) / 12) AS INTEGER)
    END AS loan_term_years,
    CAST(int_rate AS DECIMAL(18,2)) AS interest_rate,
    CAST(installment AS DECIMAL(18,2)) AS monthly_installment,
    issue_d AS issue_date, loan_status,
    CASE WHEN purpose IN ('car', 'credit_card', 'debt_consolidation', 'educational',
      'home_improvement', 'house', 'major_purchase', 'medical', 'moving', 'other',
      'renewable_energy', 'small_business', 'vacation', 'wedding') THEN purpose ELSE 'other' END
      AS loan_purpose,
    title AS loan_title,
    a.ingest_date
  FROM keyed, as_of a
  WHERE loan_amnt IS NOT NULL AND funded_amnt IS NOT NULL AND term IS NOT NULL
    AND int_rate IS NOT NULL AND installment IS NOT NULL AND issue_d IS NOT NULL
    AND loan_status IS NOT NULL AND purpose IS NOT NULL
),
repay_typed AS (
  SELECT id AS loan_id, batch_id,
    CAST(total_rec_prncp AS DECIMAL(18,2)) AS prn,
    CAST(total_rec_int AS DECIMAL(18,2)) AS intr,
    CAST(total_rec_late_fee AS DECIMAL(18,2)) AS fee,
    CAST(total_pymnt AS DECIMAL(18,2)) AS tot,
    CAST(last_pymnt_amnt AS DECIMAL(18,2)) AS lastp,
    last_pymnt_d, next_pymnt_d
  FROM keyed
  WHERE total_rec_prncp IS NOT NULL AND total_rec_int IS NOT NULL AND total_rec_late_fee IS NOT NULL
    AND total_pymnt IS NOT NULL AND last_pymnt_amnt IS NOT NULL
),
repay_fixed AS (
  SELECT *,
    CASE WHEN tot = 0 AND prn <> 0 THEN CAST(prn + intr + fee AS DECIMAL(18,2)) ELSE tot END AS new_tot
  FROM repay_typed
),
repayments_clean AS (
  SELECT loan_id,
    prn AS total_principal_received, intr AS total_interest_received,
    fee AS total_late_fee_received, new_tot AS total_payment_received,
    lastp AS last_payment_amount,
    CASE WHEN TRY_CAST(last_pymnt_d AS DOUBLE) = 0 THEN NULL ELSE last_pymnt_d END AS last_payment_date,
    CASE WHEN TRY_CAST(next_pymnt_d AS DOUBLE) = 0 THEN NULL ELSE next_pymnt_d END AS next_payment_date,
    a.ingest_date
  FROM repay_fixed, as_of a
  WHERE new_tot <> 0
),
delinquencies_clean AS (
  SELECT member_id,
    coalesce(TRY_CAST(trunc(delinq_2yrs) AS INTEGER), 0) AS delinq_2yrs,
    CAST(delinq_amnt AS DECIMAL(18,2)) AS delinq_amnt,
    TRY_CAST(trunc(mths_since_last_delinq) AS INTEGER) AS mths_since_last_delinq
  FROM keyed
  WHERE coalesce(TRY_CAST(trunc(delinq_2yrs) AS INTEGER), 0) > 0 OR mths_since_last_delinq > 0
),
record_details_clean AS (
  SELECT member_id,
    coalesce(TRY_CAST(trunc(pub_rec) AS INTEGER), 0) AS pub_rec,
    coalesce(TRY_CAST(trunc(pub_rec_bankruptcies) AS INTEGER), 0) AS pub_rec_bankruptcies,
    coalesce(TRY_CAST(trunc(inq_last_6mths) AS INTEGER), 0) AS inq_last_6mths
  FROM keyed
),
bad_members AS (
  SELECT member_id FROM customers_clean GROUP BY member_id HAVING count(*) > 1
  UNION
  SELECT member_id FROM delinquencies_clean GROUP BY member_id HAVING count(*) > 1
  UNION
  SELECT member_id FROM record_details_clean GROUP BY member_id HAVING count(*) > 1
),
customers_final AS (
  SELECT * FROM customers_clean WHERE member_id NOT IN (SELECT member_id FROM bad_members)
),
delinquencies_final AS (
  SELECT * FROM delinquencies_clean WHERE member_id NOT IN (SELECT member_id FROM bad_members)
),
record_details_final AS (
  SELECT * FROM record_details_clean WHERE member_id NOT IN (SELECT member_id FROM bad_members)
),
pairs AS (
  SELECT l.loan_id, l.member_id, l.funded_amount, l.monthly_installment,
    r.total_payment_received, r.last_payment_amount, l.loan_status
  FROM repayments_clean r JOIN loans_clean l ON l.loan_id = r.loan_id
  WHERE l.member_id NOT IN (SELECT member_id FROM bad_members)
),
ph AS (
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
  FROM pairs
),
dh AS (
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
  FROM ph p
  JOIN record_details_final r ON r.member_id = p.member_id
  JOIN delinquencies_final d ON d.member_id = p.member_id
),
fh_full AS (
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
  FROM dh h
  JOIN loans_clean l ON l.member_id = h.member_id
  JOIN customers_final c ON c.member_id = h.member_id
),
fh AS (SELECT * EXCLUDE (x_funded, x_limit, x_delinq) FROM fh_full),
scores AS (
  SELECT member_id,
    CAST(last_payment_pts + total_payment_pts AS DECIMAL(18,4)) * 0.20 AS pay,
    CAST(delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts AS DECIMAL(18,4)) * 0.45 AS dflt,
    CAST(loan_status_pts + home_pts + credit_limit_pts + grade_pts AS DECIMAL(18,4)) * 0.35 AS fin
  FROM fh
),
loan_scores AS (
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
  FROM scores
)
