-- include: common
dist AS (SELECT * FROM customer_rows),
cust AS (
  SELECT
    (SELECT count(*) FROM keyed) - (SELECT count(*) FROM dist) AS customer_repeats_removed,
    (SELECT count(*) FROM dist WHERE annual_income IS NULL) AS customer_no_income,
    (SELECT count(*) FROM customers_pre WHERE emp_length IS NULL AND (SELECT avg_emp_length FROM emp_fill) IS NOT NULL)
      AS emp_length_imputed,
    (SELECT count(*) FROM customers_pre WHERE length(address_state) > 2) AS state_masked
),
loans AS (
  SELECT
    (SELECT count(*) FROM keyed) - (SELECT count(*) FROM loans_clean) AS loan_missing_field,
    (SELECT count(*) FROM loans_clean WHERE loan_term_years IS NULL) AS term_unparsed,
    (SELECT count(*) FROM keyed WHERE loan_amnt IS NOT NULL AND funded_amnt IS NOT NULL AND term IS NOT NULL
       AND int_rate IS NOT NULL AND installment IS NOT NULL AND issue_d IS NOT NULL
       AND loan_status IS NOT NULL AND purpose IS NOT NULL
       AND purpose NOT IN ('car', 'credit_card', 'debt_consolidation', 'educational', 'home_improvement',
         'house', 'major_purchase', 'medical', 'moving', 'other', 'renewable_energy', 'small_business',
         'vacation', 'wedding')) AS purpose_to_other
),
pays AS (
  SELECT
    (SELECT count(*) FROM keyed) - (SELECT count(*) FROM repay_typed) AS payment_missing_amount,
    (SELECT count(*) FROM repay_fixed WHERE new_tot = 0) AS payment_zero_total,
    (SELECT count(*) FROM repay_fixed WHERE tot = 0 AND prn <> 0 AND new_tot <> 0) AS total_repaired,
    (SELECT count(*) FROM repay_fixed WHERE new_tot <> 0 AND last_pymnt_d IS NOT NULL
       AND TRY_CAST(last_pymnt_d AS DOUBLE) = 0) AS last_date_nulled,
    (SELECT count(*) FROM repay_fixed WHERE new_tot <> 0 AND next_pymnt_d IS NOT NULL
       AND TRY_CAST(next_pymnt_d AS DOUBLE) = 0) AS next_date_nulled
),
result AS (
  SELECT * FROM (SELECT * FROM cust, loans, pays)
  UNPIVOT (rows_affected FOR rule IN (COLUMNS(*))))
SELECT rule, CAST(rows_affected AS BIGINT) AS rows_affected FROM result
