-- include: common
cfh AS (
  SELECT member_id, last_payment_pts, total_payment_pts,
    CASE WHEN x_delinq = 0 THEN 800 WHEN x_delinq BETWEEN 1 AND 2 THEN 250
         WHEN x_delinq BETWEEN 3 AND 5 THEN 100 WHEN x_delinq > 5 OR x_delinq IS NULL THEN 0 END AS delinq_pts,
    public_records_pts, public_bankruptcies_pts, enq_pts, loan_status_pts, home_pts,
    CASE
      WHEN x_funded <= x_limit * 0.10 THEN 800
      WHEN x_funded <= x_limit * 0.20 THEN 650
      WHEN x_funded <= x_limit * 0.30 THEN 500
      WHEN x_funded <= x_limit * 0.50 THEN 250
      WHEN x_funded <= x_limit * 0.70 THEN 100
      ELSE 0 END AS credit_limit_pts,
    grade_pts
  FROM fh_full
),
both_scores AS (
  SELECT
    CAST(last_payment_pts + total_payment_pts AS DECIMAL(18,4)) * 0.20 AS pay,
    CAST(delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts AS DECIMAL(18,4)) * 0.45 AS dflt,
    CAST(loan_status_pts + home_pts + credit_limit_pts + grade_pts AS DECIMAL(18,4)) * 0.35 AS fin,
    CAST(last_payment_pts + total_payment_pts AS DECIMAL(18,4)) * 0.20 AS cpay,
    CAST(c_delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts AS DECIMAL(18,4)) * 0.45 AS cdflt,
    CAST(loan_status_pts + home_pts + c_credit_limit_pts + grade_pts AS DECIMAL(18,4)) * 0.35 AS cfin
  FROM (SELECT f.*, c.delinq_pts AS c_delinq_pts, c.credit_limit_pts AS c_credit_limit_pts
        FROM (SELECT *, row_number() OVER () AS rid FROM fh_full) f
        JOIN (SELECT *, row_number() OVER () AS rid FROM cfh) c ON c.rid = f.rid)
),
graded AS (
  SELECT
    CASE WHEN pay + dflt + fin > 2500 THEN 'A' WHEN pay + dflt + fin > 2000 THEN 'B'
         WHEN pay + dflt + fin > 1500 THEN 'C' WHEN pay + dflt + fin > 1000 THEN 'D'
         WHEN pay + dflt + fin > 750 THEN 'E' WHEN pay + dflt + fin <= 750 THEN 'F' END AS standard_grade,
    CASE WHEN cpay + cdflt + cfin > 2500 THEN 'A' WHEN cpay + cdflt + cfin > 2000 THEN 'B'
         WHEN cpay + cdflt + cfin > 1500 THEN 'C' WHEN cpay + cdflt + cfin > 1000 THEN 'D'
         WHEN cpay + cdflt + cfin > 750 THEN 'E' WHEN cpay + cdflt + cfin <= 750 THEN 'F' END AS corrected_grade
  FROM both_scores
)
SELECT standard_grade, corrected_grade, count(*) AS members FROM graded GROUP BY ALL
