SELECT id, batch_id, copies FROM (
  SELECT l.id, l.batch_id, count(*) AS copies
  FROM loan_extract l
  GROUP BY l.id, l.batch_id, l.extract_ts, l.emp_title, l.emp_length, l.home_ownership, l.annual_inc,
    l.verification_status, l.zip_code, l.addr_state, l.grade, l.sub_grade, l.loan_amnt, l.funded_amnt,
    l.term, l.int_rate, l.installment, l.issue_d, l.loan_status, l.purpose, l.title, l.desc,
    l.total_rec_prncp, l.total_rec_int, l.total_rec_late_fee, l.total_pymnt, l.last_pymnt_amnt,
    l.last_pymnt_d, l.next_pymnt_d, l.delinq_2yrs, l.delinq_amnt, l.pub_rec, l.pub_rec_bankruptcies,
    l.inq_last_6mths, l.mths_since_last_delinq, l.mths_since_last_record, l.tot_hi_cred_lim,
    l.application_type, l.annual_inc_joint, l.verification_status_joint
  HAVING count(*) >= 2
)
