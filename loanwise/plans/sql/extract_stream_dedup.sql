SELECT DISTINCT * FROM loan_extract
