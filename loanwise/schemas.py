"""Entity definitions: input columns, cleaned names and types.

Each entity is declared once; projections, renames and catalog DDL are generated
from these tuples so that the split, the cleaning and the table definitions
cannot drift apart.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"

# The nine applicant attributes hashed into the borrower key, in hashing order.
KEY_ATTRIBUTES = (
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "zip_code",
    "addr_state",
    "grade",
    "sub_grade",
    "verification_status",
)

# Separator placed between the non-NULL key attributes before hashing.
KEY_SEPARATOR = "||"

RAW_REPAYMENT_COLUMNS = (
    "loan_id",
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "total_pymnt",
    "last_pymnt_amnt",
    "last_pymnt_d",
    "next_pymnt_d",
)

RAW_DEFAULTER_COLUMNS = (
    "member_id",
    "delinq_2yrs",
    "delinq_amnt",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "total_rec_late_fee",
    "mths_since_last_delinq",
    "mths_since_last_record",
)

CUSTOMER_COUNTRY = "USA"

# Loan fields that must be present; a row missing any of them is dropped.
REQUIRED_LOAN_INPUTS = (
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "issue_d",
    "loan_status",
    "purpose",
)

# Repayment amounts that must be present; a row missing any of them is dropped.
REQUIRED_REPAYMENT_INPUTS = (
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "total_pymnt",
    "last_pymnt_amnt",
)

# Loan purposes kept as they are; any other purpose becomes "other".
ALLOWED_PURPOSES = (
    "car",
    "credit_card",
    "debt_consolidation",
    "educational",
    "home_improvement",
    "house",
    "major_purchase",
    "medical",
    "moving",
    "other",
    "renewable_energy",
    "small_business",
    "vacation",
    "wedding",
)

# Column order of the published tables, with their Spark SQL types.
CUSTOMERS_CLEAN_SCHEMA = (
    ("member_id", "string"),
    ("emp_title", "string"),
    ("emp_length", "int"),
    ("home_ownership", "string"),
    ("annual_income", MONEY),
    ("address_state", "string"),
    ("address_zipcode", "string"),
    ("address_country", "string"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("verification_status", "string"),
    ("total_high_credit_limit", MONEY),
    ("application_type", "string"),
    ("join_annual_income", MONEY),
    ("verification_status_joint", "string"),
    ("ingest_date", "string"),
)

LOANS_CLEAN_SCHEMA = (
    ("loan_id", "bigint"),
    ("member_id", "string"),
    ("loan_amount", MONEY),
    ("funded_amount", MONEY),
    ("loan_term_years", "int"),
    ("interest_rate", MONEY),
    ("monthly_installment", MONEY),
    ("issue_date", "string"),
    ("loan_status", "string"),
    ("loan_purpose", "string"),
    ("loan_title", "string"),
    ("ingest_date", "string"),
)

REPAYMENTS_CLEAN_SCHEMA = (
    ("loan_id", "bigint"),
    ("total_principal_received", MONEY),
    ("total_interest_received", MONEY),
    ("total_late_fee_received", MONEY),
    ("total_payment_received", MONEY),
    ("last_payment_amount", MONEY),
    ("last_payment_date", "string"),
    ("next_payment_date", "string"),
    ("ingest_date", "string"),
)

DELINQUENCIES_SCHEMA = (
    ("member_id", "string"),
    ("delinq_2yrs", "int"),
    ("delinq_amnt", MONEY),
    ("mths_since_last_delinq", "int"),
)

RECORD_DETAILS_SCHEMA = (
    ("member_id", "string"),
    ("pub_rec", "int"),
    ("pub_rec_bankruptcies", "int"),
    ("inq_last_6mths", "int"),
)

# Datasets of the output zones, relative to the output root. Cleaned datasets are
# published twice, as ``<name>_parquet`` and ``<name>_csv``.
RAW_CUSTOMERS = "raw/customers_csv"
RAW_LOANS = "raw/loans_csv"
RAW_REPAYMENTS = "raw/repayments_csv"
RAW_DEFAULTERS = "raw/defaulters_csv"
CLEAN_CUSTOMERS = "cleaned/customers"
CLEAN_LOANS = "cleaned/loans"
CLEAN_REPAYMENTS = "cleaned/repayments"
CLEAN_DELINQUENCIES = "cleaned/delinquencies"
CLEAN_RECORD_DETAILS = "cleaned/record_details"
CLEAN_FLAGGED = "cleaned/flagged_members"
BAD_CUSTOMERS = "bad/customer_duplicate_keys_csv"
BAD_DELINQUENCIES = "bad/delinquency_duplicate_keys_csv"
BAD_RECORD_DETAILS = "bad/record_detail_duplicate_keys_csv"
BAD_MEMBERS_CSV = "bad/bad_members_csv"
BAD_MEMBERS = "bad/bad_members_parquet"
FINAL_CUSTOMERS = "cleaned_final/customers"
FINAL_DELINQUENCIES = "cleaned_final/delinquencies"
FINAL_RECORD_DETAILS = "cleaned_final/record_details"
SCORES = "processed/loan_score"

# Catalog tables: (table name, Parquet dataset, declared schema).
CATALOG_TABLES = (
    ("customer", CLEAN_CUSTOMERS + "_parquet", CUSTOMERS_CLEAN_SCHEMA),
    ("loan", CLEAN_LOANS + "_parquet", LOANS_CLEAN_SCHEMA),
    ("loan_repayment", CLEAN_REPAYMENTS + "_parquet", REPAYMENTS_CLEAN_SCHEMA),
    ("loan_defaulter_deling", CLEAN_DELINQUENCIES + "_parquet", DELINQUENCIES_SCHEMA),
    ("loan_defaulter_detail_records_enq", CLEAN_RECORD_DETAILS + "_parquet", RECORD_DETAILS_SCHEMA),
    ("customer_new", FINAL_CUSTOMERS, CUSTOMERS_CLEAN_SCHEMA),
    ("loan_defaulter_deling_new", FINAL_DELINQUENCIES, DELINQUENCIES_SCHEMA),
    ("loan_defaulter_detail_records_enq_new", FINAL_RECORD_DETAILS, RECORD_DETAILS_SCHEMA),
)

OVERVIEW_VIEW = "customers_loan_view"
OVERVIEW_TABLE = "customers_loan"


def ddl(schema) -> str:
    """Render a (name, type) tuple list as a Spark DDL column list."""
    return ", ".join(f"`{name}` {kind}" for name, kind in schema)
