"""The customer overview: each cleaned customer with its loans, repayments,
delinquencies and record details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.operators import cleaning, quality

OVERVIEW_CUSTOMER_COLUMNS = (
    "member_id",
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_income",
    "address_state",
    "address_zipcode",
    "address_country",
    "grade",
    "sub_grade",
    "verification_status",
    "total_high_credit_limit",
    "application_type",
    "join_annual_income",
    "verification_status_joint",
)

OVERVIEW_LOAN_COLUMNS = (
    "loan_amount",
    "funded_amount",
    "loan_term_years",
    "interest_rate",
    "monthly_installment",
    "issue_date",
    "loan_status",
    "loan_purpose",
)

OVERVIEW_REPAYMENT_COLUMNS = (
    "total_principal_received",
    "total_interest_received",
    "total_late_fee_received",
    "last_payment_date",
    "next_payment_date",
)

OVERVIEW_DELINQUENCY_COLUMNS = ("delinq_2yrs", "delinq_amnt", "mths_since_last_delinq")
OVERVIEW_RECORD_COLUMNS = ("pub_rec", "pub_rec_bankruptcies", "inq_last_6mths")

#: The published tables of the overview: name, the key that joins a table to those before
#: it, and the columns it adds. Loans also bring the key of their repayments.
OVERVIEW_TABLES = (
    ("customer", "member_id", OVERVIEW_CUSTOMER_COLUMNS[1:]),
    ("loan", "member_id", ("loan_id", *OVERVIEW_LOAN_COLUMNS)),
    ("loan_repayment", "loan_id", OVERVIEW_REPAYMENT_COLUMNS),
    ("loan_defaulter_deling", "member_id", OVERVIEW_DELINQUENCY_COLUMNS),
    ("loan_defaulter_detail_records_enq", "member_id", OVERVIEW_RECORD_COLUMNS),
)

OVERVIEW_COLUMNS = (
    "loan_id",
    *OVERVIEW_CUSTOMER_COLUMNS,
    *OVERVIEW_LOAN_COLUMNS,
    *OVERVIEW_REPAYMENT_COLUMNS,
    *OVERVIEW_DELINQUENCY_COLUMNS,
    *OVERVIEW_RECORD_COLUMNS,
)


def customer_loan_overview(
    customers: DataFrame, loans: DataFrame, repayments: DataFrame, delinq: DataFrame, details: DataFrame
) -> DataFrame:
    """Left joins from every customer row: loans on ``member_id``, repayments on
    ``loan_id``, then delinquencies and record details on ``member_id``.

    One row per combination of matching rows, so repeated keys multiply rows; a
    customer without a match keeps one row with NULLs on that side.
    """
    tables = [
        table.select(key, *columns)
        for table, (_, key, columns) in zip((customers, loans, repayments, delinq, details), OVERVIEW_TABLES)
    ]
    customer, loan, repayment, late, records = tables
    # Loans meet their repayments first, so that the wide rows of customers are only dealt out by member_id.
    paid = loan.join(repayment, "loan_id", "left")
    out = customer.join(paid, "member_id", "left").join(late, "member_id", "left").join(records, "member_id", "left")
    return out.select(*OVERVIEW_COLUMNS)


def overview_of_rows(
    keyed: DataFrame, tables: Sequence[DataFrame], repeated_members: DataFrame, repeated_loans: DataFrame
) -> DataFrame:
    """:func:`customer_loan_overview` of the cleaned ``tables`` of ``keyed``, with few rows shuffled.

    All that a borrower with a single row has in the tables comes from that row, so it needs no join; only
    repayments may come from another row with the same loan id. ``repeated_members`` and ``repeated_loans`` list
    the keys (``member_id``, ``loan_id``) that several rows share. The tables are joined for their borrowers alone.
    """
    customers, loans, repayments, delinq, details = tables
    several = [quality.split_by_keys(table, repeated_members)[0] for table in (customers, loans, delinq, details)]
    their_loans = several[1].select("loan_id")
    paid = quality.split_by_keys(repayments, their_loans, "loan_id")[0]
    joined = customer_loan_overview(several[0], several[1], paid, *several[2:])

    fill = cleaning.floor_mean(cleaning.customers_before_imputation(keyed, repeated_members), "emp_length").scalar()
    alone = quality.split_by_keys(keyed, repeated_members)[1]
    ids = repeated_loans.select(F.col("loan_id").alias("id"))
    shared, own = [_own_overview(rows, fill) for rows in quality.split_by_keys(alone, ids, "id")]
    others = quality.split_by_keys(repayments, repeated_loans, "loan_id")[0].select("loan_id", *OVERVIEW_REPAYMENT_COLUMNS)
    shared = shared.drop(*OVERVIEW_REPAYMENT_COLUMNS).join(others, "loan_id", "left").select(*OVERVIEW_COLUMNS)
    return joined.unionByName(shared).unionByName(own)


def _own_overview(keyed: DataFrame, fill: Column) -> DataFrame:
    """The overview as though each row of ``keyed`` were its borrower's and its loan's only one."""
    rows = cleaning.clean_row_columns(keyed).where("in_customers").withColumn("emp_length", F.coalesce("emp_length", fill.cast("int")))
    tables = {
        "in_loans": ("loan_id", *OVERVIEW_LOAN_COLUMNS),
        "in_loans and in_repayments and loan_id is not null": OVERVIEW_REPAYMENT_COLUMNS,
        "in_delinquencies": OVERVIEW_DELINQUENCY_COLUMNS,
    }
    found = {column: F.when(F.expr(there), F.col(column)) for there, columns in tables.items() for column in columns}
    return rows.select(*[found.get(c, F.col(c)).alias(c) for c in OVERVIEW_COLUMNS])


def overview_sql(database: str) -> str:
    """The same overview in SQL over the published catalog tables, for the
    persistent view that is recomputed on every read."""
    customer, loan, repayment, late, records = [
        f"(SELECT {', '.join((key, *columns))} FROM `{database}`.{name})" for name, key, columns in OVERVIEW_TABLES
    ]
    paid = f"(SELECT * FROM {loan} LEFT JOIN {repayment} USING (loan_id))"
    joins = "".join(f" LEFT JOIN {table} USING (member_id)" for table in (paid, late, records))
    return f"SELECT {', '.join(OVERVIEW_COLUMNS)} FROM {customer}{joins}"


def _times(*counts: str) -> Column:
    """The exact product of counts; a table without a match leaves the row as it is."""
    product = F.lit(1).cast("decimal(1,0)")
    for count in counts:
        product = (product * F.coalesce(F.col(count), F.lit(1)).cast("decimal(19,0)")).cast("decimal(38,0)")
    return product


def overview_totals(
    customers: DataFrame, loans: DataFrame, repayments: DataFrame, delinq: DataFrame, details: DataFrame
) -> DataFrame:
    """Totals of :func:`customer_loan_overview` per ``address_state`` and ``loan_purpose``, without its rows.

    The joins multiply a borrower's rows, so the rows of each table are counted and added up per key first,
    and the counts multiplied. A key with thousands of rows costs one row after that. Counts and sums are
    exact decimals.
    """
    states = customers.groupBy("member_id", "address_state").agg(F.count("*").alias("customer_rows"))
    paid = repayments.groupBy("loan_id").agg(F.count("*").alias("payments"), F.sum("total_principal_received").alias("principal"))
    loan = loans.groupBy("member_id", "loan_id", "loan_purpose").agg(F.count("*").alias("copies"), F.sum("funded_amount").alias("funded"))
    purposes = loan.join(paid, "loan_id", "left").groupBy("member_id", "loan_purpose").agg(
        F.sum(_times("copies", "payments")).alias("loan_rows"),
        F.sum(F.col("funded") * F.coalesce("payments", F.lit(1))).alias("funded"),
        F.sum(F.col("principal") * F.col("copies")).alias("principal"),
    )
    late = delinq.groupBy("member_id").agg(F.count("*").alias("late_rows"), F.sum("delinq_amnt").alias("late"))
    records = details.groupBy("member_id").agg(F.count("*").alias("record_rows"))
    joined = states.join(purposes, "member_id", "left").join(late, "member_id", "left").join(records, "member_id", "left")
    total = lambda amount, *counts: F.sum((F.col(amount) * _times(*counts)).cast("decimal(38,2)")).cast("decimal(38,2)")
    return joined.groupBy("address_state", "loan_purpose").agg(
        F.sum(_times("customer_rows", "loan_rows", "late_rows", "record_rows")).cast("decimal(38,0)").alias("overview_rows"),
        F.count("*").alias("members"),
        total("funded", "customer_rows", "late_rows", "record_rows").alias("funded_total"),
        total("principal", "customer_rows", "late_rows", "record_rows").alias("principal_total"),
        total("late", "customer_rows", "loan_rows", "record_rows").alias("delinquent_total"),
    )
