"""Cleaning of the four entities, and the audit outputs of each cleaning rule.

The cleaned tables are computed straight from the keyed wide extract in one
projection each, so a scan reads only the columns that entity needs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions import (
    digits_to_int,
    first_match,
    is_numeric_zero,
    mask_overlong,
    restrict_category,
    term_to_years,
    to_money,
    trunc_count,
)
from loanwise.operators import quality
from loanwise.operators.entities import split_customers, split_loans, split_repayments
from loanwise.schemas import (
    ALLOWED_PURPOSES,
    CUSTOMER_COUNTRY,
    MONEY,
    REQUIRED_LOAN_INPUTS,
    REQUIRED_REPAYMENT_INPUTS,
)


def ingest_stamp(as_of) -> Column:
    """The run's ``as_of`` time as text; one value for every row of a run."""
    if as_of is None:
        return F.current_timestamp().cast("string")
    return F.lit(str(as_of))


# ------------------------------------------------------------- row steps
#
# Each step is a ``DataFrame -> DataFrame`` function; the cleaning of an entity
# is a ``DataFrame.transform`` chain of them. Catalyst merges the projections
# and pushes the filters down, so the chain costs one pass.


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; an unknown source name is an error rather than a no-op."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(mapping)


def to_money_columns(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: to_money(c) for c in cols})


def add_ingest_date(df: DataFrame, as_of=None) -> DataFrame:
    """Stamp every row with the run's as-of time as text."""
    return df.withColumn("ingest_date", ingest_stamp(as_of))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats."""
    return df.distinct()


def require_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def digits_column_to_int(df: DataFrame, col: str = "emp_length") -> DataFrame:
    return df.withColumn(col, digits_to_int(col))


def mask_overlong_column(df: DataFrame, col: str = "address_state", max_len: int = 2, fill: str = "NA") -> DataFrame:
    return df.withColumn(col, mask_overlong(col, max_len, fill))


def term_in_years(df: DataFrame, col: str = "loan_term_months", name: str = "loan_term_years") -> DataFrame:
    """Replace the term text with whole years, keeping the column's position."""
    return df.withColumn(col, term_to_years(col)).withColumnRenamed(col, name)


def restrict_category_column(df: DataFrame, col: str, allowed, fallback: str = "other") -> DataFrame:
    return df.withColumn(col, restrict_category(col, allowed, fallback))


def repair_total_payment(df: DataFrame) -> DataFrame:
    """A zero total with some principal becomes principal + interest + late fee."""
    total, principal = F.col("total_payment_received"), F.col("total_principal_received")
    parts = (principal + F.col("total_interest_received") + F.col("total_late_fee_received")).cast(MONEY)
    return df.withColumn(
        "total_payment_received", F.when((total == 0) & (principal != 0), parts).otherwise(total)
    )


def drop_zero_payments(df: DataFrame) -> DataFrame:
    """Drop rows whose total is zero; negative totals stay."""
    return df.where(F.col("total_payment_received") != 0)


def null_zero_date(df: DataFrame, col: str, target: str | None = None) -> DataFrame:
    """Set ``target`` (default ``col``) to NULL where ``col`` reads as numeric zero,
    else to ``col``."""
    return df.withColumn(target or col, _null_if_zero(col))


def counts_to_int(df: DataFrame, cols, null_as=0) -> DataFrame:
    """Truncate fractional counts toward zero; NULL becomes ``null_as``."""
    return df.withColumns({c: trunc_count(c, null_as=null_as) for c in cols})


def _null_if_zero(c: str) -> Column:
    return F.when(is_numeric_zero(c), F.lit(None).cast("string")).otherwise(F.col(c))


# ---------------------------------------------------------------- customers

# Source and cleaned names of the renamed borrower columns.
CUSTOMER_RENAMES = {
    "annual_inc": "annual_income",
    "addr_state": "address_state",
    "zip_code": "address_zipcode",
    "country": "address_country",
    "tot_hi_cred_lim": "total_high_credit_limit",
    "annual_inc_joint": "join_annual_income",
}


def customer_rows(keyed: DataFrame) -> DataFrame:
    """Renamed, typed borrower rows, before any row is dropped."""
    raw = split_customers(keyed)
    return rename_columns(to_money_columns(raw, ["annual_inc", "tot_hi_cred_lim", "annual_inc_joint"]),
                          CUSTOMER_RENAMES)


def customers_before_imputation(keyed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct borrower rows with an income, employment length as a number.
    ``repeated`` may list the borrowers with several rows, so that only theirs are compared.

    Dropping rows without income commutes with removing repeats, so Catalyst
    pushes the filter below the de-duplicating aggregate and into the scan.
    """
    return (
        customer_rows(keyed)
        .transform(distinct_rows if repeated is None else partial(quality.distinct_rows, repeated=repeated))
        .transform(require_not_null, "annual_income")
        .transform(digits_column_to_int, "emp_length")
    )


def floor_mean(df: DataFrame, col: str, alias: str = "avg_emp_length") -> DataFrame:
    """One row: the floor of the mean of the non-NULL values (NULL if none)."""
    return df.agg(F.floor(F.avg(col)).alias(alias))


def impute_floor_mean(df: DataFrame, col: str = "emp_length") -> DataFrame:
    """Fill NULLs in ``col`` with the floor of its mean, kept lazy.

    The mean is a scalar subquery: Spark computes it once and uses the value in
    the same plan, with no collect in this code. An all-NULL column stays NULL.
    """
    mean = floor_mean(df, col, "__fill").scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean.cast("int")))


def clean_customers(keyed: DataFrame, as_of=None, repeated: DataFrame | None = None) -> DataFrame:
    """Cleaned borrowers: distinct rows with an income, numeric employment length
    with gaps filled by the floor of the mean, and states longer than two
    characters masked as ``NA``. A borrower keeps several rows if they differ."""
    return (
        customers_before_imputation(keyed, repeated)
        .transform(impute_floor_mean, "emp_length")
        .transform(mask_overlong_column, "address_state")
        .transform(add_ingest_date, as_of)
    )


# -------------------------------------------------------------------- loans

# Source and cleaned names of the renamed loan columns.
LOAN_RENAMES = {
    "loan_amnt": "loan_amount",
    "funded_amnt": "funded_amount",
    "term": "loan_term_months",
    "int_rate": "interest_rate",
    "installment": "monthly_installment",
    "issue_d": "issue_date",
    "purpose": "loan_purpose",
    "title": "loan_title",
}


def _first_null(cols) -> Column:
    return first_match([(F.col(c).isNull(), c) for c in cols])


def loan_missing_field() -> Column:
    """The first required loan input that is NULL, or NULL if all are present."""
    return _first_null(REQUIRED_LOAN_INPUTS)


def clean_loans(keyed: DataFrame, as_of=None) -> DataFrame:
    """Cleaned loans: all required fields present, term in whole years, purpose
    restricted to the allowed list. Repeated rows and loan ids stay."""
    return (
        split_loans(keyed)
        .transform(drop_incomplete, REQUIRED_LOAN_INPUTS)
        .transform(to_money_columns, ["loan_amnt", "funded_amnt", "int_rate", "installment"])
        .transform(rename_columns, LOAN_RENAMES)
        .transform(term_in_years)
        .transform(restrict_category_column, "loan_purpose", ALLOWED_PURPOSES)
        .transform(add_ingest_date, as_of)
    )


def loans_rejects(extract: DataFrame) -> DataFrame:
    """Extract rows that loan cleaning drops, with the first missing field."""
    return extract.select("id", "batch_id", loan_missing_field().alias("missing_field")).where(
        F.col("missing_field").isNotNull()
    )


# --------------------------------------------------------------- repayments

# Source and cleaned names of the repayment columns.
REPAYMENT_RENAMES = {
    "total_rec_prncp": "total_principal_received",
    "total_rec_int": "total_interest_received",
    "total_rec_late_fee": "total_late_fee_received",
    "total_pymnt": "total_payment_received",
    "last_pymnt_amnt": "last_payment_amount",
    "last_pymnt_d": "last_payment_date",
    "next_pymnt_d": "next_payment_date",
}


def _missing_amount() -> Column:
    return _first_null(REQUIRED_REPAYMENT_INPUTS)


def needs_repair() -> Column:
    """A zero total with some principal is rebuilt from its parts (raw columns)."""
    return (to_money("total_pymnt") == 0) & (to_money("total_rec_prncp") != 0)


def repaired_total() -> Column:
    return (
        to_money("total_rec_prncp") + to_money("total_rec_int") + to_money("total_rec_late_fee")
    ).cast("decimal(18,2)")


def cleaned_total() -> Column:
    return F.when(needs_repair(), repaired_total()).otherwise(to_money("total_pymnt"))


def repayment_reject_reason() -> Column:
    """Why repayment cleaning drops a row: the first missing amount, else
    ``zero_total`` when the total is still zero after the repair."""
    return F.coalesce(_missing_amount(), F.when(cleaned_total() == 0, F.lit("zero_total")))


def repayment_kept() -> Column:
    """Whether repayment cleaning keeps a row (raw columns); an unreadable total counts as none."""
    return repayment_reject_reason().isNull() & cleaned_total().isNotNull()


def is_delinquent() -> Column:
    """Whether a row has a recent delinquency (raw columns)."""
    return (trunc_count("delinq_2yrs", null_as=0) > 0) | (F.col("mths_since_last_delinq") > 0)


def clean_repayments(keyed: DataFrame, as_of=None) -> DataFrame:
    """Cleaned repayments: all five amounts present, a zero total rebuilt from
    principal, interest and late fee when there is principal, rows whose total is
    still zero dropped (negative totals stay), and each zero date set to NULL in
    its own column."""
    return (
        split_repayments(keyed)
        .transform(drop_incomplete, REQUIRED_REPAYMENT_INPUTS)
        .transform(to_money_columns, list(REQUIRED_REPAYMENT_INPUTS))
        .transform(rename_columns, REPAYMENT_RENAMES)
        .transform(repair_total_payment)
        .transform(drop_zero_payments)
        .transform(null_zero_date, "last_payment_date")
        .transform(null_zero_date, "next_payment_date")
        .transform(add_ingest_date, as_of)
    )


def repayments_rejects(extract: DataFrame) -> DataFrame:
    """Extract rows that repayment cleaning drops, with the reason."""
    return extract.select("id", "batch_id", repayment_reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def repaired_payments(extract: DataFrame) -> DataFrame:
    """Kept repayment rows whose zero total was rebuilt from its parts."""
    kept = extract.where(repayment_reject_reason().isNull() & needs_repair())
    return kept.select(
        F.col("id").alias("loan_id"),
        to_money("total_rec_prncp").alias("total_principal_received"),
        to_money("total_rec_int").alias("total_interest_received"),
        to_money("total_rec_late_fee").alias("total_late_fee_received"),
        repaired_total().alias("repaired_total"),
    )


# ----------------------------------------------------------- credit history


def delinquencies(keyed: DataFrame) -> DataFrame:
    """Rows of borrowers with a recent delinquency: the truncated two-year count
    (NULL as 0) above zero, or raw months since the last delinquency above zero."""
    count = trunc_count("delinq_2yrs", null_as=0)
    return keyed.where(is_delinquent()).select(
        "member_id",
        count.alias("delinq_2yrs"),
        to_money("delinq_amnt").alias("delinq_amnt"),
        trunc_count("mths_since_last_delinq").alias("mths_since_last_delinq"),
    )


def flagged_members(keyed: DataFrame) -> DataFrame:
    """``member_id`` of every row with a public record, bankruptcy or recent
    inquiry, tested on the raw values before truncation; repeats stay."""
    return keyed.where(
        (F.col("pub_rec") > 0) | (F.col("pub_rec_bankruptcies") > 0) | (F.col("inq_last_6mths") > 0)
    ).select("member_id")


def record_details(keyed: DataFrame) -> DataFrame:
    """Public records, bankruptcies and inquiries of every row as integers."""
    counts = ["pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"]
    return keyed.select("member_id", *counts).transform(counts_to_int, counts)


# --------------------------------------------------- all tables of a row


def clean_row_columns(keyed: DataFrame) -> DataFrame:
    """Each row with the cleaned columns of all its tables side by side, before any row is dropped or gap filled.

    ``in_customers``, ``in_loans``, ``in_repayments`` and ``in_delinquencies`` tell which cleaned tables have the row;
    the record details have every row.
    """
    money = ("annual_inc", "tot_hi_cred_lim", "annual_inc_joint", "loan_amnt", "funded_amnt", "int_rate", "installment",
             "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "total_pymnt", "last_pymnt_amnt", "delinq_amnt")
    tables = {
        "in_customers": to_money("annual_inc").isNotNull(), "in_loans": loan_missing_field().isNull(),
        "in_repayments": repayment_kept(), "in_delinquencies": F.coalesce(is_delinquent(), F.lit(False)),
    }
    return (
        keyed.withColumns(tables | {"country": F.lit(CUSTOMER_COUNTRY)})
        .transform(to_money_columns, money)
        .transform(rename_columns, {"id": "loan_id"} | CUSTOMER_RENAMES | LOAN_RENAMES | REPAYMENT_RENAMES)
        .transform(digits_column_to_int, "emp_length")
        .transform(mask_overlong_column, "address_state")
        .transform(term_in_years)
        .transform(restrict_category_column, "loan_purpose", ALLOWED_PURPOSES)
        .transform(repair_total_payment)
        .transform(null_zero_date, "last_payment_date")
        .transform(null_zero_date, "next_payment_date")
        .transform(counts_to_int, ["delinq_2yrs", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"])
        .transform(counts_to_int, ["mths_since_last_delinq"], None)
    )


# ------------------------------------------------------------ rule counts

CLEANING_RULES = (
    "customer_repeats_removed",
    "customer_no_income",
    "emp_length_imputed",
    "state_masked",
    "loan_missing_field",
    "term_unparsed",
    "purpose_to_other",
    "payment_missing_amount",
    "payment_zero_total",
    "total_repaired",
    "last_date_nulled",
    "next_date_nulled",
)


def _n(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def cleaning_rule_counts(keyed: DataFrame) -> DataFrame:
    """Rows each cleaning rule touched, one row per rule (0 where none).

    Row-level rules are counted in one pass over the extract; the customer rules,
    which act on distinct rows, in one aggregation over the distinct customers.
    """
    loan_kept = loan_missing_field().isNull()
    reason = repayment_reject_reason()
    pay_kept = reason.isNull()
    rows = keyed.agg(
        _n(~loan_kept).alias("loan_missing_field"),
        _n(loan_kept & term_to_years("term").isNull()).alias("term_unparsed"),
        _n(loan_kept & ~F.col("purpose").isin(list(ALLOWED_PURPOSES))).alias("purpose_to_other"),
        _n(reason.isNotNull() & (reason != "zero_total")).alias("payment_missing_amount"),
        _n(reason == "zero_total").alias("payment_zero_total"),
        _n(pay_kept & needs_repair()).alias("total_repaired"),
        _n(pay_kept & F.col("last_pymnt_d").isNotNull() & is_numeric_zero("last_pymnt_d")).alias(
            "last_date_nulled"
        ),
        _n(pay_kept & F.col("next_pymnt_d").isNotNull() & is_numeric_zero("next_pymnt_d")).alias(
            "next_date_nulled"
        ),
    )
    distinct = customer_rows(keyed).distinct().withColumn("__emp", digits_to_int("emp_length"))
    with_income = F.col("annual_income").isNotNull()
    fill = floor_mean(distinct.where(with_income).withColumn("emp_length", F.col("__emp")), "emp_length")
    customers = distinct.agg(
        F.count(F.lit(1)).alias("__distinct"),
        _n(~with_income).alias("customer_no_income"),
        _n(with_income & F.col("__emp").isNull() & fill.scalar().isNotNull()).alias("emp_length_imputed"),
        _n(with_income & (F.length("address_state") > 2)).alias("state_masked"),
    )
    total_rows = keyed.agg(F.count(F.lit(1))).scalar()
    customers = customers.withColumn("customer_repeats_removed", total_rows - F.col("__distinct"))
    stacked = _stack(rows, [c for c in CLEANING_RULES if c in rows.columns]).unionByName(
        _stack(customers, [c for c in CLEANING_RULES if c in customers.columns])
    )
    order = F.array_position(F.array(*[F.lit(c) for c in CLEANING_RULES]), F.col("rule"))
    return stacked.orderBy(order)


def _stack(one_row: DataFrame, names) -> DataFrame:
    """Turn the named columns of a one-row frame into (rule, rows_affected) rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("rows_affected")) for c in names]
    )
    return one_row.select(F.inline(pairs))
