"""Borrower key and the split of the wide extract into four entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.functions import member_key
from loanwise.schemas import (
    CUSTOMER_COUNTRY,
    KEY_ATTRIBUTES,
    RAW_DEFAULTER_COLUMNS,
    RAW_REPAYMENT_COLUMNS,
)


def add_member_key(df: DataFrame, cols=KEY_ATTRIBUTES, name: str = "member_id") -> DataFrame:
    """Add the borrower key, replacing any existing column of that name.

    The key is computed from the attributes exactly as stored, before cleaning.
    """
    return df.withColumn(name, member_key(*cols))


def member_keys(extract: DataFrame) -> DataFrame:
    """``(id, member_id)`` for every extract row, repeats included."""
    return extract.select("id", member_key().alias("member_id"))


def split_customers(keyed: DataFrame) -> DataFrame:
    """Raw borrower extract: 14 attributes and the constant country."""
    return keyed.select(
        "member_id",
        "emp_title",
        "emp_length",
        "home_ownership",
        "annual_inc",
        "addr_state",
        "zip_code",
        F.lit(CUSTOMER_COUNTRY).alias("country"),
        "grade",
        "sub_grade",
        "verification_status",
        "tot_hi_cred_lim",
        "application_type",
        "annual_inc_joint",
        "verification_status_joint",
    )


def split_loans(keyed: DataFrame) -> DataFrame:
    """Raw loan extract: the loan number as ``loan_id`` and ten loan columns."""
    return keyed.select(
        F.col("id").alias("loan_id"),
        "member_id",
        "loan_amnt",
        "funded_amnt",
        "term",
        "int_rate",
        "installment",
        "issue_d",
        "loan_status",
        "purpose",
        "title",
    )


def split_repayments(keyed: DataFrame) -> DataFrame:
    """Raw repayment extract keyed by loan."""
    return keyed.select(F.col("id").alias("loan_id"), *RAW_REPAYMENT_COLUMNS[1:])


def split_defaulters(keyed: DataFrame) -> DataFrame:
    """Raw credit-history extract: the declared delinquency and record columns."""
    return keyed.select(*RAW_DEFAULTER_COLUMNS)
