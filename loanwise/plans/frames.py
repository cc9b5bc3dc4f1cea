"""The job's tables as lazy DataFrames over one extract.

``LoanFrames`` builds each table once per object, on first use, from the tables
before it. Nothing is computed until an action runs; a query that needs a table
twice (for example the bad-member list used by three exclusions) plans it once
and Spark reuses the shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators import cleaning, entities, joins, quality, scoring
from loanwise.operators.policy import CORRECTED, STANDARD, ScoringPolicy
from loanwise.schemas import KEY_ATTRIBUTES

# Extract columns used by the loan job; everything else (free-text descriptions,
# delivery metadata) is pruned from the scan.
JOB_COLUMNS = (
    "id",
    *KEY_ATTRIBUTES,
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "issue_d",
    "loan_status",
    "purpose",
    "title",
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "total_pymnt",
    "last_pymnt_amnt",
    "last_pymnt_d",
    "next_pymnt_d",
    "delinq_2yrs",
    "delinq_amnt",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "mths_since_last_delinq",
    "mths_since_last_record",
    "tot_hi_cred_lim",
    "application_type",
    "annual_inc_joint",
    "verification_status_joint",
)


class LoanFrames:
    """Cleaned, quarantined and scored tables derived from one wide extract."""

    def __init__(self, extract: DataFrame, as_of=None):
        self.extract = extract
        self.as_of = as_of

    @cached_property
    def keyed(self) -> DataFrame:
        return entities.add_member_key(self.extract.select(*JOB_COLUMNS))

    # cleaned zone
    @cached_property
    def customers_clean(self) -> DataFrame:
        return cleaning.clean_customers(self.keyed, self.as_of)

    @cached_property
    def loans_clean(self) -> DataFrame:
        return cleaning.clean_loans(self.keyed, self.as_of)

    @cached_property
    def repayments_clean(self) -> DataFrame:
        return cleaning.clean_repayments(self.keyed, self.as_of)

    @cached_property
    def delinquencies_clean(self) -> DataFrame:
        return cleaning.delinquencies(self.keyed)

    @cached_property
    def record_details_clean(self) -> DataFrame:
        return cleaning.record_details(self.keyed)

    @cached_property
    def flagged_members(self) -> DataFrame:
        return cleaning.flagged_members(self.keyed)

    # quarantine
    @cached_property
    def record_counts(self) -> DataFrame:
        """Rows per key in the record details, i.e. extract rows per borrower."""
        return quality.key_counts(self.record_details_clean)

    @cached_property
    def repeated_members(self) -> DataFrame:
        """Borrowers with several extract rows, and their ``rows``."""
        return self.record_counts.where("rows > 1")

    @cached_property
    def repeated_loans(self) -> DataFrame:
        """Loan ids with several extract rows."""
        return quality.duplicate_keys(self.keyed.select(F.col("id").alias("loan_id")), "loan_id")

    def _duplicates(self, df: DataFrame) -> DataFrame:
        """Keys that repeat in ``df``; only a key that repeats in the extract can."""
        return quality.duplicate_keys(quality.split_by_keys(df, self.repeated_members)[0])

    @cached_property
    def customer_duplicates(self) -> DataFrame:
        return self._duplicates(self.customers_clean)

    @cached_property
    def delinquency_duplicates(self) -> DataFrame:
        return self._duplicates(self.delinquencies_clean)

    @cached_property
    def record_duplicates(self) -> DataFrame:
        return self.repeated_members.select("member_id")

    @cached_property
    def bad_members_union(self) -> DataFrame:
        """Distinct union of the three duplicate-key lists, as published."""
        return quality.union_keys(
            self.customer_duplicates, self.delinquency_duplicates, self.record_duplicates
        ).distinct()

    @cached_property
    def bad_members(self) -> DataFrame:
        """Quarantined borrowers.

        Every customer and delinquency row comes from an extract row of the same
        borrower and the record details hold one row per extract row, so a key
        that repeats in the customers or the delinquencies also repeats in the
        record details: the union of the three lists is the record-detail list,
        which one partial aggregation over the keys computes.
        """
        return self.record_duplicates

    @cached_property
    def heavy_members(self) -> DataFrame:
        """Bounded set of the most frequent keys; all of them are bad."""
        return quality.heavy_keys(self.repeated_members)

    def exclude_bad(self, df: DataFrame) -> DataFrame:
        return quality.exclude_keys(df, self.bad_members, heavy=self.heavy_members)

    @cached_property
    def customers_final(self) -> DataFrame:
        return self.exclude_bad(self.customers_clean)

    @cached_property
    def delinquencies_final(self) -> DataFrame:
        return self.exclude_bad(self.delinquencies_clean)

    @cached_property
    def record_details_final(self) -> DataFrame:
        return self.exclude_bad(self.record_details_clean)

    # scoring
    @cached_property
    def payment_pairs(self) -> DataFrame:
        return scoring.loan_payment_pairs(
            self.repayments_clean, self.loans_clean, self.bad_members, heavy=self.heavy_members
        )

    @cached_property
    def scoring_inputs(self) -> DataFrame:
        return scoring.single_row_inputs(
            self.keyed, self.repayments_clean, self.bad_members, heavy=self.heavy_members, repeated_loans=self.repeated_loans
        )

    @cached_property
    def overview(self) -> DataFrame:
        """The customer overview."""
        tables = self.customers_clean, self.loans_clean, self.repayments_clean, self.delinquencies_clean, self.record_details_clean
        return joins.overview_of_rows(self.keyed, tables, self.repeated_members, self.repeated_loans)

    def points(self, policy: ScoringPolicy = STANDARD) -> DataFrame:
        return scoring.with_points(self.scoring_inputs, policy).select(
            "member_id", *scoring.ALL_POINTS
        )

    def scores(self, policy: ScoringPolicy = STANDARD) -> DataFrame:
        return scoring.score_members(self.scoring_inputs, policy)

    @cached_property
    def loan_scores(self) -> DataFrame:
        return self.scores(STANDARD)

    @cached_property
    def corrected_scores(self) -> DataFrame:
        return self.scores(CORRECTED)


def use_stored(frames: LoanFrames, name: str, df: DataFrame) -> DataFrame:
    """Make later tables of ``frames`` read ``df`` (usually a stored copy) as ``name``."""
    frames.__dict__[name] = df
    return df
