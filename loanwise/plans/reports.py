"""Named reports over the extract, the cleaned tables and the scores, each a
function of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.functions import member_key
from loanwise.operators import approx, cleaning, portfolio, profiling, quality, scoring, versions
from loanwise.operators.policy import STANDARD, policy_check
from loanwise.plans.frames import LoanFrames
from loanwise.schemas import KEY_ATTRIBUTES
from loanwise.sources.tables import read_extract, read_policies


def _frames(spark: SparkSession, source_dir: str) -> LoanFrames:
    return LoanFrames(read_extract(spark, source_dir))


def _keyed_extract(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return read_extract(spark, source_dir).select(*columns, member_key().alias("member_id"))


def _latest(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return versions.extract_latest_version(read_extract(spark, source_dir), columns)


# ----------------------------------------------------------------- profiles


def extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.extract_profile(_keyed_extract(spark, source_dir, "id"))


def member_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_counts(_keyed_extract(spark, source_dir))


def duplicate_member_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_key_report(quality.key_counts(_keyed_extract(spark, source_dir)))


def top_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.top_duplicate_keys(quality.key_counts(_keyed_extract(spark, source_dir)))


def purpose_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.category_counts(_frames(spark, source_dir).loans_clean, "loan_purpose")


def member_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.key_collisions(_keyed_extract(spark, source_dir, *KEY_ATTRIBUTES))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_null_profile(read_extract(spark, source_dir))


def exact_duplicate_extract_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.exact_duplicate_rows(read_extract(spark, source_dir))


def redelivered_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.redelivered_loans(read_extract(spark, source_dir))


def cleaning_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_rule_counts(_frames(spark, source_dir).keyed)


def policy_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy_check(read_policies(spark, source_dir))


# --------------------------------------------------------------- portfolio


def extract_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions.extract_latest_version(read_extract(spark, source_dir))


def portfolio_by_subgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = _latest(spark, source_dir, "grade", "sub_grade", "funded_amnt", "int_rate")
    return portfolio.portfolio_by_subgrade(latest)


def charge_off_rate_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.charge_off_rate_by_grade(_latest(spark, source_dir, "grade", "loan_status"))


def vintage_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = _latest(spark, source_dir, "issue_d", "funded_amnt", "loan_status")
    return portfolio.vintage_performance(latest)


def exposure_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.exposure_rollup(_latest(spark, source_dir, "addr_state", "grade", "funded_amnt"))


def borrowers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.borrowers_by_state(_frames(spark, source_dir).customers_final)


def _scored_with_state(frames: LoanFrames) -> DataFrame:
    """Scores with the borrower's state as masked in the final customers (a
    scored borrower has exactly one final customer row, formed from the same
    extract row as its scoring inputs)."""
    return scoring.score_members(frames.scoring_inputs, STANDARD, keep=["address_state"])


def score_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.score_by_state(_scored_with_state(_frames(spark, source_dir)))


def score_rank_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = _scored_with_state(_frames(spark, source_dir)).where(F.col("loan_score").isNotNull())
    ranked = portfolio.rank_within(scored.select("member_id", "address_state", "loan_score"),
                                   "address_state", "loan_score")
    return ranked.select("member_id", "address_state", "loan_score", "state_rank", "members_in_state")


def top_scored_members(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = _frames(spark, source_dir).loan_scores.where(F.col("loan_score").isNotNull())
    top = portfolio.top_n(scores, [F.desc("loan_score"), F.asc("member_id")], 100)
    return top.select("position", "member_id", "loan_score", "loan_final_grade")


def score_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.exact_deciles(_frames(spark, source_dir).loan_scores, "loan_score")


def repayment_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _frames(spark, source_dir)
    return portfolio.repayment_progress(f.loans_clean, f.repayments_clean)


def late_fee_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _frames(spark, source_dir)
    return portfolio.late_fee_by_status(f.loans_clean, f.repayments_clean)


# ------------------------------------------------------------- monitoring


def approx_distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_members(_keyed_extract(spark, source_dir))


def approx_distinct_members_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_members_by_batch(_keyed_extract(spark, source_dir, "batch_id"))


def approx_income_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_income_quantiles(_frames(spark, source_dir).customers_final)


def approx_score_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_percentiles(_frames(spark, source_dir).loan_scores, "loan_score")


def approx_top_emp_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.top_titles(read_extract(spark, source_dir))


def borrower_link_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans grouped into components of plausibly the same applicant."""
    from loanwise.operators import linking
    from loanwise.plans.context import JobContext

    ctx = JobContext.from_session(spark, source_dir)
    return linking.borrower_components(read_extract(spark, source_dir), ctx.path("work/link_components"))
