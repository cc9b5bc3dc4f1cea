"""Named jobs of the loan pipeline, each a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs
that publish data write under the session's output root and register tables in
its database (see :mod:`loanwise.plans.context`), then return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise import schemas as S
from loanwise.operators import cleaning, entities, quality, scoring
from loanwise.operators.policy import CORRECTED, STANDARD, load_policies
from loanwise.plans import pipeline
from loanwise.plans.context import JobContext
from loanwise.plans.frames import LoanFrames
from loanwise.plans.publish import publish_dual, publish_parquet
from loanwise.sources.tables import read_extract, read_policies


def _frames(spark: SparkSession, source_dir: str, ctx: JobContext | None = None) -> LoanFrames:
    as_of = ctx.as_of if ctx is not None else None
    return LoanFrames(read_extract(spark, source_dir), as_of)


def _ctx(spark: SparkSession, source_dir: str) -> JobContext:
    return JobContext.from_session(spark, source_dir)


# ------------------------------------------------------------ keys and split


def member_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower key of every extract row."""
    return entities.member_keys(read_extract(spark, source_dir))


def raw_entity_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four raw entity extracts as CSV; return each one's row count."""
    ctx = _ctx(spark, source_dir)
    frames = _frames(spark, source_dir)
    written = pipeline.write_raw_zone(ctx, frames.keyed)
    return spark.createDataFrame(list(written.items()), "entity string, row_count bigint")


# ------------------------------------------------------------------ cleaning


def customers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir, ctx).customers_clean
    return publish_dual(ctx, df, S.CLEAN_CUSTOMERS, "customer", S.CUSTOMERS_CLEAN_SCHEMA)


def loans_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir, ctx).loans_clean
    return publish_dual(ctx, df, S.CLEAN_LOANS, "loan", S.LOANS_CLEAN_SCHEMA)


def repayments_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir, ctx).repayments_clean
    return publish_dual(ctx, df, S.CLEAN_REPAYMENTS, "loan_repayment", S.REPAYMENTS_CLEAN_SCHEMA)


def delinquencies_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir).delinquencies_clean
    return publish_dual(ctx, df, S.CLEAN_DELINQUENCIES, "loan_defaulter_deling", S.DELINQUENCIES_SCHEMA)


def record_details_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir).record_details_clean
    return publish_dual(
        ctx, df, S.CLEAN_RECORD_DETAILS, "loan_defaulter_detail_records_enq", S.RECORD_DETAILS_SCHEMA
    )


def flagged_members(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    return publish_dual(ctx, _frames(spark, source_dir).flagged_members, S.CLEAN_FLAGGED)


def emp_length_floor_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Floor of the mean employment length that fills gaps in the customers."""
    frames = _frames(spark, source_dir)
    return cleaning.floor_mean(cleaning.customers_before_imputation(frames.keyed), "emp_length")


def loans_clean_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.loans_rejects(read_extract(spark, source_dir))


def repayments_clean_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repayments_rejects(read_extract(spark, source_dir))


def repaired_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repaired_payments(read_extract(spark, source_dir))


# ---------------------------------------------------------------- quarantine


def bad_members_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the duplicate-key lists and their union; return the union."""
    ctx = _ctx(spark, source_dir)
    frames = _frames(spark, source_dir, ctx)
    pipeline.store_loans(ctx, frames)
    return pipeline.write_bad_zone(ctx, frames)


def customers_final(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir, ctx).customers_final
    return publish_parquet(ctx, df, S.FINAL_CUSTOMERS, "customer_new", S.CUSTOMERS_CLEAN_SCHEMA)


def delinquencies_final(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir).delinquencies_final
    return publish_parquet(ctx, df, S.FINAL_DELINQUENCIES, "loan_defaulter_deling_new", S.DELINQUENCIES_SCHEMA)


def record_details_final(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _ctx(spark, source_dir)
    df = _frames(spark, source_dir).record_details_final
    return publish_parquet(
        ctx, df, S.FINAL_RECORD_DETAILS, "loan_defaulter_detail_records_enq_new", S.RECORD_DETAILS_SCHEMA
    )


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _frames(spark, source_dir)
    return quality.quarantine_reasons(f.customers_clean, f.delinquencies_clean, f.record_details_clean)


def customer_row_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which attributes disagree between the cleaned rows of one borrower key."""
    compare = [c for c, _ in S.CUSTOMERS_CLEAN_SCHEMA if c not in ("member_id", "ingest_date")]
    return quality.row_conflicts(_frames(spark, source_dir).customers_clean, compare)


# ------------------------------------------------------------------- scoring


def loan_payment_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _frames(spark, source_dir).payment_pairs.drop("loan_status")


def payment_history_points(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = _frames(spark, source_dir).payment_pairs
    return scoring.with_points(pairs, STANDARD, scoring.PAYMENT_POINTS).select(
        "member_id", "loan_id", *scoring.PAYMENT_POINTS
    )


def default_history_points(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _frames(spark, source_dir)
    joined = scoring.join_credit_history(f.payment_pairs, f.record_details_final, f.delinquencies_final)
    points = scoring.PAYMENT_POINTS + scoring.DEFAULT_POINTS
    return scoring.with_points(joined, STANDARD, points).select("member_id", *points)


def member_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return _frames(spark, source_dir).points(STANDARD).withColumn(
        "grade_pts", F.col("grade_pts").cast("double")
    )


def loan_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: standard-policy score and grade per borrower, written to the
    processed zone."""
    ctx = _ctx(spark, source_dir)
    return publish_parquet(ctx, _frames(spark, source_dir).loan_scores, S.SCORES)


def corrected_policy_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _frames(spark, source_dir).corrected_scores


def policy_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores under every parameter set of the policy table."""
    policies = load_policies(read_policies(spark, source_dir))
    return scoring.rescore_policies(_frames(spark, source_dir).scoring_inputs, policies)


def grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = _frames(spark, source_dir).loan_scores
    return scores.groupBy("loan_final_grade").agg(
        F.count(F.lit(1)).alias("members"), F.avg("loan_score").alias("avg_score")
    )


def policy_grade_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of standard and corrected grades, from one scoring pass."""
    f = _frames(spark, source_dir)
    both = f.scoring_inputs.select(
        scoring.final_grade(scoring.score_expr(STANDARD), STANDARD).alias("standard_grade"),
        scoring.final_grade(scoring.score_expr(CORRECTED), CORRECTED).alias("corrected_grade"),
    )
    return both.groupBy("standard_grade", "corrected_grade").agg(F.count(F.lit(1)).alias("members"))


def unscored_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers that pass quarantine but get no score, with the first missing input."""
    f = _frames(spark, source_dir)
    return scoring.unscored_reasons(f.keyed, f.repayments_clean, f.bad_members, heavy=f.heavy_members)


def score_reason_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score, grade and the three point rules that cost each borrower the most."""
    points = scoring.with_points(_frames(spark, source_dir).scoring_inputs, STANDARD)
    score = scoring.score_column(STANDARD)
    return points.select(
        "member_id",
        score.cast("double").alias("loan_score"),
        scoring.final_grade(score, STANDARD).alias("loan_final_grade"),
        *scoring.reason_columns(STANDARD),
    )


def null_score_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.null_point_columns(_frames(spark, source_dir).points(STANDARD))


# ----------------------------------------------------- overview and catalog


def customer_loan_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the cleaned tables, then the overview as a view and a snapshot
    table; return the snapshot."""
    ctx = _ctx(spark, source_dir)
    frames = _frames(spark, source_dir, ctx)
    pipeline.store_loans(ctx, frames)
    pipeline.write_cleaned_zone(ctx, frames)
    pipeline.publish_overview(ctx, frames)
    return spark.table(ctx.table(S.OVERVIEW_TABLE))


def catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the cleaned and quarantined tables; return each table's row count."""
    ctx = _ctx(spark, source_dir)
    frames = _frames(spark, source_dir, ctx)
    pipeline.store_loans(ctx, frames)
    pipeline.write_cleaned_zone(ctx, frames)
    pipeline.write_bad_zone(ctx, frames)
    pipeline.write_final_zone(ctx, frames)
    return pipeline.catalog_row_counts(spark, ctx.database)


def loan_scoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job under the session's settings."""
    return pipeline.run_from_session(spark, source_dir)


def csv_scoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job from delivered CSV lines, scored with the session's policy
    (``strict`` if none is chosen), into a root and a database of its own."""
    ctx = _ctx(spark, source_dir)
    root = f"{ctx.root}/from_csv"
    return pipeline.run_csv_pipeline(spark, source_dir, root, ctx.policy or "strict", ctx.as_of_value, f"{ctx.database}_csv")


def scoring_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole job twice into the same root, the way a restart after a stop
    or a finished run does; the second run replaces every output of the first."""
    pipeline.run_from_session(spark, source_dir)
    return pipeline.run_from_session(spark, source_dir)
