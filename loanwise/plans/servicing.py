"""Named jobs over the servicer feed, each a function of ``(spark, source_dir)``.

Merges publish a new copy of the cleaned table and point its catalog table at
it. The copy is a pure function of the originally cleaned table and the feed, so
running a merge again with the same updates gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanwise import schemas as S
from loanwise.operators import history, scoring, servicing, versions
from loanwise.operators.policy import STANDARD
from loanwise.plans.context import JobContext
from loanwise.plans.frames import LoanFrames, use_stored
from loanwise.plans.pipeline import store_loans
from loanwise.plans.publish import publish_dual, publish_parquet
from loanwise.sources.tables import read_extract, read_status_updates

DEDUP_UPDATES = "servicing/status_updates_dedup"
UNKNOWN_LOAN_UPDATES = "servicing/unknown_loan_updates"
LOANS_WITH_STATUS = "cleaned/loans_status_merged"
REPAYMENTS_WITH_UPDATES = "cleaned/repayments_updates_merged"


def schema_of(df: DataFrame):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def status_updates_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed without re-sent copies, published as table ``status_updates``."""
    ctx = JobContext.from_session(spark, source_dir)
    df = versions.status_updates_dedup(read_status_updates(spark, source_dir))
    return publish_parquet(ctx, df, DEDUP_UPDATES, "status_updates", schema_of(df))


def loan_status_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions.latest_status(read_status_updates(spark, source_dir))


def orphan_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return servicing.orphan_updates(read_status_updates(spark, source_dir), read_extract(spark, source_dir))


def update_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return servicing.update_lag_report(read_status_updates(spark, source_dir), read_extract(spark, source_dir))


def servicer_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which servicers send incomplete, repeated or ambiguous updates."""
    return servicing.servicer_data_quality(read_status_updates(spark, source_dir))


def status_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per period a loan's status held, from the servicer feed."""
    return history.status_versions(read_status_updates(spark, source_dir))


def status_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitions between consecutive status versions."""
    return servicing.roll_rates(history.status_versions(read_status_updates(spark, source_dir)))


def _published(ctx: JobContext, frames: LoanFrames) -> tuple[DataFrame, DataFrame]:
    """The cleaned loans and repayments as published by the batch job."""
    loans = publish_dual(ctx, frames.loans_clean, S.CLEAN_LOANS, "loan", S.LOANS_CLEAN_SCHEMA)
    repayments = publish_dual(
        ctx, frames.repayments_clean, S.CLEAN_REPAYMENTS, "loan_repayment", S.REPAYMENTS_CLEAN_SCHEMA
    )
    return loans, repayments


def merge_loan_status(ctx: JobContext, loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the latest statuses into the published loans; set aside the updates
    of loans that are not in the table."""
    merged = servicing.merge_status(loans, versions.latest_status(updates))
    unknown = versions.status_updates_dedup(updates).join(
        loans.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    publish_parquet(ctx, unknown, UNKNOWN_LOAN_UPDATES)
    return publish_parquet(ctx, merged, LOANS_WITH_STATUS, "loan", schema_of(merged))


def merge_repayment_figures(ctx: JobContext, repayments: DataFrame, updates: DataFrame) -> DataFrame:
    applicable = servicing.applicable_repayment_updates(versions.latest_status(updates))
    merged = servicing.merge_repayments(repayments, applicable)
    return publish_parquet(ctx, merged, REPAYMENTS_WITH_UPDATES, "loan_repayment", schema_of(merged))


def loan_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.from_session(spark, source_dir)
    frames = LoanFrames(read_extract(spark, source_dir), ctx.as_of)
    loans, _ = _published(ctx, frames)
    return merge_loan_status(ctx, loans, read_status_updates(spark, source_dir))


def repayment_snapshot_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.from_session(spark, source_dir)
    frames = LoanFrames(read_extract(spark, source_dir), ctx.as_of)
    _, repayments = _published(ctx, frames)
    return merge_repayment_figures(ctx, repayments, read_status_updates(spark, source_dir))


def _rescored(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ctx = JobContext.from_session(spark, source_dir)
    frames = LoanFrames(read_extract(spark, source_dir), ctx.as_of)
    store_loans(ctx, frames)
    loans, repayments = _published(ctx, frames)
    use_stored(frames, "repayments_clean", repayments)
    old = frames.scores(STANDARD)
    updates = read_status_updates(spark, source_dir)
    merged_loans = merge_loan_status(ctx, loans, updates)
    merged_repayments = merge_repayment_figures(ctx, repayments, updates)
    inputs = scoring.single_row_inputs(frames.keyed, merged_repayments, frames.bad_members, heavy=frames.heavy_members)
    return old, scoring.score_members(servicing.with_merged_status(inputs, merged_loans), STANDARD)


def rescore_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores after merging the latest servicer status and repayment figures;
    the quarantine is that of the original tables."""
    return _rescored(spark, source_dir)[1]


def score_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    old, new = _rescored(spark, source_dir)
    return servicing.score_changes(old, new)
