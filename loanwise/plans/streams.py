"""Named streaming jobs, each a function of ``(spark, source_dir)``: the input
table is read as a file stream and the sink lives under the output root in
``streams/<job>-v<library version>``. A rerun resumes from the job's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanwise import __version__
from loanwise.plans.context import JobContext
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import EXTRACT, STATUS_UPDATES, read_extract, read_status_updates, table_path
from loanwise.streaming import jobs
from loanwise.streaming.sources import parquet_stream


def _setup(spark: SparkSession, source_dir: str, table: str, name: str):
    ctx = JobContext.from_session(spark, source_dir)
    reader = read_extract if table == EXTRACT else read_status_updates
    schema = reader(spark, source_dir).schema
    stream = parquet_stream(spark, table_path(source_dir, table), schema)
    # A checkpoint belongs to one definition of its query, so the folder carries
    # the library version: a new version starts its own checkpoint instead of
    # resuming one whose state it cannot read.
    return ctx, stream, ctx.path(f"streams/{name}-v{__version__}")


def extract_stream_clean_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, EXTRACT, "extract_clean_loans")
    return jobs.stream_clean_loans(spark, stream, folder)


def extract_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, EXTRACT, "extract_dedup")
    return jobs.stream_dedup(spark, stream, folder)


def duplicate_member_stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, EXTRACT, "duplicate_member_alerts")
    return jobs.stream_duplicate_members(spark, stream, folder)


def status_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, STATUS_UPDATES, "status_latest")
    return jobs.stream_latest_status(spark, stream, folder)


def status_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, STATUS_UPDATES, "status_daily_counts")
    return jobs.stream_daily_counts(spark, stream, folder)


def status_stream_watermarked_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, STATUS_UPDATES, "status_watermarked_counts")
    return jobs.stream_watermarked_counts(spark, stream, folder)


def late_update_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stream, folder = _setup(spark, source_dir, STATUS_UPDATES, "late_update_alerts")
    return jobs.stream_late_alerts(spark, stream, folder)


def repayment_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, stream, folder = _setup(spark, source_dir, STATUS_UPDATES, "repayment_upsert")
    repayments = LoanFrames(read_extract(spark, source_dir), ctx.as_of).repayments_clean
    return jobs.stream_repayment_upsert(spark, stream, repayments, folder)
