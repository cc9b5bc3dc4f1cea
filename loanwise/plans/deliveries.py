"""Named jobs over delivered CSV lines, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators import deliveries as merge
from loanwise.operators import quality, scoring, servicing, versions
from loanwise.plans.context import JobContext
from loanwise.plans.frames import JOB_COLUMNS, LoanFrames, use_stored
from loanwise.plans.publish import publish_parquet
from loanwise.sources import delivered_csv
from loanwise.sources.tables import read_extract, read_extract_lines, read_followup_lines

VALIDATED = "deliveries/validated_lines"
REJECTED = "deliveries/rejected_lines"


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_csv.parse_lines(read_extract_lines(spark, source_dir))


def extract_lines_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_csv.typed_lines(_parsed(spark, source_dir))


def extract_lines_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_csv.rejected_lines(_parsed(spark, source_dir))


def extract_lines_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the valid lines as table ``delivered_loans`` and quarantine the
    rejected lines with their reason; return the valid lines."""
    ctx = JobContext.from_session(spark, source_dir)
    parsed = publish_parquet(ctx, _parsed(spark, source_dir), "deliveries/parsed_lines")
    publish_parquet(ctx, delivered_csv.rejected_lines(parsed), REJECTED)
    valid = delivered_csv.validated_lines(parsed)
    schema = [(f.name, f.dataType.simpleString()) for f in valid.schema.fields]
    return publish_parquet(ctx, valid, VALIDATED, "delivered_loans", schema)


def delivered_lines_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores before and after the delivered lines of both deliveries replace or add
    their loans; malformed lines are set aside with their reason.

    Of several lines for one loan the last counts: later delivery, then file and
    line. The loans on either side are stored once and scored from there.
    """
    ctx = JobContext.from_session(spark, source_dir)
    deliveries = (read_extract_lines(spark, source_dir), read_followup_lines(spark, source_dir))
    parsed = [delivered_csv.parse_lines(lines).withColumn("delivery", F.lit(i)) for i, lines in enumerate(deliveries)]
    lines = publish_parquet(ctx, parsed[0].unionByName(parsed[1]), "deliveries/scored_lines")
    publish_parquet(ctx, delivered_csv.rejected_lines(lines), "deliveries/scored_lines_rejected")

    order = ["delivery", "file_name", "line_no", "line_id"]
    delivered = versions.latest_by(lines.where("reason is null"), "id", order, JOB_COLUMNS).select(*JOB_COLUMNS)
    current = versions.extract_latest_version(read_extract(spark, source_dir), JOB_COLUMNS)
    before = publish_parquet(ctx, current, "deliveries/loans_before")
    replaced = lines.where("reason is null").select("id").distinct()
    merged = quality.exclude_keys(before, replaced, "id").unionByName(delivered)
    after = publish_parquet(ctx, merged, "deliveries/loans_after")
    return servicing.grade_moves(*[_scores_of_versions(ctx, loans, side) for loans, side in ((before, "before"), (after, "after"))])


def _scores_of_versions(ctx: JobContext, loans: DataFrame, side: str) -> DataFrame:
    """Scores of ``loans`` that have one row for each id, so that every row pairs with its own repayment."""
    frames = LoanFrames(loans, ctx.as_of)
    use_stored(frames, "repeated_members", publish_parquet(ctx, frames.repeated_members, f"deliveries/repeated_members_{side}"))
    use_stored(frames, "scoring_inputs", scoring.own_row_inputs(frames.exclude_bad(frames.keyed)))
    return frames.loan_scores


def extract_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the extract's weekly batches, in order, as upserts into the loan
    table ``loan_extract_current`` kept under the output root; a rerun applies
    only batches that are not applied yet. Returns the table after all batches."""
    ctx = JobContext.from_session(spark, source_dir)
    extract = read_extract(spark, source_dir)
    target = ctx.path("deliveries/extract_by_id")
    merge.apply_batches(spark, extract, target)
    current = merge.current_table(spark, target, extract.columns, extract.schema)
    schema = [(f.name, f.dataType.simpleString()) for f in current.schema.fields]
    return publish_parquet(ctx, current, "deliveries/extract_current", "loan_extract_current", schema)
