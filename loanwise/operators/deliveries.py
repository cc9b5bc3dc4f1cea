"""Incremental application of weekly extract batches to a loan table keyed by id.

The target is log-structured: applying a batch writes that batch's rows, one per
id, into the partition ``batch_id=<batch>`` of ``<target>/applied``, replacing
any earlier attempt, and then records the batch in ``<target>/_applied``. The
current table is the row of each id from its greatest applied batch, which is
what applying the batches as upserts in ascending order gives. Applying a batch
again rewrites its own partition with the same rows, and a stop between the two
writes leaves a batch that the next run applies again, so a rerun resumes at the
first unapplied batch and always converges to the same table. Each run costs one
pass over the new batches, not a rewrite of the whole table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanwise.operators.versions import latest_by


def applied_batches(spark: SparkSession, target: str) -> set[str]:
    try:
        rows = spark.read.parquet(f"{target}/_applied").select("batch_id").distinct().collect()
    except AnalysisException:
        return set()
    return {r.batch_id for r in rows}


def pending_batches(spark: SparkSession, extract: DataFrame, target: str) -> list[str]:
    """Batches of ``extract`` not yet applied to ``target``, in ascending order."""
    names = extract.select("batch_id").distinct().collect()  # one name for each delivery
    done = applied_batches(spark, target)
    return sorted(r.batch_id for r in names if r.batch_id not in done)


def apply_batches(spark: SparkSession, extract: DataFrame, target: str) -> list[str]:
    """Apply every pending batch of ``extract`` to ``target``; return them.

    All pending batches are written by one job with dynamic partition overwrite,
    which replaces exactly their partitions; the log of applied batches is
    written after that job commits.
    """
    pending = pending_batches(spark, extract, target)
    if not pending:
        return []
    rows = extract.where(F.col("batch_id").isin(pending)).dropDuplicates(["batch_id", "id"])
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{target}/applied")
    )
    log = spark.createDataFrame([(b,) for b in pending], "batch_id string")
    log.write.mode("append").parquet(f"{target}/_applied")
    return pending


def current_table(spark: SparkSession, target: str, columns, schema=None) -> DataFrame:
    """The target after all applied batches: per id, its row of the greatest
    applied batch. Empty (with ``schema``) when no batch has been applied."""
    reader = spark.read.option("basePath", f"{target}/applied")
    if schema is not None:
        reader = reader.schema(schema)  # else a batch named 007 would be read as the number 7
    try:
        applied = reader.parquet(f"{target}/applied")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).select(*columns)
    applied = applied.withColumn("batch_id", F.col("batch_id").cast("string"))
    return latest_by(applied, "id", ["batch_id"], list(columns)).select(*columns)
