"""Stored summaries of deliveries: distinct borrowers of any range of batches without reading the extract again.

A summary is a HyperLogLog sketch. The sketch of several batches is the union of theirs, so a borrower in
more than one counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Binary logarithm of the sketch's registers: a standard error of 0.4 %, in 32 KB for each batch.
SKETCH_SIZE = 16
SUMMARY = "rows bigint, members binary, batch_id string"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per summarised batch: its exact ``rows``, and the sketch of its ``members``."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY)


def add_batches(keyed: DataFrame, path: str) -> list[str]:
    """Store a summary of each batch of ``keyed`` (``batch_id``, ``member_id``) that has none; return these batches.

    Only rows of new batches are read beyond their ``batch_id``. A batch's summary appears once it is
    complete, so a stopped call is repeated without harm.
    """
    done = {row.batch_id for row in stored_summaries(keyed.sparkSession, path).select("batch_id").collect()}
    new = sorted({row.batch_id for row in keyed.select("batch_id").distinct().collect()} - done)  # one name for each delivery
    if new:
        sketch = F.hll_sketch_agg("member_id", F.lit(SKETCH_SIZE)).alias("members")
        summaries = keyed.where(F.col("batch_id").isin(new)).groupBy("batch_id").agg(F.count("*").alias("rows"), sketch)
        writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(path)
    return new


def range_counts(summaries: DataFrame) -> DataFrame:
    """Per ``first_batch`` and ``last_batch`` the exact ``rows`` between them in text order, both included, and
    ``estimated_members``, their distinct borrowers (never more than the rows)."""
    # The summaries are as many as the batches; each goes to the ranges that begin with it or earlier.
    begun = F.collect_list("batch_id").over(Window.partitionBy(F.lit(0)).orderBy("batch_id"))
    parts = summaries.withColumn("begun", begun).select(F.explode("begun").alias("first_batch"), "batch_id", "rows", "members")
    upto = Window.partitionBy("first_batch").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    united = parts.select(
        "first_batch", F.col("batch_id").alias("last_batch"), F.sum("rows").over(upto).alias("rows"),
        F.hll_union_agg("members").over(upto).alias("members"),
    )
    estimate = F.least(F.hll_sketch_estimate("members"), "rows")
    return united.select("first_batch", "last_batch", "rows", estimate.alias("estimated_members"))
