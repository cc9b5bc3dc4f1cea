"""Keyed tables kept current by streaming queries, stored as a changelog.

Each micro-batch writes the rows it changed into its own partition
``epoch=<batch id>``, overwriting only that partition, so a replayed batch
replaces its earlier attempt instead of adding rows. The current table is the
newest row per key over all epochs, computed with a partial aggregation. The
cost of a micro-batch is proportional to the rows it changed, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

EPOCH = "epoch"


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch to the changelog at
    ``path`` as partition ``epoch=<batch id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        (
            rows.withColumn(EPOCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(path)
        )

    return write


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All epochs of the changelog at ``path``; empty with ``schema`` (plus the
    epoch column) if nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], StructType(list(schema.fields) + [StructField(EPOCH, LongType())]))


def current(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Newest row per key over all epochs of the changelog at ``path``."""
    log = read_log(spark, path, schema)
    cols = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = F.max(F.struct(F.col(EPOCH), *[F.col(c) for c in cols])).alias("__v")
    out = log.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in cols])
