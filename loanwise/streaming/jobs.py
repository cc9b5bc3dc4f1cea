"""Streaming jobs. Each takes a streaming DataFrame and a folder for its sink and
checkpoint, runs until all available input is processed, and returns the sink.

Restart safety: every query keeps its offsets and state in
``<folder>/_checkpoint``; a rerun after a stop resumes from the last committed
micro-batch. File sinks commit atomically per micro-batch, and changelog sinks
overwrite their own epoch partition, so a replayed micro-batch never doubles
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from loanwise.operators import cleaning, entities, servicing
from loanwise.streaming import changelog

# Lateness after which a day's update counts are final.
DAILY_COUNT_LATENESS = "2 days"

LATE_AFTER_SECONDS = servicing.LATE_AFTER_SECONDS


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _checkpoint(folder: str) -> str:
    return f"{folder}/_checkpoint"


def _append_files(df: DataFrame, folder: str, name: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", f"{folder}/data")
        .option("checkpointLocation", _checkpoint(folder))
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    _run(query)


def _changelog(df: DataFrame, folder: str, name: str, mode: str, transform=None) -> None:
    query = (
        df.writeStream.foreachBatch(changelog.epoch_writer(f"{folder}/log", transform))
        .option("checkpointLocation", _checkpoint(folder))
        .outputMode(mode)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    _run(query)


# ------------------------------------------------------------- extract rows


def stream_clean_loans(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Clean newly delivered extract rows into an append-only loan table.

    ``ingest_date`` is the processing time of each row's micro-batch.
    """
    cleaned = cleaning.clean_loans(entities.add_member_key(rows), as_of=None)
    _append_files(cleaned, folder, "clean_loans")
    return spark.read.schema(cleaned.schema).parquet(f"{folder}/data")


def stream_dedup(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Pass each (id, batch_id) on once, however late a row comes.

    The sink itself remembers what was passed on: it is partitioned by micro-batch and
    delivery, and a micro-batch reads only the ids of the deliveries that it brings. A
    replayed micro-batch overwrites its own partition.
    """
    sink, schema = f"{folder}/data", StructType([*rows.schema.fields]).add("epoch", "long")

    def passed_on(session: SparkSession) -> DataFrame:
        try:
            return session.read.schema(schema).option("basePath", sink).parquet(f"{sink}/epoch=*")
        except AnalysisException:
            return session.createDataFrame([], schema)

    def add_new(batch: DataFrame, epoch: int) -> None:
        deliveries = [r.batch_id for r in batch.select("batch_id").distinct().collect()]
        inside = F.col("batch_id").isin(deliveries) | (F.col("batch_id").isNull() & F.lit(None in deliveries))
        known = passed_on(batch.sparkSession).where(inside & (F.col("epoch") != epoch)).select("id", "batch_id").alias("known")
        same = F.col("new.id").eqNullSafe(F.col("known.id")) & F.col("new.batch_id").eqNullSafe(F.col("known.batch_id"))
        new = batch.dropDuplicates(["id", "batch_id"]).alias("new").join(known, same, "left_anti")
        new.write.mode("overwrite").partitionBy("batch_id").parquet(f"{sink}/epoch={epoch}")

    query = rows.writeStream.foreachBatch(add_new).option("checkpointLocation", _checkpoint(folder))
    _run(query.trigger(availableNow=True).queryName("extract_dedup").start())
    return passed_on(spark).select(*rows.columns)


def stream_duplicate_members(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Running row count per borrower key; the alert table holds keys seen on two
    or more rows, with their count so far."""
    counts = (
        entities.add_member_key(rows)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("total_cnt"))
    )
    _changelog(counts, folder, "duplicate_members", "update", lambda b: b.where(F.col("total_cnt") > 1))
    return changelog.current(spark, f"{folder}/log", ["member_id"], counts.schema)


# ------------------------------------------------------------ servicer feed


def _latest_per_loan(updates: DataFrame) -> DataFrame:
    order = ["update_ts", "update_id"]
    carried = [c for c in updates.columns if c not in order and c != "loan_id"]
    latest = F.max(F.struct(*[F.col(c) for c in order + carried])).alias("__v")
    return updates.groupBy("loan_id").agg(latest).select(
        "loan_id", *[F.col(f"__v.{c}").alias(c) for c in order + carried]
    )


def stream_latest_status(spark: SparkSession, updates: DataFrame, folder: str) -> DataFrame:
    """Latest update per loan by event time, then update id; a late update with
    an older event time never replaces a newer one."""
    latest = _latest_per_loan(updates)
    _changelog(latest, folder, "latest_status", "update")
    return changelog.current(spark, f"{folder}/log", ["loan_id"], latest.schema).select(*updates.columns)


def stream_daily_counts(spark: SparkSession, updates: DataFrame, folder: str) -> DataFrame:
    """Distinct updates per UTC day of event time and status, late rows included.

    Without a watermark no day is ever closed, so a late update is still counted
    in its day; each micro-batch rewrites only the days it changed.
    """
    per_day = (
        updates.dropDuplicates(["update_id"])
        .groupBy(F.window("update_ts", "1 day").start.alias("day_start"), "loan_status")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    _changelog(per_day, folder, "daily_counts", "update")
    return changelog.current(spark, f"{folder}/log", ["day_start", "loan_status"], per_day.schema)


def stream_watermarked_counts(spark: SparkSession, updates: DataFrame, folder: str,
                              lateness: str = DAILY_COUNT_LATENESS) -> DataFrame:
    """Daily update counts that are final once the watermark passes the day's
    end plus ``lateness``; updates arriving after that are dropped.

    The watermark follows event time (``update_ts``). Output rows appear only
    for closed days, once each, in append mode.
    """
    per_day = (
        updates.withWatermark("update_ts", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("update_ts", "1 day"), "loan_status")
        .agg(F.count(F.lit(1)).alias("updates"))
        .select(F.col("window.start").alias("day_start"), F.col("window.end").alias("day_end"),
                "loan_status", "updates")
    )
    _append_files(per_day, folder, "watermarked_counts")
    return spark.read.schema(per_day.schema).parquet(f"{folder}/data")


def stream_late_alerts(spark: SparkSession, updates: DataFrame, folder: str) -> DataFrame:
    """One alert per distinct update that arrived more than three days after it
    happened. Only late updates enter the de-duplication state."""
    micros = F.unix_micros("received_ts") - F.unix_micros("update_ts")
    late = updates.where(micros > LATE_AFTER_SECONDS * 1_000_000).dropDuplicates(["update_id"])
    alerts = late.select(
        "update_id", "loan_id", "servicer", "update_ts", "received_ts",
        servicing.lag_seconds().alias("lag_seconds"),
    )
    _append_files(alerts, folder, "late_alerts")
    return spark.read.schema(alerts.schema).parquet(f"{folder}/data")


# Buckets of the published repayment table; a micro-batch rewrites only the
# buckets that hold the loans it changed.
REPAYMENT_BUCKETS = 64


def _bucket(col: str = "loan_id", buckets: int = REPAYMENT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def stream_repayment_upsert(spark: SparkSession, updates: DataFrame, repayments: DataFrame, folder: str,
                            buckets: int = REPAYMENT_BUCKETS) -> DataFrame:
    """Keep the cleaned repayments current with the latest update per loan,
    merging into the published table after every micro-batch.

    The published table is partitioned by a hash bucket of ``loan_id``. Before
    the first micro-batch it is a copy of the cleaned repayments. Each
    micro-batch records the loans whose latest update changed in the changelog,
    then rewrites only the buckets holding those loans: their cleaned rows merged
    with the newest records of the changelog, as the snapshot merge does. A
    replayed micro-batch rewrites the same buckets with the same rows.
    """
    table = f"{folder}/table"
    log = f"{folder}/log"
    base = repayments.withColumn("bucket", _bucket(buckets=buckets))
    latest = _latest_per_loan(updates)
    seed = base.withColumn("updated_ts", F.lit(None).cast("timestamp"))
    schema = seed.schema
    # A table may be there and lack rows, if an earlier first copy was stopped: only the mark tells.
    try:
        spark.read.parquet(f"{folder}/copied").limit(1).collect()
    except AnalysisException:
        seed.write.mode("overwrite").partitionBy("bucket").parquet(table)
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/copied")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.epoch_writer(log)(batch, batch_id)
        touched = [r.bucket for r in batch.select(_bucket(buckets=buckets).alias("bucket")).distinct().collect()]
        if not touched:
            return
        current = changelog.current(spark, log, ["loan_id"], latest.schema)
        current = current.where(_bucket(buckets=buckets).isin(touched))
        part = servicing.merge_repayments(
            base.where(F.col("bucket").isin(touched)), servicing.applicable_repayment_updates(current)
        )
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(table)
        )

    query = (
        latest.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", _checkpoint(folder))
        .outputMode("update")
        .trigger(availableNow=True)
        .queryName("repayment_upsert")
        .start()
    )
    _run(query)
    return spark.read.schema(schema).parquet(table).select(*[c for c in schema.names if c != "bucket"])
