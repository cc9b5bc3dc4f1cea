"""Streaming jobs: final sink content does not depend on how rows are grouped
into micro-batches, and a stopped query resumes without loss or duplicates."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanwise.operators import versions
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract, read_status_updates
from loanwise.streaming import jobs
from loanwise.streaming.sources import parquet_stream
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _landing(spark, df, parts, scratch, shuffle=True):
    """Write ``df`` as ``parts`` files in a new landing folder, rows in random
    order, so each micro-batch sees an arbitrary slice."""
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    ordered = df.orderBy(F.rand(7)) if shuffle else df
    ordered.repartition(parts).write.mode("overwrite").parquet(folder + "/in")
    return folder + "/in"


def _stream(spark, path, schema, n=1):
    return parquet_stream(spark, path, schema, max_files_per_trigger=n)


def _same(a, b):
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.fixture(scope="module")
def extract(spark):
    return read_extract(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def updates(spark):
    return read_status_updates(spark, data_dir("sf0.001"))


def test_dedup_and_duplicate_alerts_over_many_batches(spark, scratch, extract):
    src = _landing(spark, extract, 5, scratch)
    folder = tempfile.mkdtemp(dir=scratch)
    out = jobs.stream_dedup(spark, _stream(spark, src, extract.schema), folder + "/dedup")
    assert _same(out, extract.dropDuplicates(["id", "batch_id"]))
    alerts = jobs.stream_duplicate_members(spark, _stream(spark, src, extract.schema), folder + "/alerts")
    f = LoanFrames(extract)
    expected = f.record_counts.where("rows > 1").withColumnRenamed("rows", "total_cnt")
    assert _same(alerts.select("member_id", "total_cnt"), expected.select("member_id", "total_cnt"))


def test_clean_loans_stream_restarts_without_loss(spark, scratch, extract):
    src = _landing(spark, extract, 6, scratch)
    folder = tempfile.mkdtemp(dir=scratch) + "/clean"
    # First run sees only part of the files: a stop part-way.
    first_files = sorted(p for p in os.listdir(src) if p.endswith(".parquet"))
    partial = tempfile.mkdtemp(dir=scratch)
    os.makedirs(partial + "/in")
    for name in first_files[:3]:
        os.link(os.path.join(src, name), os.path.join(partial, "in", name))
    jobs.stream_clean_loans(spark, _stream(spark, partial + "/in", extract.schema), folder)
    for name in first_files[3:]:
        os.link(os.path.join(src, name), os.path.join(partial, "in", name))
    out = jobs.stream_clean_loans(spark, _stream(spark, partial + "/in", extract.schema), folder)
    expected = LoanFrames(extract).loans_clean.drop("ingest_date")
    assert _same(out.drop("ingest_date"), expected)
    assert out.where(F.col("ingest_date").isNull()).count() == 0


def test_status_streams_match_batch_results(spark, scratch, updates):
    src = _landing(spark, updates, 4, scratch)
    folder = tempfile.mkdtemp(dir=scratch)
    latest = jobs.stream_latest_status(spark, _stream(spark, src, updates.schema), folder + "/latest")
    assert _same(latest, versions.latest_status(updates))
    daily = jobs.stream_daily_counts(spark, _stream(spark, src, updates.schema), folder + "/daily")
    exp = (
        updates.dropDuplicates(["update_id"])
        .groupBy(F.date_trunc("day", "update_ts").alias("day_start"), "loan_status")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    assert _same(daily, exp)
    alerts = jobs.stream_late_alerts(spark, _stream(spark, src, updates.schema), folder + "/late")
    micros = F.unix_micros("received_ts") - F.unix_micros("update_ts")
    exp_alerts = updates.dropDuplicates(["update_id"]).where(micros > 259200 * 1_000_000)
    assert alerts.count() == exp_alerts.count()
    assert alerts.select("update_id").distinct().count() == alerts.count()


def test_watermarked_counts_close_days(spark, scratch, updates):
    src = _landing(spark, updates.orderBy("received_ts"), 4, scratch, shuffle=False)
    out = jobs.stream_watermarked_counts(spark, _stream(spark, src, updates.schema), tempfile.mkdtemp(dir=scratch))
    full = updates.dropDuplicates(["update_id"]).count()
    emitted = out.agg(F.sum("updates")).first()[0] or 0
    assert 0 < emitted <= full
    assert out.groupBy("day_start", "loan_status").count().where("count > 1").count() == 0


def test_dedup_keeps_rows_that_come_months_late(spark, scratch):
    import datetime as dt

    schema = "id long, batch_id string, extract_ts timestamp"
    source, folder = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    day = lambda month: dt.datetime(2019, month, 1)
    found = None
    for rows in ([(1, "b12", day(12)), (1, "b12", day(12))], [(2, "b01", day(1)), (1, "b12", day(12)), (None, None, None)], [(2, "b01", day(1)), (None, None, None)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        found = jobs.stream_dedup(spark, spark.readStream.schema(schema).parquet(source), folder)
    assert sorted(((r.id, r.batch_id) for r in found.collect()), key=str) == [(1, "b12"), (2, "b01"), (None, None)]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_single_file_is_streamed_from_any_file_system(spark, scratch, updates, scheme):
    path = f"{scheme}{data_dir('sf0.001')}/status_updates.parquet"
    out = jobs.stream_late_alerts(spark, _stream(spark, path, updates.schema), tempfile.mkdtemp(dir=scratch) + "/late")
    late = updates.where(F.unix_micros("received_ts") - F.unix_micros("update_ts") > 3 * 86400 * 1_000_000)
    assert out.count() == late.select("update_id").distinct().count() > 0
