"""Stored batch summaries, overview totals and statuses at delivery on rows that the tests build."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanwise.jobs import job
from loanwise.operators import joins, summaries
from loanwise.operators.entities import add_member_key
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_ranges_are_close_to_exact_counts(spark, fresh_root, name):
    source = data_dir(name)
    members = {}
    for r in add_member_key(read_extract(spark, source)).select("batch_id", "member_id").collect():
        members.setdefault(r.batch_id, []).append(r.member_id)
    rows = job("member_counts_by_batch_range")(spark, source).collect()
    assert len(rows) == len(members) * (len(members) + 1) // 2
    for r in rows:
        inside = [m for batch, ms in members.items() if r.first_batch <= batch <= r.last_batch for m in ms]
        assert r.rows == len(inside)
        assert abs(r.estimated_members - len(set(inside))) <= max(1, 0.02 * len(set(inside)))


def test_a_new_batch_is_added_without_reading_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "summaries")
    assert summaries.range_counts(summaries.stored_summaries(spark, path)).collect() == []
    rows = lambda batch, n: spark.range(n).select(F.lit(batch).alias("batch_id"), F.col("id").cast("string").alias("member_id"))
    assert summaries.add_batches(rows("007", 50), path) == ["007"]
    before = summaries.range_counts(summaries.stored_summaries(spark, path)).collect()
    # The earlier batch's rows are gone by now; its summary stays, and its name stays a text.
    assert summaries.add_batches(rows("010", 70), path) == ["010"]
    assert summaries.add_batches(rows("010", 70), path) == []
    after = sorted(map(tuple, summaries.range_counts(summaries.stored_summaries(spark, path)).collect()))
    assert after == [("007", "007", 50, 50), ("007", "010", 120, 70), ("010", "010", 70, 70)]
    assert tuple(before[0]) in after


def test_a_key_with_thousands_of_rows_is_counted_in_full(spark):
    n = 100_000
    many = spark.range(n)
    money = lambda value: F.lit(Decimal(value)).cast("decimal(18,2)")
    key = F.lit("m").alias("member_id")
    totals = joins.overview_totals(
        many.select(key, F.lit("TX").alias("address_state")),
        many.select(key, F.col("id").alias("loan_id"), F.lit(None).cast("string").alias("loan_purpose"), money("0.01").alias("funded_amount")),
        spark.range(10).select((F.col("id") * 0).alias("loan_id"), money("2.00").alias("total_principal_received")),
        many.select(key, money("0").alias("delinq_amnt")), many.select(key),
    ).collect()
    loan_rows = n - 1 + 10
    assert [tuple(r) for r in totals] == [(
        "TX", None, Decimal(n**3 * loan_rows), 1, Decimal(n**3 * loan_rows) / 100, Decimal(n**3 * 20), Decimal(0),
    )]
