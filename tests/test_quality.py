"""Quarantine laws and skew handling."""

from collections import Counter

from loanwise.operators import quality
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir


def test_quarantine_laws_on_odd_data(spark):
    f = LoanFrames(read_extract(spark, data_dir("odd")), "2019-01-01 00:00:00")
    bad = {r.member_id for r in f.bad_members.collect()}
    assert bad == {r.member_id for r in f.bad_members_union.collect()}
    for clean, final in [
        (f.customers_clean, f.customers_final),
        (f.delinquencies_clean, f.delinquencies_final),
        (f.record_details_clean, f.record_details_final),
    ]:
        kept = final.count()
        removed = clean.join(f.bad_members, "member_id", "left_semi").count()
        assert kept + removed == clean.count()
        assert final.groupBy("member_id").count().where("count > 1").count() == 0
        assert final.join(f.bad_members, "member_id", "left_semi").count() == 0


def test_hot_key_is_removed_before_the_shuffle(spark):
    # Made-up keys: one key holds a third of the rows.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(6000)] + [("dup", 1), ("dup", 2)]
    df = spark.createDataFrame(rows, "member_id string, v int")
    counts = quality.key_counts(df)
    heavy = quality.heavy_keys(counts.where("rows > 1"), limit=100)
    assert [r.member_id for r in heavy.collect()] == ["hot"]
    bad = quality.duplicate_keys(df)
    kept = quality.exclude_keys(df, bad, heavy=heavy)
    assert kept.count() == 6000
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_heavy_keys_bound(spark):
    rows = [(f"k{i % 50}",) for i in range(5000)]
    counts = quality.key_counts(spark.createDataFrame(rows, "member_id string"))
    assert quality.heavy_keys(counts, limit=10).count() <= 10


def test_quarantine_reasons_flags(spark):
    schema = "member_id string"
    customers = spark.createDataFrame([("a",), ("a",), ("b",)], schema)
    delinq = spark.createDataFrame([("b",), ("b",)], schema)
    details = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], schema)
    got = {r.member_id: tuple(r)[1:] for r in quality.quarantine_reasons(customers, delinq, details).collect()}
    assert got == {"a": (2, 0, 2, True, False, True), "b": (1, 2, 2, False, True, True)}


def test_row_conflicts_count_null_as_value(spark):
    df = spark.createDataFrame(
        [("m", "x", None), ("m", "x", "y"), ("n", "p", "q"), ("n", "p", "q")], "member_id string, a string, b string"
    )
    got = {r.member_id: (r.rows, r.differing_columns) for r in quality.row_conflicts(df, ["a", "b"]).collect()}
    assert got == {"m": (2, ["b"]), "n": (2, [])}


def test_only_rows_that_may_be_listed_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("'k' || id % 15000 AS member_id", "id % 3 AS n")
    listed = spark.range(0, 15_000, 50).selectExpr("'k' || id AS member_id")
    possible, others = quality.split_by_keys(rows, listed)
    assert possible.count() + others.count() == 20_000
    assert possible.count() < 1_000
    assert others.join(listed, "member_id").count() == 0
    keys = {r.member_id for r in listed.collect()}
    kept = Counter(r for r in rows.collect() if r.member_id not in keys)
    assert Counter(quality.exclude_keys(rows, listed).collect()) == kept
    assert quality.exclude_keys(rows, listed.where("false")).count() == 20_000


def test_repeats_are_removed_among_rows_of_repeated_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", None), ("c", None)], "member_id string, n int")
    repeated = quality.key_counts(rows).where("rows > 1")
    assert sorted(quality.distinct_rows(rows, repeated).collect(), key=repr) == sorted(rows.distinct().collect(), key=repr)
