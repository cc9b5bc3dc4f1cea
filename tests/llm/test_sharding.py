"""The hash tree moves only what it must, and slots have no gaps."""

from collections import Counter

from pyspark.sql import functions as F

from loanwise.llm.jobs import document_shards
from loanwise.llm.sharding import Shard, even_tree, grown, with_shard, with_slots
from tests.conftest import data_dir


def test_a_new_shard_only_takes_rows(spark):
    tree = even_tree(8)
    keys = with_shard(with_shard(spark.range(40_000).withColumnRenamed("id", "doc_id"), tree), grown(tree), to="later")
    moved = keys.where("shard != later")
    assert {r.later for r in moved.select("later").distinct().collect()} == {8}
    assert abs(moved.count() - 40_000 / 9) < 400
    assert all(abs(r["count"] - 5_000) < 400 for r in keys.groupBy("shard").count().collect())


def test_weights_hold_and_movement_stays_in_changed_subtrees(spark):
    tree = [Shard(0, ("a", "a1"), 3), Shard(1, ("a", "a2"), 1), Shard(2, ("b", "b1"), 2), Shard(3, ("b", "b1"), 2)]
    swapped = [Shard(0, ("a", "a1"), 1), Shard(1, ("a", "a2"), 3), *tree[2:]]
    keys = with_shard(with_shard(spark.range(40_000).withColumnRenamed("id", "doc_id"), tree), swapped, to="later").collect()
    share = Counter(r.shard for r in keys)
    assert all(abs(share[s.number] / 40_000 - s.weight / 8) < 0.01 for s in tree)
    assert {r.later for r in keys if r.shard == 2} == {2} and {r.later for r in keys if r.shard == 3} == {3}


def test_documents_with_odd_rows(spark):
    rows = document_shards(spark, data_dir("odd")).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.size >= 1 and r.grown_shard in (r.shard, 8)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_repeated_null_and_no_keys(spark):
    docs = spark.createDataFrame([(None,), (None,), (5,), (5,), (5,)], "doc_id long").withColumn("part", F.lit("x")).repartition(4)
    rows = with_slots(with_shard(docs, even_tree(3))).collect()
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1 and len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 5
    assert with_slots(with_shard(docs.limit(0), even_tree(3))).count() == 0
