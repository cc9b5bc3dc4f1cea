"""Linking loans that plausibly belong to one applicant.

Two loan ids are linked when a row of each has the same borrower key, or when
both rows have at least ``MIN_FILLED`` of the nine key attributes and agree on
every attribute that is non-NULL in both. Components are the transitive closure.

No pair of rows is ever enumerated. For tuples with non-NULL masks S and M, the
link condition is equality of their values on S & M; so all tuples of mask S and
all tuples of mask M with the same values there are linked to each other, a
complete bipartite block. Each block becomes one hub node joined to its tuples
(through their borrower keys), which preserves the components with a number of
edges linear in the number of distinct tuples. A block counts only when both of
its masks are present. Masks have nine bits, so at most 256 of them can qualify;
that bounds the list broadcast to every task.

Loans are grouped under their borrower key before the rounds: only keys, block
hubs and the few loans that appear under several keys form the graph, so a key
shared by very many loans (all attributes withheld) is a single node there.
Components are then found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014), which needs a logarithmic number of rounds. Every round is written to the
job's work folder and read back, so lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions import member_key
from loanwise.schemas import KEY_ATTRIBUTES

MIN_FILLED = 5

#: Bits of the bitmap of blocks: 32 MB, whatever the number of loans. More let fewer tuples pass for nothing.
BITMAP_BITS = 28

# Loan ids are shifted into [0, 2^64) and written with 20 digits so that text
# order equals numeric order; hubs sort after every loan id.
_SHIFT = 9223372036854775808


def _id_node(col: Column) -> Column:
    shifted = col.cast("decimal(20,0)") + F.lit(str(_SHIFT)).cast("decimal(20,0)")
    return F.concat(F.lit("0:"), F.lpad(shifted.cast("string"), 20, "0"))


def _node_id(node: Column) -> Column:
    return (F.substring(node, 3, 20).cast("decimal(21,0)") - F.lit(str(_SHIFT)).cast("decimal(21,0)")).cast("bigint")


def _hub_node(key: Column) -> Column:
    return F.concat(F.lit("1:"), key)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _masked_tuples(rows: DataFrame, attrs, min_filled: int) -> DataFrame:
    """Distinct attribute tuples with at least ``min_filled`` non-NULL values,
    with their borrower key and non-NULL mask."""
    bits = [F.when(F.col(a).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, a in enumerate(attrs)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask + b
    filled = sum(F.col(a).isNotNull().cast("int") for a in attrs)
    return (
        rows.where(filled >= min_filled)
        .select("member_id", *[F.col(a).cast("string").alias(a) for a in attrs], mask.alias("mask"))
        .distinct()
    )


def _by_hash(mask: np.ndarray, hashes: np.ndarray, order: list[int], wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the tuples of each mask and each other mask for which ``wanted(own place, other place)`` holds in
    ``order``: the other mask, the tuples' rows, and 64-bit hashes of the blocks they share with it."""
    place = {m: at for at, m in enumerate(order)}
    for own in np.unique(mask).tolist():
        rows = np.flatnonzero(mask == own)
        values = hashes[:, rows]
        for other in order:
            if other != own and wanted(place[own], place[other]):
                common = [i for i in range(len(hashes)) if own & other & 1 << i]
                salt = np.uint64((min(own, other) << 16 | max(own, other)) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
                x = values[common].sum(axis=0, dtype=np.uint64) + salt
                x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
                yield other, rows, x ^ (x >> np.uint64(33))


def _bits(blocks: np.ndarray) -> list[np.ndarray]:
    """The places of each block in the bitmap."""
    return [
        (blocks * np.uint64(odd) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
        for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
    ]


def _columns(batch: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    mask, *hashes = [column.to_numpy(zero_copy_only=False) for column in batch]
    return mask, np.stack(hashes).view(np.uint64)


def _lists(rows: list[np.ndarray], values: list[np.ndarray], n: int, kind: pa.DataType) -> pa.Array:
    """One list for each of ``n`` rows, of the values that belong to it."""
    rows, values = np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *values])
    ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=n))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[np.argsort(rows, kind="stable")], kind))


def _with_candidates(tuples: DataFrame, attrs) -> DataFrame:
    """``tuples`` once for each ``other`` mask with which they may share a block.

    Nearly all tuples have one of a few masks, and nearly all masks are rare. So of two masks, the tuples of
    the rarer one note their blocks in a bitmap of fixed size, and those of the commoner one only go on where
    the bitmap has their block. It may let a few others pass but loses none.
    """
    order = [row["mask"] for row in tuples.groupBy("mask").count().orderBy(F.desc("count"), "mask").collect()]
    hashes = [F.when(F.col(a).isNotNull(), F.xxhash64(F.lit(i), F.col(a))).otherwise(F.lit(0)) for i, a in enumerate(attrs)]

    @F.arrow_udf("array<bigint>")
    def noted(*batch: pa.Array) -> pa.Array:
        mask, values = _columns(batch)
        found = [(rows, bits) for _, rows, blocks in _by_hash(mask, values, order, operator.gt) for bits in _bits(blocks)]
        return _lists([rows for rows, _ in found], [bits for _, bits in found], len(mask), pa.int64())

    places = tuples.where(F.col("mask") != (order[0] if order else 0)).select(F.explode(noted("mask", *hashes)).alias("bit"))
    # Spark's bitmaps count from 1.
    parts = places.select((F.col("bit") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    bitmap = bytearray(1 << BITMAP_BITS - 3)
    for row in parts.toLocalIterator():
        bitmap[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = row.bits
    shared = tuples.sparkSession.sparkContext.broadcast(bytes(bitmap))

    @F.arrow_udf("array<int>")
    def candidates(*batch: pa.Array) -> pa.Array:
        mask, values = _columns(batch)
        bitmap = np.frombuffer(shared.value, np.uint8)
        found = [(rows, np.full(len(rows), other)) for other, rows, _ in _by_hash(mask, values, order, operator.gt)]
        for other, rows, blocks in _by_hash(mask, values, order, operator.lt):
            for at in range(3):
                bits = _bits(blocks)[at]
                there = (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
                rows, blocks = rows[there], blocks[there]
            found.append((rows, np.full(len(rows), other)))
        return _lists([rows for rows, _ in found], [others for _, others in found], len(mask), pa.int32())

    return tuples.select("*", F.explode(candidates("mask", *hashes)).alias("other"))


def block_edges(rows: DataFrame, work: str, attrs=KEY_ATTRIBUTES, min_filled: int = MIN_FILLED) -> DataFrame:
    """Edges ``(a, b)`` from borrower-key hubs to live block hubs; ``work`` is a folder for steps between."""
    attrs = list(attrs)
    tuples = _stored(_masked_tuples(rows, attrs, min_filled), f"{work}/tuples")
    paired = _with_candidates(tuples, attrs)
    common = F.col("mask").bitwiseAND(F.col("other"))
    projected = F.array(
        *[F.when(common.bitwiseAND(F.lit(1 << i)) != 0, F.col(a)) for i, a in enumerate(attrs)]
    )
    block = F.struct(
        F.least("mask", "other").alias("lo"), F.greatest("mask", "other").alias("hi"), projected.alias("v")
    )
    sides = paired.select("member_id", "mask", F.sha2(F.to_json(block), 256).alias("block"))
    sides = _stored(sides, f"{work}/sides")
    # A block links tuples only when both of its masks are present.
    live = sides.groupBy("block").agg(F.min("mask").alias("m0"), F.max("mask").alias("m1")).where(
        F.col("m0") != F.col("m1")
    )
    return sides.join(live.select("block"), "block").select(
        _hub_node(F.col("member_id")).alias("a"), _hub_node(F.concat(F.lit("b"), F.col("block"))).alias("b")
    )


def link_edges(extract: DataFrame, work: str, attrs=KEY_ATTRIBUTES, min_filled: int = MIN_FILLED) -> DataFrame:
    """Undirected edges ``(a, b)`` between loan nodes and hub nodes: every loan to
    its borrower key, and borrower keys to the blocks that link them."""
    attrs = list(attrs)
    rows = extract.select("id", *attrs).withColumn("member_id", member_key(*attrs))
    member_edges = rows.select(_id_node(F.col("id")).alias("a"), _hub_node(F.col("member_id")).alias("b"))
    return member_edges.unionByName(block_edges(rows, work, attrs, min_filled)).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's
    neighbourhood (u included)."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") <= F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    spokes = adj.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centers = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = spokes.unionByName(centers)
    return out.where(F.col("a") != F.col("b")).distinct()


def _normalized(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """True when every edge ``(a, b)`` joins a leaf to its only centre: no node is
    both a leaf and a centre, and no leaf has two edges. Each star is then one
    component with its smallest node at the centre, and further rounds change
    nothing. One aggregation answers both questions."""
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_node = roles.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
    broken = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return broken.limit(1).count() == 0


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``(node, label)`` with the smallest node of each component as its label.

    ``work`` is a folder for the rounds' edge sets.
    """
    spark = edges.sparkSession
    current = _normalized(edges)
    current.write.mode("overwrite").parquet(f"{work}/round=0")
    current = spark.read.parquet(f"{work}/round=0")
    for k in count(1):
        nxt = _normalized(small_star(large_star(current)))
        nxt.write.mode("overwrite").parquet(f"{work}/round={k}")
        current = spark.read.parquet(f"{work}/round={k}")
        if is_star_forest(current):
            break
    # After convergence every edge joins a node to its component's smallest node.
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    centers = current.select(F.col("b").alias("node"), F.col("b").alias("label"))
    return labels.unionByName(centers).distinct()


def borrower_components(extract: DataFrame, work: str) -> DataFrame:
    """One row per distinct loan id: its component (smallest id in it) and the
    component's number of ids.

    Loans are grouped under their borrower key first: a key's loans are always
    in one component, so only keys and the links between them enter the rounds
    (block hubs, and the few loan ids that appear under several keys). Each loan
    then takes its key's component, and a partial aggregation per component
    finds its smallest id and size.
    """
    attrs = list(KEY_ATTRIBUTES)
    rows = extract.select("id", *attrs).withColumn("member_id", member_key(*attrs))
    pairs = rows.select("id", _hub_node(F.col("member_id")).alias("key")).distinct()
    multi = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    id_edges = pairs.join(multi, "id").select(_id_node(F.col("id")).alias("a"), F.col("key").alias("b"))
    graph = block_edges(rows, work, attrs).unionByName(id_edges).distinct()
    labels = connected_components(graph, work)
    keyed = pairs.join(labels.withColumnRenamed("node", "key"), "key", "left").select(
        "id", F.coalesce("label", "key").alias("component")
    )
    # Every key of one loan is in one component, so one row per (loan, component).
    loans = keyed.distinct()
    comps = loans.groupBy("component").agg(
        F.min("id").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return loans.join(comps, "component").select("id", "component_id", "component_size")
