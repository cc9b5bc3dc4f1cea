"""Shards for documents by a hierarchical weighted hash tree.

A tree has regions, racks and shards, and the weight of a region or rack is the sum below it. A key
descends from the top: at each level every child draws from a hash of the key and the child's name, an
exponential variable divided by the child's weight, and the least draw wins. A child so wins in
proportion to its weight, and a change of weights moves keys only into or out of subtrees whose weight
changes. A shard added in a region of its own takes keys from all others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.storage import stored, work_folder


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``place`` names its region and rack."""

    number: int
    place: tuple[str, str]
    weight: float = 1.0


def even_tree(shards: int = 8, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` shards of equal weight, ``per_rack`` to a rack and ``racks`` to a region."""
    rack = lambda k: k // per_rack
    return [Shard(k, (f"region{rack(k) // racks}", f"rack{rack(k)}")) for k in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, (f"region-of-{number}", f"rack-of-{number}"), weight)]


def _winner(key: Column, children: dict[str, float]) -> Column:
    """The name of the child with the least draw."""
    draws = []
    for name, weight in sorted(children.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def _by(column: Column, cases: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, result in cases.items():
        chosen = F.when(column == name, result).otherwise(chosen)
    return chosen


def with_shard(docs: DataFrame, tree: list[Shard], key: str = "doc_id", to: str = "shard") -> DataFrame:
    """``docs`` with the shard number of each row's key. Equal keys, and all NULL keys, share a shard."""
    regions: dict[str, dict[str, dict[str, float]]] = {}
    for shard in tree:
        region, rack = shard.place
        regions.setdefault(region, {}).setdefault(rack, {})[str(shard.number)] = shard.weight
    weigh = lambda racks: sum(sum(shards.values()) for shards in racks.values())
    own = F.col(f"`{key}`")
    region, rack = "__region", "__rack"
    docs = docs.withColumn(region, _winner(own, {name: weigh(racks) for name, racks in regions.items()}))
    docs = docs.withColumn(rack, _by(F.col(region), {
        name: _winner(own, {rack: sum(shards.values()) for rack, shards in racks.items()}) for name, racks in regions.items()
    }))
    number = _by(F.col(rack), {r: _winner(own, shards) for racks in regions.values() for r, shards in racks.items()})
    return docs.withColumn(to, number.cast("int")).drop(region, rack)


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each shard's rows within this task."""
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        local = np.empty(len(shards), np.int64)
        for shard in np.unique(shards):
            rows = np.flatnonzero(shards == shard)
            local[rows] = seen.get(shard, 0) + np.arange(len(rows))
            seen[shard] = seen.get(shard, 0) + len(rows)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(shards), part, np.int32)), pa.array(local)],
            names=[*batch.schema.names, "part", "slot"],
        )


def with_slots(sharded: DataFrame, work: str | None = None) -> DataFrame:
    """``sharded`` with ``slot``: the rows of each shard numbered from 0 without gaps.

    Tasks number their own rows, and a sum over the tasks' counts shifts them. So no shard is ever
    sorted or held in one task. Input columns ``slot`` and ``part`` are replaced.
    """
    sharded = sharded.drop("slot", "part")
    work = work or work_folder(sharded.sparkSession, "slots")
    schema = StructType([*sharded.schema.fields]).add("part", "integer").add("slot", "long")
    rows = stored(sharded.mapInArrow(_count_up, schema), f"{work}/rows")
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    return rows.join(shifts, ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("shift")).select(
        *sharded.columns, "slot"
    )
