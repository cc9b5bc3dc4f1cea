"""Benchmark items inside documents, whole and with few edits.

By the q-gram lemma, a passage within ``k`` edits of an item of ``m`` bytes has at least
``m - Q + 1 - k * Q`` of its substrings of ``Q`` bytes, all at nearly the same distance from their place in
the item. So shared substrings are counted in overlapping bands of such distances (diagonals), regions
with too few are dropped, and the rest are verified by aligning the item within the band.

A-Z equals a-z, and all white space is alike. The items' substrings go to all tasks in blocks of bounded
size; a large benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from loanwise.llm.text import WHITE_SPACE, RollingHash, column_bytes, mix, steps

Q = 12
#: Edits allowed for each byte of an item.
ERRORS = 0.05
#: Bytes of items in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Bytes of items and diagonals aligned in one numpy step.
ALIGNED_BYTES = 1 << 19
#: Shared substrings counted in one numpy step.
HITS = 500_000
#: Bits of the table that tells at once that most substrings are in no item.
TABLE_BITS = 24

LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(WHITE_SPACE)] = 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Items(NamedTuple):
    """Items with the ids of each text, their edit budgets, and all of their substrings sorted by hash.

    Equal substrings at successive places, as in a line of dashes, are one entry of ``length`` places, one
    more than the edit budget at most.
    """

    ids: list[list[int | None]]
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    length: np.ndarray
    table: np.ndarray


def _substring_hashes(data: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(data) - Q + 1))
    return RollingHash(_VALUES[data])(at, at + Q)


def index_items(rows: list[tuple[list[int | None], str]]) -> Items:
    """Items of fewer than ``Q`` bytes say too little to be looked for."""
    found = [(i, _FOLDED[np.frombuffer(t.encode(), np.uint8)]) for i, t in rows]
    found = [(i, t) for i, t in found if len(t) >= Q]
    sizes = np.array([len(t) for _, t in found], np.int64)
    edits = np.minimum((sizes * ERRORS).astype(np.int64), (sizes - Q) // Q)
    hashes = np.concatenate([_substring_hashes(t) for _, t in found] or [np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(found)), sizes - Q + 1)
    place = np.concatenate([np.arange(n - Q + 1) for n in sizes] or [np.zeros(0, np.int64)])
    order = np.lexsort([place, item, hashes])
    hashes, item, place = hashes[order], item[order], place[order]
    apart = np.r_[True, (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1)][: len(place)]
    run = np.flatnonzero(apart)
    nth = np.arange(len(place)) - np.repeat(run, np.diff(np.r_[run, len(place)]))
    entry = np.flatnonzero(nth % (edits[item] + 1) == 0)
    length = np.diff(np.r_[entry, len(place)])
    table = np.zeros(1 << TABLE_BITS, bool)
    table[hashes >> np.uint64(64 - TABLE_BITS)] = True
    return Items([i for i, _ in found], [t for _, t in found], edits, sizes - Q + 1 - edits * Q, hashes[entry], item[entry], place[entry], length, table)


def align(items: list[np.ndarray], parts: list[np.ndarray], low: np.ndarray, width: int) -> np.ndarray:
    """For each item and its part of a text: the fewest edits between the item and a stretch of the part that
    begins within ``width`` diagonals from ``low`` and stays there, by the diagonal on which it ends.

    All are aligned at once, row by row of the items; give them from the longest item to the shortest.
    """
    sizes, ends = np.array([len(i) for i in items]), np.array([len(p) for p in parts])
    rows = np.full((sizes[0], len(items)), -2, np.int16)
    for k, item in enumerate(items):
        rows[: len(item), k] = item
    # Each part stands between two signs that equal no byte.
    data = np.concatenate([side for part in parts for side in ([-1], part, [-1])]).astype(np.int16)
    begin = (np.cumsum(ends + 2) - ends - 1)[:, None]
    ramp = np.arange(width, dtype=np.int32)
    far = np.int32(sizes[0] + ends.max() + 1)
    ends, at = ends[:, None], np.asarray(low)[:, None] + ramp
    cost = np.where((at >= 0) & (at <= ends), np.int32(0), far)
    left = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    for row, n in enumerate(left.tolist()):
        # Moving along a diagonal compares bytes; leaving it upward skips one of the item.
        here, old = at[:n] + row, cost[:n]
        differs = data[begin[:n] + np.clip(here, -1, ends[:n])] != rows[row, :n, None]
        step = old + differs
        np.minimum(step[:, :-1], old[:, 1:] + 1, out=step[:, :-1])
        step[(here + 1 < 0) | (here + 1 > ends[:n])] = far
        cost[:n] = np.minimum.accumulate(step - ramp, axis=1) + ramp
    # Beyond the data no stretch ends.
    cost[sizes[:, None] + at > ends] = far
    return cost


def separate(edits: dict[int, int], size: int) -> list[int]:
    """Of the places where an item of ``size`` bytes ends, with their edits, those that don't overlap. Of
    overlapping ones that with the fewest edits stays, then the first."""
    kept: list[int] = []
    for end in sorted(edits, key=lambda e: (edits[e], e)):
        k = bisect(kept, end)
        # A place may be shorter than the item by as many bytes as it has edits.
        near = [*kept[max(0, k - 1) : k], end, *kept[k : k + 1]]
        if all(b - a >= size - edits[b] for a, b in zip(near, near[1:])):
            kept.insert(k, end)
    return kept


def _sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``keys``, and the sum of the ``counts`` of each."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    edge = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    return keys[:, edge], np.add.reduceat(counts, edge)


def _shared(row: np.ndarray, place: np.ndarray, first: np.ndarray, hits: np.ndarray, items: Items):
    """How many substrings each row shares with each item in each band of diagonals, where the substring at
    ``place`` of a row equals ``hits`` entries of the items from ``first`` on."""
    entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
    row, item, length = np.repeat(row, hits), items.item[entry], items.length[entry]
    step = items.edits[item] + 1
    # An entry's places lie on successive diagonals, the first place on the highest: in one band or two.
    diagonal = np.repeat(place, hits) - items.place[entry]
    band = np.floor_divide(diagonal, step)
    upper = np.minimum(length, diagonal - band * step + 1)
    two = upper < length
    row, item, band = np.r_[row, row[two]], np.r_[item, item[two]], np.r_[band, band[two] - 1]
    counts = np.r_[upper, (length - upper)[two]]
    # Bands are twice as wide as the step between them, so edits can't part a region's substrings.
    return _sum_up(np.stack([np.r_[row, row], np.r_[item, item], np.r_[band, band - 1]]), np.r_[counts, counts])


def find_items(data: np.ndarray, offsets: np.ndarray, items: Items) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
    """All separate places of each item in each row that has it: begin, end, edits."""
    hashes = _substring_hashes(data)
    at = np.flatnonzero(items.table[hashes >> np.uint64(64 - TABLE_BITS)])
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[row + 1]
    at, row = at[inside], row[inside]
    first = np.searchsorted(items.hashes, hashes[at])
    hits = np.searchsorted(items.hashes, hashes[at], side="right") - first
    steps_of = np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(hits) // HITS)) + 1)
    shared = [_shared(row[k], at[k] - offsets[row[k]], first[k], hits[k], items) for k in steps_of]
    keys, counts = _sum_up(np.hstack([keys for keys, _ in shared]), np.concatenate([counts for _, counts in shared]))
    regions = keys[:, counts >= items.least[keys[1]]]
    sizes = np.array([len(t) for t in items.texts], np.int64)
    regions = regions[:, np.lexsort([-sizes[regions[1]], items.edits[regions[1]]])]
    budget, ends = items.edits[regions[1]], [np.zeros((4, 0), np.int64)]
    start = 0
    while start < regions.shape[1]:
        # Regions with equal budgets, as many as fit into one step.
        edits = int(budget[start])
        most = max(1, ALIGNED_BYTES // int(sizes[regions[1, start]] + 4 * edits + 2))
        stop = min(start + most, int(np.searchsorted(budget, edits, side="right")))
        r, i, b = regions[:, start:stop]
        low = b * (edits + 1) - edits
        begin = np.maximum(0, low)
        end = np.minimum(offsets[r + 1], offsets[r] + low + 4 * edits + 2 + sizes[i])
        # Equal passages are aligned once.
        different: dict[tuple[int, int, bytes], int] = {}
        which = [
            different.setdefault((item, lead, data[x:y].tobytes()), len(different))
            for item, lead, x, y in zip(i.tolist(), (low - begin).tolist(), (offsets[r] + begin).tolist(), end.tolist())
        ]
        item, lead, parts = zip(*different)
        parts = [np.frombuffer(part, np.uint8) for part in parts]
        costs = align([items.texts[k] for k in item], parts, np.array(lead), 4 * edits + 2)[which]
        region, k = np.nonzero(costs <= edits)
        ends.append(np.stack([r[region], i[region], low[region] + k + sizes[i[region]], costs[region, k]]))
        start = stop
    found = np.hstack(ends)
    found = found[:, np.lexsort(found[::-1])]
    # Of one end found in several bands, the fewest edits come first.
    found = found[:, np.r_[True, (found[:3, 1:] != found[:3, :-1]).any(axis=0)][: found.shape[1]]]
    edge = np.flatnonzero(np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)][: found.shape[1]])
    places = {}
    for r, i, own in zip(*found[:2, edge].tolist(), np.split(found[2:], edge[1:], axis=1)) if len(edge) else ():
        edits_of, size = dict(own.T.tolist()), int(sizes[i])
        places[r, i] = [(max(0, e - size), e, edits_of[e]) for e in separate(edits_of, size)]
    return places


def _search(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    items = shared.value
    for batch in steps(batches):
        data, offsets = column_bytes(batch.column("text"))
        leaks = [list(known or ()) for known in batch.column("leaks").to_pylist()]
        for (row, item), places in sorted(find_items(_FOLDED[data], offsets, items).items()):
            leaks[row] += [{"item_id": i, "start": start, "end": end, "edits": edits} for i in items.ids[item] for start, end, edits in places]
        columns = dict(zip(batch.schema.names, batch.columns))
        yield pa.RecordBatch.from_pydict(columns | {"leaks": pa.array(leaks, batch.schema.field("leaks").type)})


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (``item_id``, ``text``) that each text has, with
    the bytes from about ``start`` to ``end`` and the number of edits.

    Every item is told, also of several with equal texts, at each of its places that don't overlap. NULL and empty texts have no leaks and are none. An
    input column ``leaks`` is replaced.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.sort_array(F.collect_set(F.col("item_id").cast("long"))).alias("ids"))
    blocks = int((items.agg(F.sum(F.octet_length("text") + 8 * F.size("ids"))).first()[0] or 0) // BLOCK_BYTES) + 1
    docs = docs.drop("leaks")
    schema = StructType([*docs.schema.fields]).add("leaks", DataType.fromDDL(LEAKS))
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("ids", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(index_items(sorted(((r.ids or [None], r.text) for r in rows), key=str)))
        docs = docs.mapInArrow(partial(_search, shared=shared), schema)
    return docs
