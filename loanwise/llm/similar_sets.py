"""Groups of documents whose sets of word shingles overlap by a Jaccard similarity of 0.8 or more.

The join is exact, and no list of pairs is ever written. Equal sets count as one set from the start.

1. *Candidates.* Two linked sets share at least 80 % of the larger one. So among the first 30 % of each
   set in the order of hashes, both have at least 8 % of their size in common. Spark counts which of
   these leading shingles are in several sets; a set with too few of them has no partner and is done.
2. *Blocks.* The candidates that share leading shingles, directly or through others, form clusters. A
   cluster is split by size, as linked sets differ by a quarter at most, and a large part into chunks.
   Each pair of chunks is a block of bounded size.
3. *Join within a block*, by skipping along relations between sets. Index lists hold each set's rarest
   shingles with their positions, and entries whose position leaves too few shingles for a link are
   skipped. If a set's index lists lead to a set whose overlaps with the block are known already, its own
   overlaps are derived from these: only the shingles in which the two sets differ are looked up.
4. *Groups.* A block returns one row per linked set, and connected components over all blocks give the
   groups.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.llm.storage import stored, work_folder
from loanwise.llm.text import RollingHash, mix, split_words, steps, word_hashes
from loanwise.operators.linking import connected_components

SHINGLE = 5
#: Shingles in a chunk of a cluster; a block has two chunks.
CHUNK = 1_500_000
#: Sets whose overlaps with their block are kept for deriving others.
LEADERS = 64

SETS = "doc_id long, row_key long, set_key long, n int"
LEADING = "shingle long, set_key long, n int, known boolean"


class Sets(NamedTuple):
    """Sets of consecutive rows: row r has shingles first[r] to first[r + 1], sorted by hash."""

    shingles: np.ndarray
    first: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self) -> np.ndarray:
        """A hash of each whole set."""
        sums = np.r_[np.uint64(0), np.cumsum(mix(self.shingles))]
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes().astype(np.uint64)).view(np.int64)


def shingle_sets(column: pa.Array) -> Sets:
    """Distinct runs of five words, A-Z read as a-z. A shorter text is one shingle; one without words is
    empty."""
    words = split_words(column)
    counts, row = np.diff(words.first), words.rows()
    at = np.arange(len(row))
    ends = np.minimum(at + SHINGLE, words.first[1:][row])
    starts = np.flatnonzero((ends - at == SHINGLE) | (at == words.first[:-1][row]) & (counts[row] < SHINGLE))
    hashes, row = RollingHash(word_hashes(words, fold_case=True))(starts, ends[starts]), row[starts]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)]
    return Sets(hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "set_key": sets.keys(),
            "n": sets.sizes().astype(np.int32),
        })


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leading shingles of each set. Those that several sets of this step have are known to be shared;
    one row without a set tells the other tasks. So a frequent shingle sends them few rows to compare."""
    for batch in steps(batches, size=8 << 20):
        sets = shingle_sets(batch.column("text"))
        sizes, keys = sets.sizes(), sets.keys()
        _, rows = np.unique(keys, return_index=True)
        rows = rows[sizes[rows] > 0]
        take = sizes[rows] * 3 // 10 + 1
        own = np.repeat(rows, take)
        place = np.arange(len(own)) - np.repeat(np.cumsum(take) - take, take)
        shingles = sets.shingles[sets.first[own] + place]
        different, which, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        told = different[counts > 1]
        yield pa.RecordBatch.from_pydict({
            "shingle": np.r_[shingles, told].view(np.int64), "set_key": np.r_[keys[own], np.zeros(len(told), np.int64)],
            "n": np.r_[sizes[own], np.zeros(len(told), np.int64)].astype(np.int32),
            "known": np.r_[counts[which] > 1, np.zeros(len(told), bool)],
        })


def linked_sets(sets: Sets) -> np.ndarray:
    """For each set, the first set of its group. All sets are different and none is empty."""
    sizes, n = sets.sizes(), len(sets.first) - 1
    _, token, counts = np.unique(sets.shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    lists = owner[np.argsort(token, kind="stable")]
    list_first = np.r_[0, np.cumsum(counts)]

    def count(tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each set has."""
        return np.bincount(np.concatenate([lists[list_first[t] : list_first[t + 1]] for t in tokens.tolist()] or [lists[:0]]), minlength=n)

    # Rarest shingles first; of these, as many as a link may lack, and one more, go into the index.
    order = np.lexsort((token, counts[token], owner))
    ranked, place = token[order], np.arange(len(token)) - sets.first[owner]
    indexed = (place <= sizes[owner] // 5) & (counts[ranked] > 1)
    index_token, index_set, index_place = ranked[indexed], owner[indexed], place[indexed]
    by_token = np.argsort(index_token, kind="stable")
    entry_set, entry_place = index_set[by_token], index_place[by_token]
    entry_first = np.searchsorted(index_token[by_token], np.arange(len(counts) + 1))
    probe_first = np.searchsorted(index_set, np.arange(n + 1))

    group = np.arange(n)
    leaders: OrderedDict[int, np.ndarray] = OrderedDict()
    for x in range(n):
        own = slice(probe_first[x], probe_first[x + 1])
        tokens = index_token[own]
        lengths = entry_first[tokens + 1] - entry_first[tokens]
        at = np.repeat(entry_first[tokens] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        others, rest = entry_set[at], sizes[x] - np.repeat(index_place[own], lengths)
        enough = 180 * np.minimum(rest, sizes[others] - entry_place[at]) >= 80 * (sizes[x] + sizes[others])
        others = np.unique(others[enough & (group[others] != group[x])])
        if not len(others):
            continue
        mine = token[sets.first[x] : sets.first[x + 1]]
        near = next((k for k in reversed(leaders) if leaders[k][x] * 2 > sizes[x]), None)
        if near is None:
            overlap = leaders[x] = count(mine)
            if len(leaders) > LEADERS:
                leaders.popitem(last=False)
        else:
            theirs = token[sets.first[near] : sets.first[near + 1]]
            overlap = leaders[near] + count(np.setdiff1d(mine, theirs, True)) - count(np.setdiff1d(theirs, mine, True))
        linked = others[180 * overlap[others] >= 80 * (sizes[x] + sizes[others])]
        if len(linked):
            joined = np.unique(np.r_[group[linked], group[x]])
            group[np.isin(group, joined)] = joined[0]
    return group


def _join_block(table: pa.Table) -> pa.Table:
    keys, rows = np.unique(table.column("set_key").to_numpy(), return_index=True)
    sets = shingle_sets(table.column("text").combine_chunks().take(pa.array(rows)))
    group = linked_sets(sets)
    linked = np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"a": keys[linked], "b": keys[group[linked]]})


def _blocks(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """The blocks that each candidate set belongs to."""
    size_class = F.floor(F.log("n") / F.log(F.lit(1.25)) + 1e-9)
    parts = candidates.join(clusters, "set_key").select(
        "set_key", "n", "cluster", F.explode(F.array(size_class, size_class + 1)).alias("size_class")
    )
    part = ["cluster", "size_class"]
    chunks = parts.groupBy(*part).agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"), F.count(F.lit(1)).alias("sets"))
    own = F.pmod(F.xxhash64("set_key"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return parts.join(chunks.where("sets > 1"), part).select("set_key", *part, own.alias("own"), other.alias("other")).select(
        "set_key", F.xxhash64(*part, F.least("own", "other"), F.greatest("own", "other")).alias("block")
    )


def similar_groups(docs: DataFrame, work: str | None = None) -> DataFrame:
    """For each row of ``docs`` (``doc_id`` and ``text`` are read): ``doc_id``, ``row_key`` (a hash of id and
    text), ``n_shingles``, ``group`` (a number for the row's group) and ``component_id``, the smallest id in it.

    A NULL text or one without words has no shingles and is alone. Rows without an id never name a group
    that has a row with one. Repeated rows come out as often as they go in.
    """
    work = work or work_folder(docs.sparkSession, "similar")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sets = stored(texts.mapInArrow(_describe, SETS), f"{work}/sets")

    leading = texts.mapInArrow(_lead, LEADING)
    meet = F.when(F.col("known"), F.xxhash64("shingle", "set_key")).otherwise(F.col("shingle"))
    place = Window.partitionBy("meet")
    shared = leading.withColumn("meet", meet).select(
        "shingle", "set_key", "n", (F.col("known") | (F.min("set_key").over(place) != F.max("set_key").over(place))).alias("shared")
    )
    shared = stored(shared.where("shared and n > 0").select("shingle", "set_key", "n"), f"{work}/shared")
    candidates = shared.groupBy("set_key", "n").agg(F.count(F.lit(1)).alias("found")).where("100 * found >= 8 * n")
    candidates = stored(candidates.select("set_key", "n"), f"{work}/candidates")

    shared = shared.join(candidates.select("set_key"), "set_key").select("shingle", "set_key")
    hubs = stored(shared.groupBy("shingle").agg(F.min("set_key").alias("hub")), f"{work}/hubs")
    edges = shared.join(hubs, "shingle").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).where("a != b")
    clusters = connected_components(edges, f"{work}/clusters").toDF("set_key", "cluster")

    blocks = stored(_blocks(candidates, clusters), f"{work}/blocks")
    one_row = sets.groupBy("set_key").agg(F.min("row_key").alias("row_key"))
    members = blocks.join(one_row, "set_key").groupBy("row_key", "set_key").agg(F.collect_set("block").alias("blocks"))
    members = texts.select("row_key", "text").join(stored(members, f"{work}/members").hint("merge"), "row_key")
    members = members.select("set_key", "text", F.explode("blocks").alias("block"))
    links = members.groupBy("block").applyInArrow(_join_block, "a long, b long")
    groups = connected_components(links, f"{work}/groups").toDF("set_key", "group")

    grouped = sets.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    grouped = stored(grouped, f"{work}/grouped")
    smallest = stored(grouped.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("smallest")), f"{work}/smallest")
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "row_key", F.col("n").cast("long").alias("n_shingles"), "group", component.alias("component_id")
    )
