"""Removal of passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. A word goes if any window over it also starts in a document
with a smaller id. Windows are compared by Rabin-Karp hashes of their words, which Spark counts.

Shuffling a hash for each word of the corpus would move several times the text. So consecutive windows
travel together as a *run*: those that share their anchor, the least hash of ``ANCHOR`` words in the
window. Equal windows have equal anchors, hence:

1. An anchor seen in one document only rules out all windows of its runs.
2. A run that an earlier document has word for word is repeated as a whole.
3. Only the first copies of runs that share an anchor but differ are taken apart into single windows,
   and these are counted one by one.

Texts meet their passages in merge joins at every size, so that small inputs run the plan of large ones.
The result is that of counting every window; about one row in twenty words is shuffled. Repeated
windows then merge into maximal intervals, which are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loanwise.llm.storage import stored, work_folder
from loanwise.llm.text import RollingHash, sliding_minimum, split_words, steps, window_starts, word_hashes

WINDOW = 50
ANCHOR = 8

RUNS = "anchor long, run long, doc_id long, row_key long, start int, n int"
WINDOWS = "anchor long, hash long, doc_id long, row_key long, start int, n int"
INTERVALS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _anchors(column: pa.Array, window: int):
    words = split_words(column)
    roll = RollingHash(word_hashes(words))
    at = np.arange(len(words.start))
    short = min(ANCHOR, window)
    grams = roll(at, np.minimum(at + short, len(at)))
    return words, roll, sliding_minimum(grams, window - short + 1) if len(at) else grams


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()
    })


def find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: the anchor, a hash of all words covered, first word, windows."""
    for batch in steps(batches):
        words, roll, anchors = _anchors(batch.column("text"), window)
        starts = window_starts(words, window)
        if not len(starts):
            continue
        own = anchors[starts]
        new = np.flatnonzero(np.r_[True, (np.diff(starts) > 1) | (own[1:] != own[:-1])])
        begin, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
        row = np.searchsorted(words.first, begin, side="right") - 1
        yield _batch({
            "anchor": own[new], "run": roll(begin, last + window),
            "doc_id": np.asarray(batch.column("doc_id"))[row], "row_key": np.asarray(batch.column("row_key"))[row],
            "start": (begin - words.first[row]).astype(np.int32), "n": (last - begin + 1).astype(np.int32),
        })


def find_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the runs in column ``runs``."""
    for batch in steps(batches):
        words, roll, anchors = _anchors(batch.column("text"), window)
        runs = batch.column("runs")
        row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
        flat = runs.flatten()
        n = flat.field("n").to_numpy()
        begin = words.first[row] + flat.field("start").to_numpy()
        starts = np.repeat(begin - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        row = np.repeat(row, n)
        yield _batch({
            "anchor": anchors[starts], "hash": roll(starts, starts + window),
            "doc_id": np.asarray(batch.column("doc_id"))[row], "row_key": np.asarray(batch.column("row_key"))[row],
            "start": (starts - words.first[row]).astype(np.int32), "n": np.ones(len(starts), np.int32),
        })


def merged(spans: list[dict], window: int) -> list[tuple[int, int]]:
    """Maximal intervals of words under the windows that ``spans`` lists."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["n"] - 1 + window) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the repeated intervals, each with the white space after it; other texts pass unchanged."""
    for batch in steps(batches):
        words, text = split_words(batch.column("text")), batch.column("text")
        has = np.asarray(batch.column("spans").is_valid())
        removed, kept, n_removed = [[]] * len(has), [], np.zeros(len(has), np.int64)
        for r in np.flatnonzero(has):
            cuts = merged(batch.column("spans")[r].as_py(), window)
            edges = np.r_[words.start[words.first[r] : words.first[r + 1]], words.offsets[r + 1]]
            bounds = [words.offsets[r], *(edges[i] for cut in cuts for i in cut), words.offsets[r + 1]]
            kept.append(b"".join(words.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])))
            removed[r] = [{"start": a, "end": b} for a, b in cuts]
            n_removed[r] = sum(b - a for a, b in cuts)
        if kept:
            text = pc.replace_with_mask(text, pa.array(has), pa.array(kept, pa.binary()).cast(text.type))
        yield pa.RecordBatch.from_pydict({
            "record": batch.column("record"), "n_words": pa.array(np.diff(words.first)),
            "n_removed": pa.array(n_removed), "removed": pa.array(removed, INTERVALS), "kept_text": text,
        })


def _first_owners(rows: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Keys that several documents have, with the smallest id among them. Stored, so that joins with
    them shuffle both sides plainly and Spark can split a frequent key."""
    owners = rows.groupBy(*keys).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    return stored(owners.where("owner < last").drop("last"), path)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, work: str | None = None) -> DataFrame:
    """``docs`` (any columns, with ``doc_id`` and ``text``) with ``text`` replaced by ``n_words``,
    ``n_removed``, ``removed`` (intervals of word positions, end exclusive) and ``kept_text``.

    One row comes out for each row that goes in. A NULL text has no words and stays NULL. Rows without
    a ``doc_id`` count as later than all others, and rows with equal ids never repeat each other. Other
    input columns named like a result column are replaced.
    """
    work = work or work_folder(docs.sparkSession, "passages")
    new = {"n_words", "n_removed", "removed", "kept_text"}
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), "text",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new | {"text"}]).alias("record"),
    )
    texts = keyed.select("doc_id", "row_key", "text")
    runs = texts.mapInArrow(partial(find_runs, window=window), RUNS)

    shared = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), (F.min("run") != F.max("run")).alias("differs")
    )
    shared = stored(shared.where("lo < hi").select("anchor", "differs"), f"{work}/anchors")
    runs = stored(runs.join(shared, "anchor"), f"{work}/runs")
    owners = _first_owners(runs, ["anchor", "run"], f"{work}/run_owners")
    owned = runs.join(owners, ["anchor", "run"], "left")
    whole = owned.where("doc_id > owner").select("row_key", "start", "n")

    apart = owned.where("differs and (owner is null or doc_id = owner)").groupBy("row_key").agg(
        F.collect_set(F.struct("start", "n")).alias("runs")
    )
    apart = stored(apart, f"{work}/apart")
    single = stored(texts.join(apart.hint("merge"), "row_key").mapInArrow(partial(find_windows, window=window), WINDOWS), f"{work}/windows")
    owners = _first_owners(single, ["anchor", "hash"], f"{work}/window_owners")
    repeated = single.join(owners, ["anchor", "hash"]).where("doc_id > owner").select("row_key", "start", "n")

    spans = whole.unionByName(repeated).groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    cut = keyed.join(stored(spans, f"{work}/spans").hint("merge"), "row_key", "left").select("record", "text", "spans")
    schema = cut.select("record").schema
    for field in DataType.fromDDL("n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"):
        schema.add(field)
    done = cut.mapInArrow(partial(cut_spans, window=window), schema)
    return done.select("record.*", *[f for f in schema.names if f != "record"])

