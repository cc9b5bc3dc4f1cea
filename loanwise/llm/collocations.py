"""Phrases whose words occur together more often than apart, per language.

Words get 64-bit ids. The ids of a phrase are permuted, so that the first becomes a number that depends on all
of them and is spread evenly; the others give the first back. A counting quotient filter keeps such numbers
in order: their leading bits, the quotient, are told by the place, and the remainder, the other ids and the
count are stored in full. So no two phrases are ever mixed up. Each batch of texts fills a filter, and the
slices of all filters with the same quotients are merged.

A phrase is only counted where its parts are frequent. Frequent words and pairs are looked up in a bitmap
of fixed size, which may let rare ones pass but loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanwise.llm.storage import stored, work_folder
from loanwise.llm.text import U64, Words, column_bytes, mix, split_words, steps, word_hashes

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
#: A phrase is dropped if a longer one has this share of its occurrences, in percent.
COVERED = 80
UNKNOWN = "und"
#: Parts of a language whose phrases are ranked apart before the last ranking.
PARTS = 64

#: Bytes of text that fill one filter, and that one slice of all filters stands for.
STEP_BYTES = 8 << 20
SLICE_BYTES = 32 << 20
#: Bits of a quotient within a slice.
QUOTIENT = 16
#: Bits of the bitmap of frequent words or pairs: 16 MB, whatever the size of the corpus. More let fewer
#: rare ones pass.
BITMAP_BITS = 27
BLOCK_BITS = 17

_ODD = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

# Text as it is counted: A-Z in lower case, and one sign for all that ends a piece.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10

FILTERS = "size int, slice long, runs binary, remainders binary, others binary, counts binary"


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> U64(33))
    x = x * U64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = x ^ (x >> U64(33))
    x = x * U64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> U64(33))


def permute(first: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """A number in place of the first id of each phrase that depends on all of its ids."""
    for other in others:
        first = mix(first * U64(_ODD) + other)
    return first


def restore(number: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The first ids that :func:`permute` replaced."""
    for other in reversed(others):
        number = (_unmix(number) - other) * U64(pow(_ODD, -1, 1 << 64))
    return number


class Filter:
    """Phrases of one size with their counts, in the order of their permuted ids."""

    def __init__(self, numbers: np.ndarray, others: list[np.ndarray], counts: np.ndarray):
        order = np.argsort(numbers, kind="stable")
        new = self._changes(numbers[order], [o[order] for o in others])
        if new.sum() > 1 + np.count_nonzero(np.diff(numbers[order])):
            # Different phrases share a number: bring equal ones together.
            order = np.lexsort((*others, numbers))
            new = self._changes(numbers[order], [o[order] for o in others])
        at = np.flatnonzero(new)
        self.numbers, self.others = numbers[order][at], [o[order][at] for o in others]
        self.counts = np.add.reduceat(counts[order], at) if len(at) else counts

    @staticmethod
    def _changes(numbers: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        new = np.ones(len(numbers), bool)
        new[1:] = numbers[1:] != numbers[:-1]
        for other in others:
            new[1:] |= other[1:] != other[:-1]
        return new

    def slices(self, bits: int) -> Iterator[tuple]:
        """The filter in rows, one for each value of the leading ``bits`` that occurs."""
        part = self.numbers >> U64(64 - bits) if bits else np.zeros(len(self.numbers), U64)
        within = self.numbers << U64(bits)
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
        for begin, end in zip(edges[:-1], edges[1:]):
            runs = np.bincount((within[begin:end] >> U64(64 - QUOTIENT)).astype(np.int64), minlength=1 << QUOTIENT)
            remainders = within[begin:end].view(np.uint16).reshape(-1, 4)[:, :3]
            yield (
                len(self.others) + 1, int(part[begin]), _sparse(runs), remainders.tobytes(),
                b"".join(other[begin:end].tobytes() for other in self.others), self.counts[begin:end].astype("<u4").tobytes(),
            )

    @classmethod
    def merged(cls, rows: list[dict], bits: int) -> Filter:
        """One filter from the same slice of many."""
        size, numbers, others, counts = rows[0]["size"], [], [], []
        for row in rows:
            count = np.frombuffer(row["counts"], "<u4")
            within = np.zeros((len(count), 4), np.uint16)
            within[:, :3] = np.frombuffer(row["remainders"], np.uint16).reshape(-1, 3)
            within[:, 3] = np.repeat(*_dense(row["runs"]))
            number = within.view(U64).ravel() >> U64(bits)
            numbers.append(number | U64(row["slice"] << (64 - bits) & _MASK))
            others.append(np.frombuffer(row["others"], U64).reshape(size - 1, -1))
            counts.append(count.astype(np.int64))
        return cls(np.concatenate(numbers), list(np.concatenate(others, axis=1)), np.concatenate(counts))


def _sparse(runs: np.ndarray) -> bytes:
    """Quotients in use and how many phrases have each."""
    used = np.flatnonzero(runs)
    return np.stack([used, runs[used]]).astype("<u4").tobytes()


def _dense(runs: bytes) -> np.ndarray:
    return np.frombuffer(runs, "<u4").reshape(2, -1)


class Tokens:
    """The words of a batch of texts: their ids, and the piece that each lies in."""

    def __init__(self, batch: pa.RecordBatch, clashing: np.ndarray):
        data, offsets = column_bytes(batch.column("text"))
        data = _PLAIN[data]
        plain = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        self.words: Words = split_words(plain)
        rows = self.words.rows()
        self.langs = [UNKNOWN if lang is None else lang for lang in batch.column("lang").to_pylist()]
        self.rows = rows
        salt = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(self.langs)}
        own = np.array([salt[lang] for lang in self.langs], U64)[rows]
        self.ids = mix(word_hashes(self.words) ^ own)
        for at in np.flatnonzero(np.isin(self.ids, clashing)):
            self.ids[at] = xxhash.xxh3_64_intdigest(self.word(at), seed=int(own[at]))
        breaks = np.cumsum(data == 10)
        self.pieces = rows + (breaks[self.words.start] if len(rows) else 0)

    def word(self, at: int) -> bytes:
        return self.words.data[self.words.start[at] : self.words.end[at]].tobytes()


def _tokens(batches: Iterator[pa.RecordBatch], clashing: np.ndarray) -> Iterator[Tokens]:
    for batch in steps(batches, size=STEP_BYTES):
        yield Tokens(batch, clashing)


def _count_words(batches: Iterator[pa.RecordBatch], clashing: np.ndarray) -> Iterator[pa.RecordBatch]:
    for tokens in _tokens(batches, clashing):
        ids, at, n = np.unique(tokens.ids, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([tokens.langs[row] for row in tokens.rows[at]], pa.string()),
                pa.array([tokens.word(i).decode() for i in at], pa.string()), pa.array(ids.view(np.int64)), pa.array(n),
            ],
            names=["lang", "word", "id", "n"],
        )


def _frequent(numbers: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which numbers the bitmap has."""
    bit = (numbers >> U64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _count_phrases(batches, sizes, bitmap, bits: int, clashing) -> Iterator[pa.RecordBatch]:
    """Filters of the phrases of ``sizes`` words whose parts of ``sizes[0] - 1`` words are all frequent."""
    part, bitmap = sizes[0] - 1, np.frombuffer(bitmap.value, np.uint8)
    for tokens in _tokens(batches, clashing):
        ids, pieces, rows = tokens.ids, tokens.pieces, []
        good = np.zeros(len(ids), bool)
        last = len(ids) - part + 1
        if last > 0:
            good[:last] = _frequent(permute(ids[:last], [ids[k : last + k] for k in range(1, part)]), bitmap)
        for size in sizes:
            last = len(ids) - size + 1
            if last <= 0:
                continue
            whole = pieces[:last] == pieces[size - 1 :]
            for k in range(size - part + 1):
                whole &= good[k : last + k]
            at = np.flatnonzero(whole)
            others = [ids[at + k] for k in range(1, size)]
            rows += Filter(permute(ids[at], others), others, np.ones(len(at), np.int64)).slices(bits)
        if rows:
            names = ["size", "slice", "runs", "remainders", "others", "counts"]
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _merging(bits: int, min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Merges the same slice of many filters and keeps frequent phrases."""

    def merge(rows: pa.Table) -> pa.Table:
        merged = Filter.merged(rows.to_pylist(), bits)
        often = merged.counts >= min_count
        others = [other[often] for other in merged.others]
        ids = np.stack([restore(merged.numbers[often], others), *others], axis=1)
        ends = np.arange(0, ids.size + 1, ids.shape[1], dtype=np.int32)
        return pa.table({
            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.ravel().view(np.int64))),
            "number": merged.numbers[often].view(np.int64), "n": merged.counts[often],
        })

    return merge


def _block(rows: pa.Table) -> pa.Table:
    """One block of the bitmap."""
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    bit = rows.column("number").to_numpy().view(U64) >> U64(64 - BITMAP_BITS)
    bits[(bit & U64((1 << BLOCK_BITS) - 1)).astype(np.int64)] = 1
    return pa.table({"block": rows.column("block")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _bitmap(numbers: DataFrame) -> bytes:
    """A bitmap of column ``number``: its size is fixed, so that it may be sent to all executors."""
    block = F.shiftrightunsigned("number", 64 - BITMAP_BITS + BLOCK_BITS).cast("int")
    blocks = numbers.select(block.alias("block"), "number").groupBy("block").applyInArrow(_block, "block int, bits binary")
    size = 1 << BLOCK_BITS - 3
    bitmap = bytearray(1 << BITMAP_BITS - 3)
    for row in blocks.toLocalIterator():
        bitmap[row.block * size : (row.block + 1) * size] = row.bits
    return bytes(bitmap)


def _words(texts: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Every word of each language with its id and count, and ids that a first try gave to several words."""
    clashing = np.zeros(0, U64)
    for attempt in ("words", "words_again"):
        counted = texts.mapInArrow(partial(_count_words, clashing=clashing), "lang string, word string, id long, n long")
        words = stored(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), f"{folder}/{attempt}")
        # 64-bit ids of even ten billion words give a handful of clashes.
        twice = words.groupBy("id").count().where("count > 1").select("id").toArrow()
        if not twice.num_rows:
            break
        clashing = np.concatenate([clashing, twice.column("id").to_numpy().view(U64)])
    return words, clashing


def _parts(ids: Column, n: Column) -> Column:
    """The shorter phrases of two words or more inside a phrase."""
    lengths = F.sequence(F.lit(2), n - 1)
    return F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda at: F.slice(ids, at, k))))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """``words`` (``lang``, ``word``, ``id``, ``n``) with all words of the texts, and ``phrases`` (``ids``, ``n``)
    with every phrase of 2 to 4 words that occurs ``min_count`` times in its language."""
    spark = docs.sparkSession
    folder = work_folder(spark, "collocations")
    texts = docs.select("lang", "text").where("text is not null")
    words, clashing = _words(texts, folder)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(0, (size // SLICE_BYTES).bit_length())
    frequent, found = words.where(F.col("n") >= min_count).select(F.col("id").alias("number")), []
    for sizes in ((2,), tuple(range(3, LONGEST + 1))):
        bitmap = spark.sparkContext.broadcast(_bitmap(frequent))
        filters = texts.mapInArrow(partial(_count_phrases, sizes=sizes, bitmap=bitmap, bits=bits, clashing=clashing), FILTERS)
        counted = filters.groupBy("size", "slice").applyInArrow(_merging(bits, min_count), "ids array<long>, number long, n long")
        found.append(stored(counted, f"{folder}/phrases{sizes[0]}"))
        frequent = found[-1].select("number")
    return words, found[0].unionByName(found[1]).select("ids", "n")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``lang``, ``text``; other columns are left out).

    Texts are read with A-Z in lower case, in pieces that end at a line break or one of ``.,;:!?``. A phrase has
    2 to 4 words of one piece and ``a`` occurrences, at least ``min_count``. Cut in two, its parts have ``l`` and
    ``r``, and its score is 2,000,000 a / (l + r), rounded down, at the cut that gives least (the first of
    several). A phrase is left out if a longer one has 80 % of its occurrences. ``n`` counts all words of
    the language. Rows of a NULL ``lang`` are a language ``und``, a NULL text has no words, and equal texts all
    count. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, best first (ties: most
    frequent, then by bytes).
    """
    words, phrases = phrase_counts(docs, min_count)
    names = words.where(F.col("n") >= min_count)
    counts = phrases.unionByName(names.select(F.array("id").alias("ids"), "n"))
    n_words = F.size("ids")

    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("ids", 1, F.col("k")), "rest": F.slice("ids", F.col("k") + 1, n_words - F.col("k"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(part), F.col("n").alias(count)), part)
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(n_words > 2).select(F.explode(_parts(F.col("ids"), n_words)).alias("ids"), "n")
    longer = longer.groupBy("ids").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, "ids", "left").where(F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {COVERED} * cast(a as decimal(20, 0))"))

    spelled = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(names.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = kept.join(spelled, "ids").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part of a language first, so that no task ranks all phrases of a large one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = named.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
