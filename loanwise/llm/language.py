"""Language identification by piece probabilities, summed over all segmentations.

A fixed public vocabulary of byte strings can cut a word in many ways. For a language, a way's
probability is the product of its pieces' probabilities, and the word's is the sum over all ways, which
a forward pass finds position by position. A text is the product of its words.

Each language's piece probabilities are learned from labelled texts: starting from equal ones, every way
to cut a word counts its pieces in proportion to its probability (forward and backward pass), over a
sample of bounded size for each language. Spark adds up the counts; at most one number per piece and language reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.text import RollingHash, mix, split_words, steps, word_hashes

#: Bytes of the public vocabulary's longest piece without white space, and the number of bytes after which a
#: longer word is cut, so that its probability stays within the range of floating-point numbers.
PIECE_BYTES = 33
WORD_BYTES = 33
#: About how many labelled texts are learned from, and how many of each language at least, or all if it has
#: fewer: a rare language is learned as well in a large table as in a small one.
LABELLED, OF_EACH = 20_000, 5_000
#: Added to every count, so that no piece is impossible.
SMOOTHING = 0.1
#: Different words cut in one numpy step.
AT_ONCE = 10_000
#: Words whose probabilities a task keeps at hand.
REMEMBERED = 500_000
UNKNOWN = "und"

_has_letter = regex.compile(r"\p{L}").search


class Model(NamedTuple):
    """Sorted hashes of the pieces, and a row of probabilities for each: one per language."""

    pieces: np.ndarray
    chances: np.ndarray
    languages: tuple[str, ...]


def _hash_pieces(pieces: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
    ends = np.cumsum([len(p) for p in pieces])
    return RollingHash(mix(data + np.uint64(1)))(ends - [len(p) for p in pieces], ends)


def vocabulary(tokens: list[bytes]) -> np.ndarray:
    """Hashes of the tokens without white space that are short enough, and of all single bytes."""
    fit = {t.strip() for t in tokens if len(t.split()) == 1 and len(t.strip()) <= PIECE_BYTES}
    return np.unique(_hash_pieces(sorted(fit | {bytes([b]) for b in range(256)})))


class Lattice:
    """All ways to cut a batch of different words into pieces."""

    def __init__(self, words: list[bytes], pieces: np.ndarray):
        self.sizes = np.array([len(w) for w in words])
        begin = np.cumsum(self.sizes) - self.sizes
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64)
        roll, at = RollingHash(mix(data + np.uint64(1))), np.arange(len(data))
        word = np.repeat(np.arange(len(words)), self.sizes)
        place = (at - begin[word]).astype(np.uint8)
        room = self.sizes[word] - place
        # Most strings are no pieces; the leading bits of their hashes already tell.
        leading = np.zeros(1 << 20, bool)
        leading[pieces >> np.uint64(44)] = True
        # cuts[k - 1][i]: the words that have a piece of k bytes at byte i, and these pieces.
        self.cuts = []
        for k in range(1, PIECE_BYTES + 1):
            starts = np.flatnonzero(room >= k)
            hashes = roll(starts, starts + k)
            likely = leading[hashes >> np.uint64(44)]
            starts, hashes = starts[likely], hashes[likely]
            ids = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            real = pieces[ids] == hashes
            starts, ids = starts[real], ids[real]
            order = np.argsort(place[starts], kind="stable")
            edges = np.cumsum(np.bincount(place[starts], minlength=self.sizes.max()))[:-1]
            self.cuts.append(list(zip(np.split(word[starts[order]], edges), np.split(ids[order], edges))))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Row j, word w: the probability of the first j bytes of w in each language."""
        sums = np.zeros((self.sizes.max() + 1, len(self.sizes), chances.shape[1]))
        sums[0] = 1
        for j in range(1, len(sums)):
            for k in range(1, min(j, PIECE_BYTES) + 1):
                words, ids = self.cuts[k - 1][j - k]
                sums[j, words] += sums[j - k, words] * chances[ids]
        return sums

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs in words seen ``weights`` times, averaged over all ways to cut them."""
        before, n = self.forward(chances), len(self.sizes)
        after = np.zeros((self.sizes.max() + PIECE_BYTES + 1, n, chances.shape[1]))
        after[self.sizes, np.arange(n)] = weights / before[self.sizes, np.arange(n)]
        pieces, shares = [], []
        for i in range(self.sizes.max() - 1, -1, -1):
            for k in range(1, PIECE_BYTES + 1):
                words, ids = self.cuts[k - 1][i]
                share = chances[ids] * after[i + k, words]
                after[i, words] += share
                pieces.append(ids)
                shares.append(share * before[i, words])
        pieces, shares = np.concatenate(pieces), np.concatenate(shares)
        return np.column_stack([np.bincount(pieces, share, len(chances)) for share in shares.T])


def _cut(words, places: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The bytes of words, long ones in parts, and the word that each part belongs to."""
    data, parts, owner = words.data.tobytes(), [], []
    for k, (a, b) in enumerate(zip(words.start[places].tolist(), words.end[places].tolist())):
        for at in range(a, b, WORD_BYTES):
            parts.append(data[at : min(b, at + WORD_BYTES)])
            owner.append(k)
    return parts, np.array(owner)


def _count_pieces(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    chances = np.vstack([model.chances, np.zeros(len(model.languages))])
    total = np.zeros_like(chances)
    for batch in steps(batches, size=8 << 20):
        words = split_words(batch.column("text"))
        if not len(words.start):
            continue
        _, places, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        language = np.searchsorted(model.languages, batch.column("lang").to_pylist())[words.rows()]
        seen = np.bincount(which * len(model.languages) + language, minlength=len(places) * len(model.languages))
        parts, owner = _cut(words, places)
        weights = seen.reshape(len(places), -1)[owner]
        for k in range(0, len(parts), AT_ONCE):
            total += Lattice(parts[k : k + AT_ONCE], model.pieces).expected(chances, weights[k : k + AT_ONCE])
    piece, language = np.nonzero(total)
    yield pa.RecordBatch.from_pydict({"piece": piece, "language": language, "n": total[piece, language]})


def learn(labelled: DataFrame, pieces: np.ndarray, rounds: int = 1) -> Model:
    """A model from ``text`` and ``lang`` of rows where both are given: of all, or of a random sample of
    about ``LABELLED`` if there are more, raised to about ``OF_EACH`` for languages that would get fewer."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    texts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(F.count("*").alias("texts")).collect()}
    languages, share = tuple(sorted(texts)), LABELLED / max(1, sum(texts.values()))
    labelled = labelled.sampleBy("lang", {k: min(1.0, max(share, OF_EACH / n)) for k, n in texts.items()}, seed=1)
    model = Model(pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)), languages)
    for _ in range(rounds if languages else 0):
        counts = np.full(model.chances.shape, SMOOTHING)
        found = labelled.mapInArrow(partial(_count_pieces, model=model), "piece long, language long, n double")
        sums = found.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts[sums["piece"], sums["language"]] += sums["n"]
        model = model._replace(chances=counts / counts.sum(axis=0))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    chances = np.vstack([model.chances, np.zeros(len(model.languages))])
    known, logs = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))
    for batch in steps(batches, size=8 << 20):
        words = split_words(batch.column("text"))
        sums = np.zeros((batch.num_rows, len(model.languages)))
        if len(words.start):
            hashes, places, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
            new = ~np.isin(hashes, known)
            if new.any():
                parts, owner = _cut(words, places[new])
                new_logs = np.zeros((new.sum(), len(model.languages)))
                for k in range(0, len(parts), AT_ONCE):
                    lattice = Lattice(parts[k : k + AT_ONCE], model.pieces)
                    part_logs = np.log(lattice.forward(chances)[lattice.sizes, np.arange(len(lattice.sizes))])
                    np.add.at(new_logs, owner[k : k + AT_ONCE], part_logs)
                order = np.argsort(known := np.r_[known, hashes[new]])
                known, logs = known[order], np.vstack([logs, new_logs])[order]
            each = logs[np.searchsorted(known, hashes)][which]
            sums = np.diff(np.vstack([np.zeros(sums.shape[1]), np.cumsum(each, axis=0)])[words.first], axis=0)
            if len(known) > REMEMBERED:
                known, logs = known[:0], logs[:0]
        shares = np.exp(sums - sums.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        lettered = np.array([bool(t and _has_letter(t)) for t in batch.column("text").to_pylist()], bool)
        columns = {k: v for k, v in zip(batch.schema.names, batch.columns) if k != "text"}
        yield pa.RecordBatch.from_pydict(columns | {
            "lang_pred": np.where(lettered, np.array(model.languages, object)[best], UNKNOWN).tolist(),
            "score": np.where(lettered, shares[np.arange(len(best)), best], 0.0),
        })


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` except ``text``, with ``lang_pred`` and its probability ``score`` among the
    model's languages. Texts without a letter, and all texts if nothing was learned, are ``und`` with score
    0. Of equally likely languages the first by name wins. Columns with these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    others = [c for c in docs.columns if c != "text"]
    if not model.languages:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = StructType([*docs.select(*others).schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(partial(_predict, model=model), schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the given one of ``parts`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part
