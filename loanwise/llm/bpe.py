"""Byte-level BPE: texts to token ids and back.

A split pattern cuts a text into pre-tokens, and each is merged on its own: always the adjacent pair
whose joined bytes have the lowest rank, the leftmost of several. Pairs wait in a queue of buckets, one
per rank, that hold positions of a linked list of tokens. A bitmap over the buckets, with a second one
over its words, gives the lowest rank in use by finding the first set bit. A merge leaves the entries
of its former neighbours behind; they are skipped when their turn comes.

One queue serves all pre-tokens that a batch brings for the first time, with gaps between them in the
list, and a bucket is merged in one numpy step. A pre-token of a million bytes so takes as few steps as
many short ones.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from loanwise.llm.text import steps

#: How texts are cut before merging: contractions, words, numbers and other signs with a space before
#: them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of encoded words and pre-tokens that a Python worker remembers before it starts afresh, and what each
#: takes beside its text and ids.
REMEMBERED, ENTRY = 64 << 20, 200
#: Bytes of text encoded in one step, and of new pre-tokens merged together: the more, the fewer numpy steps for
#: each new pre-token.
STEP_BYTES = 4 << 20
MERGED_BYTES = 1 << 20
#: Tokens decoded in one step; a longer row is a step of its own.
TOKENS_DECODED = 1 << 20
#: Buckets per word of the bitmap.
WIDTH = 256


_rare_space = re.compile(r"[^\S \n]").search


def _wide_space(text: str) -> bool:
    """Whether ``text`` begins with white space or may have two such characters in a row."""
    pairs = "  " in text or " \n" in text or "\n " in text or "\n\n" in text
    return pairs or text[:1] in (" ", "\n") or _rare_space(text) is not None


class RankQueue:
    """Arrays of positions, by rank."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (n_ranks // WIDTH + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, at: np.ndarray) -> None:
        """Put each position into the bucket of its rank (below 0: nowhere)."""
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        edges = [*np.flatnonzero(ranks[1:] != ranks[:-1]) + 1, len(ranks)]
        begin = 0
        for end in edges:
            rank = int(ranks[begin]) if end else -1
            if rank >= 0:
                if rank in self.buckets:
                    self.buckets[rank].append(at[begin:end])
                else:
                    self.buckets[rank] = [at[begin:end]]
                    word = rank // WIDTH
                    self.words[word] |= 1 << rank % WIDTH
                    self.top |= 1 << word
            begin = end

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all of its positions, in order."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * WIDTH + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class Codec:
    """Encodes and decodes texts. It remembers the ids of frequent pre-tokens and words, as the bytes of
    32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.held = 0

        # The gap between pre-tokens is a token that joins with none.
        self.gap = len(tokens)
        joined = np.array(sorted(
            (self.ranks[t[:k]] * (self.gap + 1) + self.ranks[t[k:]], rank)
            for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks
        ), np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = np.r_[joined[:, 0], np.iinfo(np.int64).max], np.r_[joined[:, 1], -1].astype(np.int32)
        # Tokens that join with others at a lower rank than their own.
        lowest = np.full(self.gap, self.gap)
        np.minimum.at(lowest, joined[:, 0] // (self.gap + 1), joined[:, 1])
        np.minimum.at(lowest, joined[:, 0] % (self.gap + 1), joined[:, 1])
        self.disturbed = lowest < np.arange(self.gap)
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * (self.gap + 1) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], -1)

    def _undisturbed(self, rank, at, token, after, before, gaps) -> tuple[np.ndarray, np.ndarray]:
        """Merges that may happen at once, and those that must wait: in each pre-token, a merge whose
        result joins its neighbour at a lower rank comes last."""
        end, made = after[after[at]], np.full(len(at), rank)
        ranks = np.stack([
            self._pair_rank(made, token[end]), self._pair_rank(token[before[at]], made), self._pair_rank(made, made)
        ])
        low = ((ranks >= 0) & (ranks < rank)).any(axis=0)
        if not low.any():
            return at, at[:0]
        piece = np.searchsorted(gaps, at)
        earlier = np.cumsum(low) - low
        wait = earlier > earlier[np.searchsorted(piece, piece)]
        return at[~wait], at[wait]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token."""
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        gaps = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        token = self.byte_ranks[data]
        token[gaps] = self.gap
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
        pair = np.r_[self._pair_rank(token[:-1], token[1:]), -1]
        queue = RankQueue(self.gap)
        queue.push(pair, np.arange(len(pair), dtype=np.int32))
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if len(at) > 1:
                # Of pairs that overlap, the first, third and so on are merged.
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                if chained.any():
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
                if self.disturbed[rank]:
                    at, later = self._undisturbed(rank, at, token, after, before, gaps)
                    queue.push(np.full(len(later), rank), later)
            if not len(at):
                continue
            middle = after[at]
            end = after[middle]
            token[at], token[middle], pair[middle] = rank, -1, -1
            after[at], before[end] = end, at
            left = before[at]
            near = np.concatenate((at, left))
            pair[near] = ranks = self._pair_rank(token[near], np.concatenate((token[end], token[at])))
            queue.push(ranks, near)
        live = np.flatnonzero(token >= 0)
        ids = token[live].astype(np.int32)
        bounds = np.searchsorted(live, gaps)
        return [ids[a + 1 : b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def forget(self) -> None:
        """Drop the ids of all known words and pre-tokens."""
        self.pieces.clear()
        self.spaced.clear()
        self.held = 0

    def _remember(self, known: dict[str, bytes], texts: list[str], ids: list[bytes]) -> None:
        known.update(zip(texts, ids))
        self.held += sum(map(len, texts)) + sum(map(len, ids)) + ENTRY * len(ids)

    def _cut(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, whose new pre-tokens are merged together."""
        cut = list(map(self.split, texts))
        new, at = list(set(chain.from_iterable(cut)) - self.pieces.keys()), 0
        ends = np.cumsum([len(piece) for piece in new])
        while at < len(new):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + MERGED_BYTES)))
            self._remember(self.pieces, new[at:to], self.merge([piece.encode() for piece in new[at:to]]))
            at = to
        known, join = self.pieces, b"".join
        return [known[p[0]] if len(p) == 1 else join([known[x] for x in p]) for p in cut]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        No pre-token has a space after another character, unless white space meets white space. So
        where it doesn't, a text may be cut before each space, and known words are looked up.
        """
        if self.held > REMEMBERED:
            self.forget()
        cut = [[text] if _wide_space(text) else text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(words[1:] for words in cut)) - self.spaced.keys())
        self._remember(self.spaced, new, self._cut([" " + word for word in new]))
        firsts = self._cut([words[0] for words in cut])
        known, join = self.spaced.__getitem__, b"".join
        return [np.frombuffer(join([first, *map(known, words[1:])]), np.int32) for first, words in zip(firsts, cut)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens back to back, and where each token ends."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[source], ends


def read_tokens(ranks: bytes) -> list[bytes]:
    """The tokens of a rank file."""
    return [base64.b64decode(line.split()[0]) for line in ranks.splitlines()]


@cache
def _codec(ranks: bytes, pattern: str) -> Codec:
    return Codec(ranks, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """The contents of a rank file: a token in base 64 and its rank on each line. The driver reads it
    (some 800 kB for 50,000 tokens) and sends it along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def _encode(batches: Iterator[pa.RecordBatch], ranks, pattern: str, decoded: bool) -> Iterator[pa.RecordBatch]:
    codec = _codec(ranks.value, pattern)
    for batch in steps(batches, size=STEP_BYTES):
        ids = codec.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        encoded = pa.RecordBatch.from_arrays([*batch.columns, arrays], names=[*batch.schema.names, "ids"])
        yield from _decoded(codec, encoded) if decoded else [encoded]
    # Spark keeps its Python workers, and later tasks may need the memory for other work.
    codec.forget()


def _decode(batches: Iterator[pa.RecordBatch], ranks, pattern: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _decoded(_codec(ranks.value, pattern), batch)


def _decoded(codec: Codec, whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``whole`` in batches with column ``decoded``."""
    done, at = np.cumsum(whole.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), 0
    while at < whole.num_rows:
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + TOKENS_DECODED)))
        batch = whole.slice(at, to - at)
        data, ends = codec.decode(batch.column("ids").flatten().to_numpy(zero_copy_only=False))
        bounds = np.r_[0, ends][np.r_[0, done[at:to] - (done[at - 1] if at else 0)]].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])
        at = to


def _with(schema: StructType, field: str) -> StructType:
    return StructType([*schema.fields, *DataType.fromDDL(field).fields])


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole ``text`` (none for an empty or NULL text), and if wanted
    with ``decoded``, the bytes that these stand for. Input columns of these names are replaced."""
    added = ["ids array<int>", "decoded binary"][: 1 + decoded]
    docs = docs.drop("ids", *["decoded"][: int(decoded)])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.mapInArrow(partial(_encode, ranks=shared, pattern=pattern, decoded=decoded), _with(docs.schema, ", ".join(added)))


def decode(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that column ``ids`` stands for (none for NULL). An input
    column ``decoded`` is replaced."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.mapInArrow(partial(_decode, ranks=shared, pattern=pattern), _with(encoded.schema, "decoded binary"))
