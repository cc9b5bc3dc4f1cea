"""Token counts of whole texts, without keeping the tokens.

A model whose pieces never have a space after another character can't merge across such a place. So texts
are cut there, each different part of a batch is encoded once, and only lengths are kept. A text without
such a place, or a model without this property, is encoded whole. Batches hold about equally many bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanwise.llm.text import column_bytes

#: Bytes of text encoded together: the more, the fewer parts are encoded twice.
STEP_BYTES = 8 << 20
#: How sentencepiece writes a space in its pieces.
SPACE = "▁"


class Counter:
    """Counts the tokens of texts as a sentencepiece model gives them, without begin and end."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        plain = self.model.normalize("a ﬁ b") == f"{SPACE}a{SPACE}ﬁ{SPACE}b"
        self.cuts = plain and not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        # A space between the end of a word and more text; the model puts it back before each part.
        self.cut = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)

    def sections(self, text: str) -> Iterator[str]:
        """``text`` in sections of about ``STEP_BYTES`` characters, cut where no piece can reach across."""
        at = 0
        while self.cuts and (place := self.cut.search(text, at + STEP_BYTES)):
            yield text[at : place.start()]
            at = place.end()
        yield text[at:]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(texts) == 1:
            return np.array([sum(int(self._lengths([section])[0]) for section in self.sections(texts[0]))])
        return self._lengths(texts)

    def _lengths(self, texts: list[str]) -> np.ndarray:
        parts = [self.cut.split(text) for text in texts] if self.cuts else [[text] for text in texts]
        different = list(set(chain.from_iterable(parts)))
        length = dict(zip(different, map(len, self.model.encode(different, num_threads=1)))).__getitem__
        return np.fromiter((sum(map(length, part)) for part in parts), np.int64, len(parts))


@cache
def _counter(model: bytes) -> Counter:
    return Counter(model)


def steps(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``size`` bytes; a longer text is a slice of its own."""
    ends = column_bytes(texts)[1][1:]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield texts.slice(at, to - at)
        at = to


def read_model(path: str | None = None) -> bytes:
    """The contents of a sentencepiece model file. The driver reads it (some 500 kB for 32,000 pieces) and
    sends it along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of a whole text, as a long; 0 for an empty or NULL one."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        for batch in batches:
            lengths = [counter([text or "" for text in part.to_pylist()]) for part in steps(batch, STEP_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]))

    return count(text)
