"""Quality rules on whole texts, run as a short-circuit cascade.

A text stays if it passes every rule, so a text that one rule rejects needs no other. Before the main
pass, a sample tells each rule's cost and how many texts it rejects; rules that reject most for their
cost go first. The order only saves time: it never changes which texts stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.text import RollingHash, Words, mix, split_words, steps, window_starts, word_hashes

#: Texts on which costs and rejections are estimated.
SAMPLE = 2_000
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

Texts = tuple[Words, pa.Array]


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring bounds."""
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def count_words(texts: Texts) -> np.ndarray:
    return np.diff(texts[0].first)


def count_word_chars(texts: Texts) -> np.ndarray:
    """Characters in words: bytes that neither continue a character nor are white space."""
    words = texts[0]
    return per_row(((words.data & 0xC0) != 0x80) & ~np.isin(words.data, list(b" \t\n\v\f\r")), words.offsets)


def count_symbols(texts: Texts) -> np.ndarray:
    return per_row(np.isin(texts[0].data, list(SYMBOLS)), texts[0].offsets)


def count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them that equal an earlier line."""
    lines, repeated = np.zeros(len(texts[1]), np.int64), np.zeros(len(texts[1]), np.int64)
    for row, text in enumerate(texts[1].cast(pa.binary()).to_pylist()):
        full = [line for line in (text or b"").split(b"\n") if line.strip()]
        lines[row], repeated[row] = len(full), len(full) - len(set(full))
    return lines, repeated


def count_repeated_words(texts: Texts, size: int = 3) -> np.ndarray:
    """Words in windows of ``size`` words that the same text has twice or more."""
    words = texts[0]
    starts = window_starts(words, size)
    row = words.rows()
    keys = RollingHash(word_hashes(words))(starts, starts + size) ^ mix(row[starts].astype(np.uint64) + np.uint64(1))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(row) + size, bool)
    for k in range(size):
        covered[starts[counts[which] > 1] + k] = True
    return per_row(covered[: len(row)], words.first)


def count_lettered(texts: Texts) -> np.ndarray:
    """Words with an ASCII letter or a character beyond ASCII."""
    words = texts[0]
    letter = ((words.data | 32) >= 97) & ((words.data | 32) <= 122) | (words.data >= 128)
    return per_row(per_row(letter, np.r_[words.start, len(words.data)]) > 0, words.first)


#: Each rule tells which texts pass.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "enough words": lambda t: count_words(t) >= MIN_WORDS,
    "few repeated words": lambda t: count_repeated_words(t) <= MAX_REPEATED_SHARE * count_words(t),
    "few symbols": lambda t: 3 * count_symbols(t) <= count_words(t),
    "words of usual length": lambda t: (count_word_chars(t) >= 2 * count_words(t)) & (count_word_chars(t) <= 20 * count_words(t)),
    "words with letters": lambda t: count_lettered(t) >= 0.7 * count_words(t),
    "few repeated lines": lambda t: (lambda lines, repeated: repeated <= 0.3 * lines)(*count_lines(t)),
}


def _try_rules(batches: Iterator[pa.RecordBatch], rules: dict) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        texts = (split_words(batch.column("text")), batch.column("text"))
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = int((~rule(texts)).sum())
            yield pa.RecordBatch.from_pydict({"rule": [name], "seconds": [time.perf_counter() - began], "rejected": [rejected]})


def order_rules(docs: DataFrame, rules: dict = RULES, sample: int = SAMPLE) -> list[str]:
    """Names of the rules, most rejections per second first."""
    tried = docs.select("text").limit(sample).mapInArrow(partial(_try_rules, rules=rules), "rule string, seconds double, rejected long")
    found = tried.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()
    rates = {r.rule: r.rate or 0 for r in found}
    return sorted(rules, key=lambda name: -rates.get(name, 0))


def cascade(column: pa.Array, order: list[str], rules: dict = RULES) -> np.ndarray:
    """Which texts pass all rules. Each rule sees only the texts that the ones before it let pass."""
    left = np.arange(len(column))
    for name in order:
        texts = column.take(pa.array(left))
        left = left[rules[name]((split_words(texts), texts))] if len(left) else left
    kept = np.zeros(len(column), bool)
    kept[left] = True
    return kept


def _judge(batches: Iterator[pa.RecordBatch], order: list[str], measures: bool) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        text = columns.pop("text")
        if measures:
            texts = (split_words(text), text)
            columns |= {
                "n_words": count_words(texts), "word_chars": count_word_chars(texts), "n_symbols": count_symbols(texts),
                "n_dup_lines": count_lines(texts)[1], "n_repeat_words": count_repeated_words(texts),
            }
        yield pa.RecordBatch.from_pydict(columns | {"kept": cascade(text, order)})


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, measures: bool = False) -> DataFrame:
    """The columns of ``docs`` except ``text``, with ``kept``; with ``measures``, also the counts that rules
    use. A NULL or empty text has no words and goes. Input columns with these names are replaced."""
    names = [*(MEASURES if measures else ()), "kept"]
    docs = docs.drop(*names)
    schema = StructType([f for f in docs.schema if f.name != "text"])
    for name in names:
        schema.add(name, "boolean" if name == "kept" else "long")
    return docs.mapInArrow(partial(_judge, order=order_rules(docs), measures=measures), schema)
