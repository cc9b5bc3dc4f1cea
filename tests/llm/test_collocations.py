"""Phrases against plain counting of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loanwise.llm import collocations as c

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, a in often.items() for n in (2, 3) if n < len(p) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * found[p[i : i + n]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed, size=400):
    """Texts invented for the test: few words, some fixed phrases, pieces and languages of all kinds."""
    rng = random.Random(seed)
    phrases = [["New", "york", "city"], ["of", "the"], ["é", "É", "x"], ["a", "a", "a", "a", "a"]]
    rows = [(None, None), ("en", None), ("en", ""), ("", " . ,"), ("fr", "of the"), (None, "a a a")]
    for _ in range(size):
        words = []
        for _ in range(rng.randint(0, 20)):
            words += rng.choice(phrases) if rng.random() < 0.3 else [rng.choice("abcdefgh") + rng.choice("xyé")]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\r", "!"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", None, ""]), text))
    return rows + rows[:30]


def found(spark, rows, top=2000, least=30):
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, id long, word string")
    return sorted(map(tuple, c.collocations(docs.repartition(3), top, least).collect()))


@pytest.mark.parametrize("seed, top, least", [(1, 2000, 30), (2, 7, 5)])
def test_equals_plain_counting(spark, seed, top, least):
    rows = made_up_rows(seed)
    result = found(spark, rows, top, least)
    assert result == brute_force(rows, top, least) and len(result) > 10


def test_many_slices(spark, monkeypatch):
    monkeypatch.setattr(c, "SLICE_BYTES", 100)
    rows = made_up_rows(3, 200)
    assert found(spark, rows, 50, 5) == brute_force(rows, 50, 5)


def test_clashing_words_get_other_ids():
    batch = pa.record_batch({"lang": ["en", "fr", None], "text": ["a b a", "a", "a"]})
    ids = c.Tokens(batch, np.zeros(0, np.uint64)).ids
    again = c.Tokens(batch, ids[:1]).ids
    assert (ids == again).tolist() == [False, True, False, True, True]
    assert again[0] == again[2] and len(set(ids) | set(again)) == 5


def test_filter_keeps_every_phrase():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 2**64, (2, 500), np.uint64, endpoint=False)
    number = c.permute(first, [second, first])
    assert (c.restore(number, [second, first]) == first).all()
    number[:250] = number[0]
    pick = rng.integers(0, 500, 5000)
    for bits in (0, 3, 20):
        whole = c.Filter(number[pick], [second[pick]], np.ones(5000, np.int64))
        parts = [dict(zip(["size", "slice", "runs", "remainders", "others", "counts"], row)) for _ in range(2) for row in whole.slices(bits)]
        total = Counter()
        for part in {row["slice"] for row in parts}:
            merged = c.Filter.merged([row for row in parts if row["slice"] == part], bits)
            total.update(dict(zip(zip(merged.numbers.tolist(), merged.others[0].tolist()), merged.counts.tolist())))
        assert total == Counter(zip(number[pick].tolist() * 2, second[pick].tolist() * 2))


def test_large_counts_are_exact(spark):
    row = spark.range(1).selectExpr("9000000000000000000L a", "9000000000000000001L l", "9000000000000000000L r")
    assert row.selectExpr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").first()[0] == 999999


def test_empty_table(spark):
    assert found(spark, []) == []
