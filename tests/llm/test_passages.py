"""Passage removal against a brute-force count of every window."""

import random

import pytest
from pyspark.sql import functions as F

from loanwise.llm.passages import merged, remove_repeated_passages


def brute_force(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    late = float("inf")
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, late), late if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (late if i is None else i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed, vocabulary):
    """Texts invented for the test: random words, shared passages, near and exact copies, odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "ab", "x y", "Zz"]) + str(rng.randrange(vocabulary))
    passages = [[word() for _ in range(rng.randint(8, 60))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            k = rng.randint(0, len(words))
            words[k:k] = p[rng.randint(0, 5) :]
        if rows and rng.random() < 0.3:
            words = (rng.choice(rows)[1] or "").split()
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = word()
        rows.append((i, rng.choice([" ", "\n", "\t ", "  "]).join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 500), (204, "a " * 300), (205, rows[7][1])]
    rows += [(None, rows[3][1]), (None, None), (7, rows[7][1]), (7, rows[50][1]), rows[9]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, vocabulary, window", [(1, 3, 10), (2, 1000, 10), (3, 50, 20), (4, 2, 5)])
def test_equals_counting_every_window(spark, seed, vocabulary, window):
    rows = made_up_rows(seed, vocabulary)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(docs, window=window).collect()
    found = sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.kept_text or "").encode().decode().split(" "))) for r in got), key=str)
    clean = [(a, b, c, b" ".join(t.encode().split()).decode()) for a, b, c, t in found]
    assert sorted(clean, key=str) == brute_force(rows, window)
    for r in got:
        assert sum(s.end - s.start for s in r.removed) == r.n_removed


def test_extra_columns_stay_and_clashing_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5, 6)], "doc_id int, text string, lang string, n_words int, row_key int")
    row = remove_repeated_passages(docs, window=2).first()
    assert (row.lang, row.n_words, row.row_key, row.kept_text) == ("x", 3, 6, "a b c")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0


def test_text_without_repeats_keeps_its_layout(spark):
    docs = spark.createDataFrame([(1, " a\n\nb "), (2, "a b c d\te\n"), (3, "x  a b c\n d")], "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs, window=3).orderBy(F.col("doc_id")).collect()}
    assert kept == {1: " a\n\nb ", 2: "a b c d\te\n", 3: "x  "}


def test_touching_windows_merge():
    spans = [{"start": 9, "n": 1}, {"start": 0, "n": 3}, {"start": 4, "n": 1}]
    assert merged(spans, 3) == [(0, 7), (9, 12)]
