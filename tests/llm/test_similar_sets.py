"""Groups of near-duplicates against all pairs."""

import random
import re

import pytest

from loanwise.llm import similar_sets
from loanwise.llm.similar_sets import similar_groups
from tests.conftest import data_dir


def all_pairs(rows):
    """Smallest id reachable by links, for each row."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for x in range(len(rows)):
        for y in range(x):
            both = len(sets[x] & sets[y])
            if both and 100 * both >= 80 * (len(sets[x]) + len(sets[y]) - both) and group[x] != group[y]:
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        smallest[g] = min((v for v in (smallest.get(g), i) if v is not None), default=None)
    return sorted(((i, len(s), smallest[g] if s else i) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up_rows(seed):
    """Families of texts invented for the test, with edits that put similarities on both sides of 0.8."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 30, 80, 150]))]
        if rng.random() < 0.5:
            base[3:3] = passage
        for _ in range(rng.choice([1, 2, 20])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One  TWO", "é ß", "a " * 4000, "a " * 3000, texts[0].upper(), texts[5]]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[3]), (None, "alone here"), (3, texts[3]), (3, "other text")]


@pytest.mark.parametrize("seed, chunk", [(1, 10**6), (2, 10**6), (3, 700), (4, 700)])
def test_equals_all_pairs(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(similar_sets, "CHUNK", chunk)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect()]
    assert sorted(found, key=str) == all_pairs(rows)


def test_odd_documents_equal_all_pairs(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect()]
    assert sorted(found, key=str) == all_pairs([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id int, text string, n int")).count() == 0
