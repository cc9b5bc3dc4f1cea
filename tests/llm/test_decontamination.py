"""Benchmark items are found with as many edits as allowed, and nothing else is."""

import random
import time

import numpy as np
import pytest

from loanwise.llm import decontamination
from loanwise.llm.decontamination import ERRORS, align, with_leaks
from loanwise.llm.jobs import benchmark_leaks
from tests.conftest import data_dir


def edit(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", text[k] + "q", "z"]) + text[k + 1 :]
    return text


def fewest_edits(item, text):
    """Of any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_alignment_equals_the_full_table():
    rng = random.Random(5)
    to_array = lambda s: np.frombuffer(s.encode(), np.uint8)
    pairs = []
    for _ in range(60):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(5, 30)))
        pairs.append((item, "".join(rng.choice("abc") for _ in range(rng.randint(0, 9))) + edit(rng, item, 3) + "ab"))
    pairs.sort(key=lambda pair: -len(pair[0]))
    items, texts = zip(*pairs)
    costs = align([to_array(i) for i in items], [to_array(t) for t in texts], np.full(60, -40), 101)
    assert costs.min(axis=1).tolist() == [fewest_edits(*pair) for pair in pairs]


def test_a_prompt_that_thousands_of_items_share_is_aligned_quickly():
    prompt = "Read the passage and answer the question with one of the letters given below it. "
    items = decontamination.index_items([([k], f"{prompt}Question {k * 7919 % 10007} of the set") for k in range(5000)])
    text = np.frombuffer(f"{prompt}question 7919 of the set".lower().encode(), np.uint8)
    begin = time.process_time()
    found = decontamination.find_items(text, np.array([0, len(text)]), items)
    assert time.process_time() - begin < 10
    fewest = {items.ids[i][0]: min(edits for *_, edits in places) for (_, i), places in found.items()}
    assert fewest[1] == 0 and [k for k, edits in fewest.items() if edits == 0] == [1]


@pytest.mark.parametrize("block", [4 << 20, 300])
def test_edited_items_are_found_and_others_are_not(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(k, prose(rng.randint(8, 50))) for k in range(12)]
    docs, expected = [], set()
    for k, text in items:
        budget = int(len(text.encode()) * ERRORS) // 2
        for d, edits in enumerate((0, budget, len(text) // 3)):
            body = edit(rng, text, edits)
            docs.append((10 * k + d, f"{prose(rng.randint(0, 200))} {body.upper().replace("É", "é") if d else body} {prose(rng.randint(0, 20))}"))
            if d < 2:
                expected.add((10 * k + d, k))
    docs += [(900, None), (901, ""), (902, items[3][1].replace(" ", "\n")), (903, items[3][1][: len(items[3][1]) // 2]), (904, "a" * 90_000)]
    expected |= {(902, 3)} | {(d, 77) for d, k in expected if k == 0}
    table = spark.createDataFrame(items + [(77, items[0][1]), (78, None), (79, ""), (80, "short")], "item_id int, text string")
    found = with_leaks(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as leaks"), table)
    assert {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} == expected
    assert found.where("doc_id >= 900").count() == 5


def test_every_id_and_every_separate_place_is_told(spark):
    text, waves = "how many lentils fit into a jar of two litres, and how many into three?", "ab" * 20
    items = spark.createDataFrame([(4, text), (2, text), (4, text), (7, waves)], "item_id int, text string")
    shorter = text.replace("lentils", "lentil").replace("litres", "litre")
    docs = spark.createDataFrame([(1, f"{text}{shorter} and {text}"), (2, waves * 3)], "doc_id int, text string")
    found = {r.doc_id: [(k.item_id, k.end, k.edits) for k in r.leaks] for r in with_leaks(docs, items).collect()}
    n, m = len(text), len(shorter)
    assert found[1] == [(i, end, edits) for i in (2, 4) for end, edits in ((n, 0), (n + m, 2), (2 * n + m + 5, 0))]
    assert found[2] == [(7, 40, 0), (7, 80, 0), (7, 120, 0)]


def test_exact_copies_in_documents(spark):
    items = spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet").where("text is not null").collect()
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("text is not null").collect()
    exact = {(d.doc_id, i.item_id) for d in docs for i in items if len(i.text) >= 12 and i.text in d.text}
    found = {}
    for r in benchmark_leaks(spark, data_dir("odd")).collect():
        found[r.doc_id, r.item_id] = min(r.edits, found.get((r.doc_id, r.item_id), r.edits))
    assert exact <= found.keys() and all(found[key] == 0 for key in exact)
    assert all(found[key] > 0 for key in found.keys() - exact)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert with_leaks(docs, none).first().leaks == []
    assert with_leaks(docs.limit(0), none).count() == 0


def test_long_runs_of_one_sign_are_counted_together(monkeypatch):
    items = decontamination.index_items([([1], "-" * 300), ([2], "abc " * 40 + "what is this " + "-" * 60), ([3], "a plain question about nothing")])
    text = "some words " + "-" * 4000 + " a plain question about nothinng " + "abc " * 40 + "what is this " + "-" * 60
    data = np.frombuffer(text.encode(), np.uint8)
    found = decontamination.find_items(data, np.array([0, len(data)]), items)
    assert len(found[0, 0]) == 4000 // 300 and [edits for *_, edits in found[0, 1]] == [0] and [edits for *_, edits in found[0, 2]] == [1]
    with monkeypatch.context() as small:
        small.setattr(decontamination, "HITS", 500)
        assert decontamination.find_items(data, np.array([0, len(data)]), items) == found
    dashes = np.full(200_000, ord("-"), np.uint8)
    begin = time.process_time()
    assert len(decontamination.find_items(dashes, np.array([0, len(dashes)]), items)[0, 0]) == 200_000 // 300
    assert time.process_time() - begin < 10
