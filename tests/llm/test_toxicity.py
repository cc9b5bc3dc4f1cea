"""The network's gradients, and how well it finds labelled documents that it was not trained on."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanwise.llm import toxicity
from loanwise.llm.jobs import toxicity_scores
from loanwise.llm.text import split_words
from tests.conftest import data_dir


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    weights = {name: w.astype(float) for name, w in toxicity.new_weights().items()}
    inputs, at, pull = rng.standard_normal((6, 2 * toxicity.SIZE)), rng.integers(0, 6, (4, toxicity.WINDOW)), rng.standard_normal(4)
    inputs[-1] = 0
    keep = []
    toxicity.forward(weights, inputs, at, keep)
    grads, d_inputs = toxicity.backward(weights, inputs, at, keep, pull)
    value = lambda: float(toxicity.forward(weights, inputs, at) @ pull)
    for table, grad in [(weights[name], grads[name]) for name in grads] + [(inputs[:-1], d_inputs)]:
        place = tuple(rng.integers(0, n) for n in table.shape)
        old = table[place]
        table[place] = old + 0.01
        high = value()
        table[place] = old - 0.01
        low = value()
        table[place] = old
        assert abs((high - low) / 0.02 - grad[place]) < 1e-4 + 1e-2 * abs(grad[place])


def test_windows_cover_every_word_and_overlap():
    words = split_words(pa.array(["a " * 500, None, "", "b " * 32, "c " * 33]))
    at, row = toxicity.windows(words)
    assert set(at[at >= 0].tolist()) == set(range(565)) and (at[:, 0] >= 0).sum() == len(row) - 2
    assert np.bincount(row).tolist() == [31, 1, 1, 1, 2]
    together = {(int(w[k]), int(w[k + 15])) for w in at for k in range(17)}
    assert all((k, k + 15) in together for k in range(485))


def test_up_to_1500_texts_of_each_kind_are_learned_from(spark, monkeypatch):
    docs, sizes, training = spark.range(3200).selectExpr("id as doc_id", "'a text' as text", "int(id % 2) as toxic"), [], toxicity.Training
    monkeypatch.setattr(toxicity, "Training", lambda texts, toxic: sizes.append(len(texts)) or training(texts, toxic))
    sample = toxicity.training_sample(docs, docs).toArrow()
    toxicity.learn(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    assert sizes == [2400]  # the other fifth calibrates


def test_held_out_documents(spark):
    scores = toxicity_scores(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = {(r.toxic, r.predicted): r["count"] for r in scores.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.02 * found[0, 0]


def test_odd_rows_and_missing_labels(spark):
    rows = [(k, "you are an awful lout " * (k % 3 + 1) if k % 2 else "a fine and quiet day " * (k % 4 + 1), k % 2) for k in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, 1), (91, "", 0), (92, "x" * 50_000, None)], "doc_id int, text string, toxic int")
    scored = toxicity.score(docs.withColumn("score", F.lit("old")), toxicity.train(docs, docs)).collect()
    assert len(scored) == 43 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == bool(r.toxic) for r in scored if r.doc_id < 40)
    assert toxicity.train(docs, docs.where("toxic = 0")) is None
    assert toxicity.score(docs, None).where("score = 0").count() == 43
    assert toxicity.score(docs.limit(0), toxicity.train(docs, docs)).count() == 0
