"""Co-training helps the weaker view, and held-out documents are judged well."""

import numpy as np
from pyspark.sql import functions as F

from loanwise.llm import quality_model
from loanwise.llm.jobs import quality_scores
from tests.conftest import data_dir


def test_views_teach_each_other():
    rng = np.random.default_rng(4)
    truth = rng.integers(0, 2, 4000)
    view = lambda noise: np.column_stack([np.ones(4000), (2 * truth - 1)[:, None] + noise * rng.standard_normal((4000, 12))])
    views, labels = [view(0.8), view(2.5)], np.where(np.arange(4000) < 24, truth, -1)
    alone = quality_model.fit(views[1][:24], truth[:24])
    taught = quality_model.co_train(views, labels)[1]
    right = lambda theta: ((quality_model.chance(views[1][24:], theta) > 0.5) == truth[24:]).mean()
    assert right(taught) > right(alone) + 0.02


def test_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = quality_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    short_too = found.where(F.col("kept") == (F.col("quality") == 1)).count() / found.count()
    assert short_too > 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(k, f"words of {k} in a line " * 9 if k % 2 else "# # | | " * k, None, "en", k, k % 2) for k in range(30)]
        + [(50, None, None, None, None, None), (51, "", "s", "xx", -5, None), (52, "y " * 30_000, "s", "en", 1, None)],
        "doc_id int, text string, source string, lang string, n_chars int, label int")
    labels = docs.withColumnRenamed("label", "quality")
    model = quality_model.train(docs.drop("label"), labels)
    rows = quality_model.score(docs, model).collect()
    assert len(rows) == 33 and all(0 <= r.score <= 1 for r in rows) and rows[0].lang == "en"
    assert quality_model.train(docs.drop("label"), labels.where("quality = 1")) is None
    assert quality_model.score(docs, None).where("score = 0.5").count() == 33
    assert quality_model.score(docs.limit(0), model).count() == 0
