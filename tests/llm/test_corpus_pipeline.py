"""The pipeline's stages take effect one after another."""

import pytest

import corpus_pipeline
from loanwise.llm.jobs import documents
from tests.conftest import data_dir


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_all_stages(spark, table):
    source = data_dir(table)
    before = documents(spark, source)
    docs = before
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.schema.names == before.schema.names, name
    final = corpus_pipeline.run(spark, source)
    n = final.count()
    assert 0.5 * before.count() < n < before.count()
    assert final.select("doc_id").distinct().count() == n


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long + " end"), (2, long), (2, "another text"), (3, None), (4, None), (5, ""), (2, long), (None, long), (None, "no id here")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[4], rows[5], rows[8]], key=str)


def test_empty_documents(spark):
    source = data_dir("sf0.001")
    docs = documents(spark, source).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, source)
    assert docs.count() == 0
