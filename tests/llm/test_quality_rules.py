"""Counts and verdicts of the quality rules against plain Python."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanwise.llm import quality_rules
from loanwise.llm.jobs import text_quality
from tests.conftest import data_dir


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 3000 else None
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_counts_equal_plain_python(spark, table):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(table)}/documents.parquet").collect()}
    rows = text_quality(spark, data_dir(table)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *counts, covered = plain_counts(texts[r.doc_id])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines] == counts
        assert covered is None or r.n_repeat_words == len(covered)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_order_of_rules_never_changes_the_verdict():
    clean = " ".join(f"word{k}" for k in range(60))
    texts = pa.array([clean, clean + " | | |" * 20, "same line\n" * 60, "1 2 3 4 5 " * 12, None, "", clean.replace("w", "é")])
    names = list(quality_rules.RULES)
    expected = [True, False, False, False, False, False, True]
    for k in range(len(names)):
        assert quality_rules.cascade(texts, names[k:] + names[:k]).tolist() == expected


def test_labels_agree_with_the_rules(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    judged = text_quality(spark, data_dir("sf0.1")).where(~F.col("base_failed")).join(labels, "doc_id")
    wrong = judged.where(F.col("kept") != (F.col("quality") == 1)).count()
    assert wrong <= 0.01 * judged.count()


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "text string, kept int, n_words string, lang string")
    assert quality_rules.judge_quality(docs, measures=True).columns == ["lang", *quality_rules.MEASURES, "kept"]
    assert quality_rules.judge_quality(docs).count() == 0
