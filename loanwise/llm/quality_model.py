"""Text quality learned by co-training two views of a document.

One classifier sees the text: lengths, repetition, symbols, capitals. The other sees only what is known
about the page: source, language, stated size. Each is fitted to the labelled documents; over some rounds,
each then labels those unlabelled ones that it is most sure of, and the other learns from them. At the end
a logistic step, fitted to labelled documents that neither classifier saw, weighs the two views.

Fitting happens on the driver, on features of samples of bounded size. Every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm import quality_rules as rules
from loanwise.llm.text import split_words, steps, word_hashes

#: Documents used for fitting: with a label, and without.
LABELLED, UNLABELLED = 6_000, 6_000
ROUNDS = 3
#: Pseudo-labels that a view gives per round and label, and how sure it must be.
GIVEN, SURE = 300, 0.95
SOURCES, LANGUAGES = 64, 16


class Model(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    views: np.ndarray


def text_features(column: pa.Array) -> np.ndarray:
    """Shares and logarithms between about 0 and 10, the same for short and long texts."""
    words = split_words(column)
    texts, n = (words, column), np.maximum(np.diff(words.first), 1)
    size = np.maximum(np.diff(words.offsets), 1)
    lines, repeated_lines = rules.count_lines(texts)
    share = lambda flags: rules.per_row(flags, words.offsets) / size
    seen = np.unique(word_hashes(words) ^ words.rows().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    different = np.bincount(words.rows()[seen], minlength=len(n))
    signs = (words.data > 32) & (words.data < 48) | (words.data > 57) & (words.data < 65) | (words.data > 122) & (words.data < 128)
    return np.column_stack([
        np.ones(len(n)), np.log1p(np.diff(words.first)), np.log(rules.count_word_chars(texts) / n + 1), different / n,
        np.minimum(rules.count_symbols(texts) / n, 3), rules.count_repeated_words(texts) / n, repeated_lines / np.maximum(lines, 1),
        np.log1p(lines / n), rules.count_lettered(texts) / n, 10 * share(signs), 5 * share((words.data >= 65) & (words.data <= 90)),
        5 * share((words.data >= 48) & (words.data <= 57)),
    ])


def page_features(batch: pa.RecordBatch) -> np.ndarray:
    get = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    source, lang = (np.arange(k) == get(name)[:, None] for name, k in (("source", SOURCES), ("lang", LANGUAGES)))
    return np.column_stack([np.ones(batch.num_rows), get("size"), get("size") ** 2 / 10, source, lang]).astype(float)


def chance(x: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * (x @ theta)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    theta = np.zeros(x.shape[1])
    for _ in range(25):
        p = chance(x, theta)
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(theta))
        theta -= np.linalg.solve(curve, x.T @ (p - y) + ridge * theta)
    return theta


def co_train(views: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """A classifier for each of two views. ``labels`` has 0, 1, or -1 for unlabelled rows."""
    known = [labels.copy(), labels.copy()]
    for _ in range(ROUNDS):
        models = [fit(x[y >= 0], y[y >= 0]) for x, y in zip(views, known)]
        for teacher, pupil in ((0, 1), (1, 0)):
            p = chance(views[teacher], models[teacher])
            for label, sure in ((1, p), (0, 1 - p)):
                open_rows = np.flatnonzero((known[pupil] < 0) & (sure >= SURE))
                known[pupil][open_rows[np.argsort(-sure[open_rows], kind="stable")][:GIVEN]] = label
    return [fit(x[y >= 0], y[y >= 0]) for x, y in zip(views, known)]


def _prepared(docs: DataFrame) -> DataFrame:
    """``docs`` with the page's numbers: hashed source and language, and the logarithm of its stated size."""
    number = lambda name, k: F.pmod(F.xxhash64(name), F.lit(k)).cast("int")
    size = F.log1p(F.greatest(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)), F.lit(0.0)))
    return docs.withColumns({"source": number("source", SOURCES), "lang": number("lang", LANGUAGES), "size": size})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        rows = lambda x: pa.array(x.tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "text": rows(text_features(batch.column("text"))), "page": rows(page_features(batch)), "label": batch.column("label"),
        })


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model from ``text``, ``source``, ``lang`` and ``n_chars`` of ``docs`` and the ``quality`` (0 or 1) of
    ``labels``, joined by ``doc_id``. None if a label is missing."""
    # Both samples are picked by id, so texts are neither shuffled nor sorted.
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    other = docs.where("doc_id is not null").select("doc_id").join(known, "doc_id", "left_anti").withColumn("label", F.lit(None).cast("int"))
    picked = [ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for ids, n in ((known, LABELLED), (other.distinct(), UNLABELLED))]
    chosen = _prepared(docs.where("text is not null")).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    found = chosen.select("doc_id", "text", "source", "lang", "size", "label").mapInArrow(
        _features, "doc_id long, text array<double>, page array<double>, label int")
    rows = sorted(found.dropDuplicates(["doc_id"]).collect(), key=lambda r: r.doc_id)
    labels = np.array([-1 if r.label is None else r.label for r in rows])
    if not {0, 1} <= set(labels.tolist()):
        return None
    views = [np.array([r[name] for r in rows]) for name in ("text", "page")]
    aside = (labels >= 0) & (np.arange(len(labels)) % 4 == 0)
    seen = ~aside
    if not all({0, 1} <= set(labels[part].tolist()) for part in (aside, seen)):
        aside, seen = labels >= 0, np.ones(len(labels), bool)  # too few to keep some apart
    models = co_train([x[seen] for x in views], labels[seen])
    return Model(*models, fit(_both(models, [x[aside] for x in views]), labels[aside], ridge=0.1))


def _both(models: list[np.ndarray], views: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.ones(len(views[0])), *(np.clip(x @ m, -9, 9) for x, m in zip(views, models))])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        views = [text_features(batch.column("text")), page_features(batch)]
        scores = chance(_both([model.text, model.page], views), model.views)
        yield pa.RecordBatch.from_pydict({"record": batch.column("record"), "score": scores})


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """The columns of ``docs`` except ``text``, with ``score``, the chance that the quality is good. A NULL
    text is read as an empty one; without a model every score is 0.5. An input column ``score`` is replaced."""
    others = [c for c in docs.columns if c not in ("text", "score")]
    if model is None:
        return docs.select(*others, F.lit(0.5).alias("score"))
    rows = _prepared(docs.withColumn("record", F.struct(*others))).select("record", "text", "source", "lang", "size")
    schema = StructType([rows.schema["record"]]).add("score", "double")
    return rows.mapInArrow(partial(_score, model=model), schema).select("record.*", "score")
