"""Language identification: the lattice against brute force, and accuracy on held-out documents."""

import numpy as np
from pyspark.sql import functions as F

from loanwise.llm import bpe, language
from loanwise.llm.jobs import document_languages
from tests.conftest import data_dir


def all_cuts(word):
    if not word:
        yield []
    for k in range(1, min(len(word), language.PIECE_BYTES) + 1):
        for rest in all_cuts(word[k:]):
            yield [word[:k], *rest]


def test_forward_and_backward_pass_sum_over_all_segmentations():
    tokens = [b"ab", b"abc", b"bc", b"ca", b" cab", b"aa"]
    pieces = language.vocabulary(tokens)
    chances = np.random.default_rng(1).random((len(pieces) + 1, 2))
    chances[-1] = 0
    words, weights = [b"abcab", b"a", b"aaaa"], np.array([[2.0, 1.0], [1.0, 0.0], [3.0, 5.0]])
    place = lambda piece: int(np.searchsorted(pieces, language._hash_pieces([piece])[0]))
    known = {t.strip() for t in tokens} | {bytes([b]) for b in range(256)}
    lattice = language.Lattice(words, pieces)
    found, counts = lattice.forward(chances)[lattice.sizes, np.arange(3)], np.zeros_like(chances)
    for w, word in enumerate(words):
        cuts = [c for c in all_cuts(word) if set(c) <= known]
        each = np.array([np.prod([chances[place(p)] for p in c], axis=0) for c in cuts])
        assert np.allclose(found[w], each.sum(axis=0))
        for cut, chance in zip(cuts, each):
            for piece in cut:
                counts[place(piece)] += weights[w] * chance / each.sum(axis=0)
    assert np.allclose(lattice.expected(chances, weights), counts)


def test_the_longest_pieces_of_the_public_vocabulary_count_too():
    tokens = bpe.read_tokens(bpe.read_ranks())
    words, pieces = sorted({t.strip() for t in tokens if len(t.split()) == 1}, key=len)[-2000:], language.vocabulary(tokens)
    # Only these words are possible pieces.
    chances = np.append(np.isin(pieces, language._hash_pieces(words)), False)[:, None].astype(float)
    lattice = language.Lattice(words, pieces)
    assert (lattice.forward(chances)[lattice.sizes, np.arange(len(words))] >= 1).all()


def test_held_out_documents_get_their_language(spark):
    labelled = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, data_dir("sf0.01")).where("held_out").join(labelled, "doc_id")
    assert found.where(F.col("lang_pred") == F.col("lang")).count() >= 0.97 * found.count()


def test_rare_languages_are_learned_beside_a_common_one(spark, monkeypatch):
    monkeypatch.setattr(language, "LABELLED", 20)
    # Made-up texts: two rare languages with five labelled texts each among thousands of a common one.
    rows = [("the cat and the dog", "en")] * 4000 + [("hunden og katten", "da"), ("hunden och katten", "sv")] * 5
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), language.vocabulary([b" og", b" och", b" the"]))
    docs = spark.createDataFrame([("da", "katten og hunden"), ("sv", "katten och hunden"), ("en", "the dog")], "lang string, text string")
    assert all(r.lang == r.lang_pred for r in language.predict(docs, model).collect())


def test_odd_texts_and_an_empty_training_set(spark):
    docs = spark.createDataFrame(
        [(1, None, "de"), (2, "", "de"), (3, "12 - 5", "en"), (4, "und der " * 9000, "de"), (5, "the of " * 9, "en"), (6, "x" * 90_000, None),
         (7, "½ ² ٣", "de")],
        "doc_id long, text string, lang string")
    pieces = language.vocabulary([b" the", b"der", b"und"])
    rows = {r.doc_id: r for r in language.predict(docs, language.learn(docs, pieces)).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3, 4, 5, 7)] == ["und", "und", "und", "de", "en", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language.learn(docs.where("lang is null"), pieces)
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}
    assert language.predict(docs.limit(0), language.learn(docs, pieces)).count() == 0
