"""Token counts against encoding every text whole."""

import random

import pytest
import sentencepiece

from loanwise.llm import token_counts
from loanwise.llm.token_counts import Counter, read_model, token_count

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b c ", "x\n\ny z\t w", "▁", "a▁ b", "a ▁b", "<s> </s> <unk>", "\0 \0",
    "ﬁ ① 　 x", "日本語 のテキスト", "é é ́a", "😀 😀😀", "a b c",
]


def whole(texts):
    model = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    return [len(model.encode(text or "")) for text in texts]


def made_up_texts(seed, size=1500):
    """Texts invented for the test from pieces that meet in odd ways."""
    rng = random.Random(seed)
    bits = [" ", " ", "  ", "\n", "the", "th", "é", "▁", "12", ".", "日本", "́", "ing", "\t", "<s>"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(size)]


def test_cut_texts_have_the_tokens_of_whole_ones():
    texts = made_up_texts(1)
    assert Counter(read_model())(texts).tolist() == whole(texts)


def test_long_texts_are_cut_into_sections(monkeypatch):
    monkeypatch.setattr(token_counts, "STEP_BYTES", 7)
    counter = Counter(read_model())
    texts = [text or "" for text in TEXTS] + made_up_texts(2, 300)
    assert [int(counter([text])[0]) for text in texts] == whole(texts)


@pytest.mark.parametrize("step", [1, 100, token_counts.STEP_BYTES])
def test_column(spark, monkeypatch, step):
    monkeypatch.setattr(token_counts, "STEP_BYTES", step)
    texts = TEXTS + ["the end " * 50_000, "ab" * 100_000] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = docs.select("doc_id", token_count("text", read_model()).alias("n")).collect()
    assert [r.n for r in sorted(rows)] == whole(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(token_count("text", read_model())).collect() == []
