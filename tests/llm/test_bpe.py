"""Token ids against the public library for rank files, and the way back."""

import hashlib

import pytest
import tiktoken

from loanwise.llm import bpe
from loanwise.llm.jobs import token_ids
from tests.conftest import data_dir

ODD = [
    "", " ", "a", " a", "a ", "a\n", "a \n", "\n\n x", "b  c", "x\xa0y z", "b\x1c c", "\0\0a\0", "don't 's 're", "été  où",
    "日本語 テキスト🎉🎉 fin", "a" * 5000, "ab" * 3000 + "é" * 999, "=-" * 4000, "0" * 3001 + " 1", "the the theathe " * 300,
    "".join(chr(97 + i * i % 23) for i in range(30_000)), "\ttab\tand\r\nlines\r\n", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def public():
    ranks = bpe.Codec(bpe.read_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_library_and_decode_exactly(spark, public):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None)], "ids int, text string").repartition(3)
    ranks = bpe.read_ranks()
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD) + 1
    # An input column of the same name gives way.
    both = bpe.encode(docs.withColumn("decoded", docs.ids), ranks, decoded=True).collect()
    assert sorted(both, key=repr) == sorted(rows, key=repr)
    for row in rows:
        assert row.ids == public.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_forgetting_known_words_changes_nothing(public, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    monkeypatch.setattr(bpe, "MERGED_BYTES", 100)
    codec = bpe.Codec(bpe.read_ranks())
    for _ in range(2):
        assert [ids.tolist() for ids in codec.encode(ODD)] == [public.encode_ordinary(t) for t in ODD]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert bpe.encode(empty, bpe.read_ranks(), decoded=True).collect() == []


def test_job_on_odd_documents(spark, public):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    for row in token_ids(spark, data_dir("odd")).collect():
        ids, text = public.encode_ordinary(texts[row.doc_id]), texts[row.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
