"""Allow and block rules for urls, looked up in a sorted array of digests.

A rule names a host and the start of a path; it holds for the host and all of its subdomains, and the
longest rule that fits a url decides. The rules are two files: the sorted 64-bit xxhash values of their
strings, and the strings in the same order. Spark copies the files to each executor, which maps them
into memory, so that a list of many millions costs no time to load and is shared by all tasks there.

A url could only fit the rules made of one of its parent domains and the start of its path, cut at the
lengths that rules' paths have. These candidates are hashed and found by one binary search for a whole
batch, and the stored string of each hit is compared, so that equal digests of different strings do no
harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class DigestArray:
    """Rules of one list, mapped from the two files."""

    def __init__(self, path: str):
        self.digests = np.load(f"{path}.npy", mmap_mode="r")
        self.strings = np.load(f"{path}.strings.npy", mmap_mode="r")

    @staticmethod
    def write(rules: Iterable[Rule], path: str) -> None:
        """Of rules with the same host and path, the last one holds."""
        last = {f"{r.host}{r.path}".encode(): r.verdict.encode() for r in rules}
        order = sorted(last, key=lambda key: (xxh64_intdigest(key), key))
        np.save(f"{path}.npy", np.array([xxh64_intdigest(key) for key in order], np.uint64))
        np.save(f"{path}.strings.npy", np.array([last[key] + b" " + key for key in order], "S"))

    def find(self, keys: list[bytes]) -> list[str | None]:
        """The verdict of each key that is a rule."""
        digests = np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))
        at, to = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, side="right")
        found: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(at < to):
            for entry in self.strings[at[k] : to[k]]:
                verdict, _, key = bytes(entry).partition(b" ")
                if key == keys[k]:
                    found[k] = verdict.decode()
        return found


def _judge(batches: Iterator[pa.RecordBatch], name: str, lengths: list[int], default: str) -> Iterator[pa.RecordBatch]:
    index = DigestArray(SparkFiles.get(name).removesuffix(".npy"))
    for batch in batches:
        keys, owner = [], []
        for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
            labels, start = host.encode(), path.encode()
            while labels:
                cut = [labels + start[:n] for n in lengths if n <= len(start)]
                keys += cut
                owner += [row] * len(cut)
                labels = labels.partition(b".")[2]
        rules: list[str | None] = [None] * batch.num_rows
        verdicts = [default] * batch.num_rows
        for row, key, verdict in zip(owner, keys, index.find(keys)):
            if verdict is not None and len(key) > len((rules[row] or "").encode()):
                rules[row], verdicts[row] = key.decode(), verdict
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=[*batch.schema.names, "rule", "verdict"],
        )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host with A-Z as a-z, and the path up to ``?`` or ``#``. Both
    are empty for NULL and for a url without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, URL, 1), UPPER, LOWER), F.regexp_extract(text, URL, 2)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides on ``url`` (NULL: none fits) and its
    ``verdict``, or else ``default``. Input columns with these names are replaced."""
    rules, spark = list(rules), pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="loanwise-llm-"), name)
    DigestArray.write(rules, path)
    spark.sparkContext.addFile(f"{path}.npy")
    spark.sparkContext.addFile(f"{path}.strings.npy")
    host, start = host_and_path(F.col("url"))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": start})
    schema = StructType([*pages.schema.fields]).add("rule", "string").add("verdict", "string")
    lengths = sorted({len(r.path.encode()) for r in rules})
    return pages.mapInArrow(partial(_judge, name=f"{name}.npy", lengths=lengths, default=default), schema)
