"""Spelling variants: words one letter apart, each linked to its commonest neighbour.

Letters fall into groups, and a word's vector counts the letters of each group. An inserted, deleted or
replaced letter adds at most one to one count and takes at most one from another. So words are arranged in
a trie by successive counts, and a search goes down every branch that keeps within a surplus of one and a
deficit of one. What it finds at the leaves is compared letter by letter.

The top of the trie counts few, wide classes of letters. Each branch below it is a group of its own in
Spark, which holds its words and, as visitors, the words of neighbouring branches. Of two neighbouring
branches only one sends visitors, so each pair of words meets once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.llm.storage import stored, work_folder
from loanwise.llm.text import RollingHash, mix

MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's form occurs at least this many times as often as the word.
FORM_RATIO = 2
#: Letter groups of the trie: code points modulo this number.
GROUPS = 16
#: Words that one branch may hold before the top of the trie counts narrower classes.
BRANCH_WORDS = 500_000
#: Words searched together, and pairs of words compared together.
STEP_WORDS = 8192
STEP_PAIRS = 2_000_000

BRANCHES = "branch long, word string, n long, visitor boolean"
NEIGHBOURS = "word string, n long, n_near long, near struct<n_less: long, word: string>"


def letter_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, one row per ``word``: a maximal run of letters of A-Z and U+00C0 to U+00FF,
    with A-Z in lower case. A NULL or empty text has none."""
    run = F.explode(F.regexp_extract_all(F.col(text), F.lit(r"([A-Za-zÀ-ÿ]+)")))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word"))
    others = [name for name in docs.columns if name.lower() not in (text.lower(), "word")]
    return docs.select(*others, run.alias("word")).withColumn("word", word)


class Letters:
    """Code points of many words back to back."""

    def __init__(self, words: pa.Array):
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.lengths = lengths
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)

    def counts(self, classes: int) -> np.ndarray:
        """Per word, how many code points fall into each class, by their remainder."""
        n = len(self.lengths)
        place = np.repeat(np.arange(n) * classes, self.lengths) + self.codes % classes
        return np.bincount(place, minlength=n * classes).reshape(n, classes)


def _branch(counts: np.ndarray) -> np.ndarray:
    """One number for each row of class counts. Very high counts wrap around: then branches share a
    number, and their words a group, but never two neighbours of one branch."""
    bits = 64 // counts.shape[1]
    return (counts.astype(np.uint64) << (np.arange(counts.shape[1]) * bits).astype(np.uint64)).sum(axis=1, dtype=np.uint64)


def _steps(classes: int) -> Iterator[np.ndarray]:
    """Changes of the class counts that one edit can make: none, one more, one less, or both."""
    unit = np.eye(classes, dtype=np.int64)
    yield 0 * unit[0]
    for a in range(classes):
        yield unit[a]
        yield -unit[a]
        for b in range(classes):
            if a != b:
                yield unit[a] - unit[b]


def _send(batches: Iterator[pa.RecordBatch], classes: int, visits: bool = True) -> Iterator[pa.RecordBatch]:
    """Each word to its own branch and, if it ``visits``, to the neighbouring branches with higher numbers."""
    for batch in batches:
        counts = Letters(batch.column("word")).counts(classes)
        own = _branch(counts)
        for step in _steps(classes) if visits else [np.zeros(classes, np.int64)]:
            there = counts + step
            branch = _branch(there)
            visitor = bool(step.any())
            rows = np.flatnonzero((there >= 0).all(axis=1) & ((branch > own) | (not visitor)))
            sent = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(branch[rows].view(np.int64)), sent.column("word"), sent.column("n"), pa.array(np.full(len(rows), visitor))],
                names=["branch", "word", "n", "visitor"],
            )


class Trie:
    """Vectors of counts, arranged by successive counts; ``order`` sorts the vectors by leaf, and leaf i
    has those from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        self.width = int(vectors.max(initial=0)) + 1
        node, self.levels = np.zeros(len(vectors), np.int64), []
        for count in vectors[self.order].T:
            key = node * self.width + count
            new = np.r_[True, key[1:] != key[:-1]]
            self.levels.append(key[new])
            node = np.cumsum(new) - 1
        self.first = np.r_[np.flatnonzero(np.r_[True, node[1:] != node[:-1]]), len(node)]

    def search(self, vectors: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors``, named by ``query``, and the leaves within their budgets."""
        node, more, less = np.zeros(len(query), np.int64), np.ones(len(query), bool), np.ones(len(query), bool)
        for level, keys in enumerate(self.levels):
            wanted, found = vectors[query, level], []
            for step, allowed in ((0, np.ones(len(query), bool)), (1, more), (-1, less)):
                count = wanted + step
                at = np.flatnonzero(allowed & (count >= 0) & (count < self.width))
                key = node[at] * self.width + count[at]
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = keys[child] == key
                at, child = at[hit], child[hit]
                found.append((query[at], child, more[at] & (step != 1), less[at] & (step != -1)))
            query, node, more, less = map(np.concatenate, zip(*found))
        return query, node


class OneEdit:
    """Tells which pairs of words differ by exactly one inserted, deleted or replaced letter."""

    def __init__(self, letters: Letters):
        self.letters = letters
        hashed = RollingHash(mix(letters.codes.astype(np.uint64)))
        start, end, n = letters.starts, letters.ends, letters.lengths
        # Half of the letters beside the edited one, as a word sees it that is the longer of a pair (or as
        # long as the other), and as the shorter one sees it.
        halves = ((n - 1) // 2, n // 2)
        self.heads = np.stack([hashed(start, start + half) for half in halves])
        self.tails = np.stack([hashed(end - half, end) for half in halves])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = self.letters.lengths
        shorter_a, shorter_b = (n[a] < n[b]).astype(np.int8), (n[b] < n[a]).astype(np.int8)
        half = (self.heads[shorter_a, a] == self.heads[shorter_b, b]) | (self.tails[shorter_a, a] == self.tails[shorter_b, b])
        result = half & (np.abs(n[a] - n[b]) <= 1) & (a != b)
        maybe = np.flatnonzero(result)
        if len(maybe):
            x, y = a[maybe], b[maybe]
            least, most = np.minimum(n[x], n[y]), np.maximum(n[x], n[y])
            same = self._same(x, y, least, self.letters.starts, 1) + self._same(x, y, least, self.letters.ends - 1, -1)
            result[maybe] = same >= most - 1
        return result

    def _same(self, x, y, length, start, step) -> np.ndarray:
        """How many letters agree before the first difference, from ``start`` on in direction ``step``."""
        begin = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(begin, length)
        codes = self.letters.codes
        differ = codes[np.repeat(start[x], length) + step * place] != codes[np.repeat(start[y], length) + step * place]
        return np.minimum.reduceat(np.where(differ, place, np.repeat(length, length)), begin)


def _pairs(trie: Trie, members: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each word with the members of all leaves that its search reaches."""
    members = members[trie.order]
    for at in range(0, len(vectors), STEP_WORDS):
        query, leaf = trie.search(vectors, np.arange(at, min(at + STEP_WORDS, len(vectors))))
        size = trie.first[leaf + 1] - trie.first[leaf]
        ends = np.cumsum(size)
        begin = 0
        while begin < len(query):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + STEP_PAIRS, side="right")))
            part = slice(begin, end)
            place = np.arange(int(size[part].sum())) - np.repeat(ends[part] - size[part] - done, size[part])
            yield np.repeat(query[part], size[part]), members[np.repeat(trie.first[leaf[part]], size[part]) + place]
            begin = end


def _neighbours(branch: pa.Table) -> pa.Table:
    """Per word of a branch, how many near words it has there, and the commonest of them."""
    # The commonest word first, ties by code points: of two words the better form has the lower row.
    branch = branch.combine_chunks().sort_by([("n", "descending"), ("word", "ascending")])
    words, visitor = branch.column("word").combine_chunks(), branch.column("visitor").to_numpy()
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    members = np.flatnonzero(~visitor)
    if len(members):
        letters = Letters(words)
        vectors, near = letters.counts(GROUPS), OneEdit(letters)
        for a, b in _pairs(Trie(vectors[members]), members, vectors):
            hit = near(a, b)
            a, b = a[hit], b[hit]
            back = visitor[a]
            a, b = np.r_[a, b[back]], np.r_[b, a[back]]
            n_near += np.bincount(a, minlength=len(words))
            np.minimum.at(best, a, b)
    rows = np.flatnonzero(~visitor | (n_near > 0))
    form = pa.array(np.where(best[rows] < len(words), best[rows], 0), mask=best[rows] == len(words))
    n = branch.column("n").combine_chunks()
    near = pa.StructArray.from_arrays(
        [pc.negate(n.take(form)), words.take(form)], names=["n_less", "word"], mask=form.is_null(),
    )
    return pa.table({"word": words.take(rows), "n": n.take(rows), "n_near": n_near[rows], "near": near})


def _classes(words: DataFrame) -> int:
    """Classes that the top of the trie counts: as few as keep its branches small."""
    for classes in (4, 8):
        own = words.mapInArrow(partial(_send, classes=classes, visits=False), BRANCHES)
        largest = own.groupBy("branch").count().agg(F.max("count")).first()[0] or 0
        if largest <= BRANCH_WORDS:
            return classes
    return GROUPS


def _with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """``forms`` with ``root``, found by doubling: each round looks as far again as all rounds before it.
    A form is twice as frequent as its word, so chains are short and have no circles."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/links0")
    for step in range(1, 64):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            break
        further = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        links = stored(further, f"{folder}/links{step}")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Frequent words of column ``word``, one row per occurrence, and the forms that they vary.

    Words of at least 5 letters and 3 occurrences count. Returns ``word``, its count ``n``, ``n_near`` (how
    many other words are one letter away), ``form`` (the commonest of them, ties by code points, if at least
    twice as common; else NULL), ``form_n``, and ``root`` (the end of the chain of forms). NULL words count
    as none, other columns are left out, and an empty table gives none.
    """
    folder = work_folder(words.sparkSession, "spelling")
    frequent = words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    frequent = stored(frequent.where(F.col("n") >= MIN_COUNT), f"{folder}/words")
    sent = frequent.mapInArrow(partial(_send, classes=_classes(frequent)), BRANCHES)
    found = sent.groupBy("branch").applyInArrow(_neighbours, NEIGHBOURS)
    near = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    form = F.when(-F.col("near.n_less") >= FORM_RATIO * F.col("n"), F.col("near"))
    forms = near.withColumn("near", form).select(
        "word", "n", "n_near", F.col("near.word").alias("form"), (-F.col("near.n_less")).alias("form_n"),
    )
    return _with_roots(stored(forms, f"{folder}/forms"), folder).select("word", "form", "root", "n", "n_near", "form_n")
