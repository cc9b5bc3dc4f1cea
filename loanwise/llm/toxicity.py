"""Toxicity of whole texts: a small bidirectional recurrent network over overlapping windows of words.

Each word enters by its own vector and by the sum of its character substrings' vectors, so that unseen
forms of a known insult count too. Two gated recurrent layers, one in each direction, read a window, and
attention decides which words matter. A text is as toxic as its worst window; a last logistic step turns
that into a probability.

Labels mark whole texts, so training looks for the windows that earn them: first those with the words
most typical of toxic texts, then those that the network itself rates highest. Training is plain numpy in
one task over a sample of bounded size; scoring covers every word of every text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.text import RollingHash, Words, mix, split_words, steps, word_hashes

#: Words in a window, and words between the starts of neighbouring windows: phrases of up to half a window are
#: always whole in one.
WINDOW, STRIDE = 32, 16
#: Windows scored in one numpy step.
SCORED = 2_048
#: Labelled texts of either kind used for training.
SAMPLE = 1_500
WORD_VECTORS, CHAR_VECTORS, SIZE, HIDDEN = 1 << 15, 1 << 15, 8, 8
#: Lengths of the character substrings, in bytes; a word's start is marked.
GRAMS = (4, 6)

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[0], start[0] + 1, ...`` up to its length, then those from ``start[1]``, and so on."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def sum_rows(values: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows: row r is the sum of the ``values`` whose ``to`` is r."""
    sums = np.zeros((size, values.shape[1]), values.dtype)
    order = np.argsort(to, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(to[order]) > 0][: len(to)])
    if len(first):
        sums[to[order[first]]] = np.add.reduceat(values[order], first)
    return sums


class Vocabulary:
    """The different words of some texts: numbers of their word vectors and of their substrings' vectors."""

    def __init__(self, words: Words):
        hashes, places, self.which = np.unique(word_hashes(words, fold_case=True), return_index=True, return_inverse=True)
        self.hashes, self.word = hashes, (hashes % np.uint64(WORD_VECTORS)).astype(np.int64)
        length = words.end[places] - words.start[places]
        start = np.cumsum(length) - length
        roll = RollingHash(_BYTES[words.data[ranges(words.start[places], length)]])
        chars, owner = [], []
        for n in GRAMS:
            # The first substring is one byte shorter and stands for the word's start.
            count = np.maximum(length - n + 2, 1)
            word, place = np.repeat(np.arange(len(start)), count), ranges(np.zeros_like(count), count)
            begin = start[word] + np.maximum(place - 1, 0)
            hashed = roll(begin, np.minimum(start[word] + place + n - 1, start[word] + length[word]))
            chars.append(mix(hashed + (place == 0).astype(np.uint64)) % np.uint64(CHAR_VECTORS))
            owner.append(word)
        order = np.argsort(np.concatenate(owner), kind="stable")
        self.chars = np.concatenate(chars)[order].astype(np.int32)
        self.first = np.searchsorted(np.concatenate(owner)[order], np.arange(len(start) + 1))

    def inputs(self, w: Weights) -> np.ndarray:
        """The network's input for each word, and zeros for the gap after a text's end."""
        sums = np.add.reduceat(w["chars"][self.chars], self.first[:-1]) if len(self.word) else np.zeros((0, SIZE), np.float32)
        return np.vstack([np.hstack([w["words"][self.word], sums]), np.zeros((1, 2 * SIZE), np.float32)])


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words in each window (-1: past the text's end), and the window's row. An empty text
    has one empty window."""
    counts = np.diff(words.first)
    each = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    row = np.repeat(np.arange(len(counts)), each)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < counts[row][:, None], at + words.first[:-1][row][:, None], -1), row


def new_weights(seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"words": np.zeros((WORD_VECTORS, SIZE), np.float32), "chars": np.zeros((CHAR_VECTORS, SIZE), np.float32)}
    for side in "fb":
        weights |= {f"in_{side}": make(2 * SIZE, 3 * HIDDEN), f"back_{side}": make(HIDDEN, 3 * HIDDEN)}
    return weights | {"mix": make(2 * HIDDEN, HIDDEN), "heed": make(HIDDEN), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}


def forward(w: Weights, inputs: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
    """How toxic each window is, as a logit. ``at`` has the input of each of its words, the last input for
    none. ``keep`` receives what the backward pass needs."""
    n, states = len(at), np.empty((WINDOW, len(at), 2 * HIDDEN), np.float32)
    steps_taken = []
    for side, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        gates, back, h = inputs @ w[f"in_{side}"], w[f"back_{side}"], np.zeros((n, HIDDEN), np.float32)
        half = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
        for t in order:
            given, own = gates.take(at[:, t], axis=0), h @ back
            both = sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            reset, hold = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if keep is not None:
                steps_taken.append((side, t, h, reset, hold, new, own[:, 2 * HIDDEN :]))
            h = new + hold * (h - new)
            states[t, :, half] = h
    mixed = np.tanh(states @ w["mix"])
    heed = mixed @ w["heed"] - 1e4 * (at.T == len(inputs) - 1)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", heed, states)
    if keep is not None:
        keep += [steps_taken, states, mixed, heed, pooled]
    return pooled @ w["out"] + w["bias"]


def backward(w: Weights, inputs: np.ndarray, at: np.ndarray, keep: list, d_logit: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the weights and of the inputs."""
    steps_taken, states, mixed, heed, pooled = keep
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * w["out"]
    d_heed = np.einsum("nh,tnh->tn", d_pooled, states)
    d_heed = heed * (d_heed - (heed * d_heed).sum(axis=0))
    d_mixed = d_heed[:, :, None] * w["heed"] * (1 - mixed**2)
    grads["heed"] = np.einsum("tn,tnh->h", d_heed, mixed)
    grads["mix"] = np.einsum("tni,tnj->ij", states, d_mixed)
    d_states = heed[:, :, None] * d_pooled + d_mixed @ w["mix"].T
    d_inputs = np.zeros_like(inputs)
    for side in "fb":
        back, half = w[f"back_{side}"], slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
        d_given, d_back, d_h = np.empty((WINDOW, len(at), 3 * HIDDEN), inputs.dtype), np.zeros_like(back), 0
        for _, t, h, reset, hold, new, own_new in reversed([s for s in steps_taken if s[0] == side]):
            d_h = d_h + d_states[t, :, half]
            d_new = d_h * (1 - hold) * (1 - new**2)
            d_hold = d_h * (h - new) * hold * (1 - hold)
            d_reset = d_new * own_new * reset * (1 - reset)
            d_own = np.hstack([d_reset, d_hold, d_new * reset])
            d_given[t] = np.hstack([d_reset, d_hold, d_new])
            d_back += h.T @ d_own
            d_h = d_h * hold + d_own @ back.T
        d_gates = sum_rows(d_given.reshape(-1, 3 * HIDDEN), at.T.ravel(), len(inputs))
        d_gates[-1] = 0
        grads |= {f"in_{side}": inputs.T @ d_gates, f"back_{side}": d_back}
        d_inputs += d_gates @ w[f"in_{side}"].T
    return grads, d_inputs


class Training:
    """Fits the network to labelled texts."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        words = split_words(texts)
        self.toxic, self.vocabulary = toxic, Vocabulary(words)
        at, self.row = windows(words)
        self.at = np.where(at < 0, len(self.vocabulary.word), np.r_[self.vocabulary.which, 0][at]).astype(np.int32)
        self.weights, self.moments = new_weights(), {}
        self.typical = self._typical(words)

    def _typical(self, words: Words) -> np.ndarray:
        """For each word, by how much it or the most telling of its substrings favours toxic texts."""
        v, sides = self.vocabulary, np.bincount(self.toxic, minlength=2)
        by_word, by_char = np.zeros((2, len(v.word))), np.zeros((2, CHAR_VECTORS))
        for row, label in enumerate(self.toxic):
            own = np.unique(v.which[words.first[row] : words.first[row + 1]])
            by_word[label, own] += 1
            by_char[label, np.unique(v.chars[ranges(v.first[own], np.diff(v.first)[own])])] += 1
        lean = lambda have: np.log((have[1] + 0.5) / sides[1]) - np.log((have[0] + 0.5) / sides[0])
        best = np.maximum.reduceat(lean(by_char)[v.chars], v.first[:-1]) if len(v.word) else np.zeros(0)
        return np.r_[np.maximum(lean(by_word), best), -9.0]

    def _step(self, batch: np.ndarray, labels: np.ndarray, count: int, rate: float = 0.01) -> None:
        """One step of Adam."""
        used, at = np.unique(np.r_[self.at[batch].ravel(), len(self.vocabulary.word)], return_inverse=True)
        at, part, w = at[:-1].reshape(len(batch), WINDOW), used[:-1], self.weights
        v, keep = self.vocabulary, []
        lengths = np.diff(v.first)[part]
        chars, owner = v.chars[ranges(v.first[part], lengths)], np.repeat(np.arange(len(part)), lengths)
        inputs = np.hstack([np.vstack([w["words"][v.word[part]], np.zeros(SIZE, np.float32)]), sum_rows(w["chars"][chars], owner, len(used))])
        grads, d_inputs = backward(w, inputs, at, keep, self._error(forward(w, inputs, at, keep), labels))
        grads["words"] = sum_rows(d_inputs[:-1, :SIZE], v.word[part], WORD_VECTORS)
        grads["chars"] = sum_rows(d_inputs[owner, SIZE:], chars, CHAR_VECTORS)
        for name, grad in grads.items():
            mean, square = self.moments.setdefault(name, (np.zeros_like(w[name]), np.zeros_like(w[name])))
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            w[name] -= rate * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-6)

    @staticmethod
    def _error(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)

    def _worst(self, scores: np.ndarray) -> np.ndarray:
        """The highest-rated window of each text."""
        order = np.lexsort((-scores, self.row))
        return order[np.searchsorted(self.row[order], np.arange(len(self.toxic)))]

    def fit(self, rounds: int = 3, passes: int = 4, batch: int = 128, seed: int = 2) -> Weights:
        rng, count = np.random.default_rng(seed), 0
        scores = np.sort(self.typical[self.at], axis=1)[:, -4:].sum(axis=1)
        clean = np.flatnonzero(self.toxic[self.row] == 0)
        for _ in range(rounds):
            chosen = np.r_[self._worst(scores), rng.choice(clean, min(len(clean), 2 * len(self.toxic)), replace=False)]
            for _ in range(passes):
                for part in np.array_split(rng.permutation(chosen), -(-len(chosen) // batch)):
                    count += 1
                    self._step(part, self.toxic[self.row[part]], count)
            inputs = self.vocabulary.inputs(self.weights)
            scores = np.concatenate([forward(self.weights, inputs, self.at[k : k + SCORED]) for k in range(0, len(self.at), SCORED)])
        return self.weights


def rate(w: Weights, texts: pa.Array) -> np.ndarray:
    """The logit of each text's worst window."""
    words = split_words(texts)
    vocabulary = Vocabulary(words)
    at, row = windows(words)
    at = np.where(at < 0, len(vocabulary.word), np.r_[vocabulary.which, 0][at])
    inputs = vocabulary.inputs(w)
    logits = np.concatenate([forward(w, inputs, at[k : k + SCORED]) for k in range(0, len(at), SCORED)])
    return np.maximum.reduceat(logits, np.searchsorted(row, np.arange(len(texts))))


def calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make ``sigmoid(scale * logit + shift)`` the chance of label 1."""
    x, theta = np.column_stack([logits, np.ones(len(logits))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ theta)
        curve = x.T * (p * (1 - p) + 1e-6) @ x + 1e-2 * np.eye(2)
        theta -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * (theta - [1, 0]))
    return float(theta[0]), float(theta[1])


def learn(text: pa.Array, toxic: np.ndarray) -> Weights | None:
    """Weights learned from four fifths of the texts and calibrated on the others; None if a label is missing."""
    if not 0 < toxic.sum() < len(toxic):
        return None
    place = np.arange(len(toxic))
    fit, test = place[place % 5 > 0], place[place % 5 == 0]
    if not all(0 < toxic[part].sum() < len(part) for part in (fit, test)):
        fit = test = place  # too few to keep some apart
    weights = Training(text.take(pa.array(fit)), toxic[fit]).fit()
    logits = np.concatenate([rate(weights, text.take(pa.array(part))) for part in np.array_split(test, -(-len(test) // 100))])
    weights["scale"] = np.array(calibrated(logits, toxic[test]))
    return weights


def _learn(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("doc_id")
    text, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64)
    # In a process of its own, which gives its memory back; Spark keeps its Python workers for later stages.
    with get_context("fork").Pool(1) as pool:
        return pa.table({"weights": [pickle.dumps(pool.apply(learn, (text, toxic)))]})


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``SAMPLE`` labelled texts of each kind, picked by a hash of the
    id."""
    # The sample is picked from the labels alone, so texts are neither shuffled nor sorted.
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    return texts.dropDuplicates(["doc_id"])


def train(docs: DataFrame, labels: DataFrame) -> Weights | None:
    """Weights learned from the ``text`` of ``docs`` and the ``toxic`` (0 or 1) of ``labels``, joined by
    ``doc_id``. Training is one task over a sample of bounded size, so that the driver needs no memory for it.
    None if a kind is missing."""
    sample = training_sample(docs, labels).groupBy(F.lit(0).alias("all"))
    learned = sample.applyInArrow(_learn, "weights binary").first()
    return learned and pickle.loads(learned.weights)


def _score(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, size=4 << 20):
        scale, shift = weights["scale"]
        scores = sigmoid(scale * rate(weights, batch.column("text")).astype(float) + shift)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])


def score(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """``docs`` with ``score``, the chance that ``text`` is toxic. A NULL or empty text is read as one empty
    window; without weights every score is 0. An input column ``score`` is replaced."""
    docs = docs.drop("score")
    if weights is None:
        return docs.withColumn("score", F.lit(0.0))
    return docs.mapInArrow(partial(_score, weights=weights), StructType([*docs.schema.fields]).add("score", "double"))
