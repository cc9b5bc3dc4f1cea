"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from loanwise.llm import spelling
from loanwise.llm.spelling import letter_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    forms, out = {}, []
    near = {w: sorted((-n, v) for v, n in counts.items() if one_edit(v, w)) for w in counts}
    for w, n in counts.items():
        best = near[w][0] if near[w] else None
        forms[w] = best if best and -best[0] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root][1]
        form = forms[w]
        out.append((w, form and form[1], root, n, len(near[w]), form and -form[0]))
    return sorted(out)


def made_up_words(seed, syllables, size=3000):
    """Words invented for the test, of few syllables so that many are alike, with frequent ones among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(syllables) for _ in range(rng.randint(2, 5))) for _ in range(150)]
    out = []
    for _ in range(size):
        word = words[min(int(rng.expovariate(0.05)), len(words) - 1)]
        if rng.random() < 0.4:
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "e", "é", word[at] * 2]) + word[at + rng.randint(0, 1) :]
        out.append(word)
    return out


def found(spark, words):
    return sorted(map(tuple, spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()))


@pytest.mark.parametrize("seed, syllables", [(1, ["th", "on", "er", "é"]), (2, ["a", "b"]), (3, ["ab", "ba", "cd", "dc", "ÿq"])])
def test_equals_all_pairs(spark, seed, syllables):
    words = made_up_words(seed, syllables)
    assert found(spark, words) == brute_force(words)


def test_narrow_classes_and_small_steps_change_nothing(spark, monkeypatch):
    words = made_up_words(4, ["th", "on", "re"])
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 3)
    assert found(spark, words) == brute_force(words)


def test_long_words_chains_and_rows_without_words(spark):
    long = "ab" * 40_000
    words = [None, "", "word"] * 5 + [long] * 3 + [long + "c"] * 6
    words += ["chain"] * 3 + ["chains"] * 6 + ["chainse"] * 12 + ["chainsen"] * 24 + ["chainseng"] * 48 + ["twins"] * 3 + ["twint"] * 3
    rows = {r[0]: r for r in found(spark, words)}
    assert sorted(rows.values()) == brute_force(words)
    assert rows["chain"][2] == "chainseng" and rows["twins"][1] is None and rows[long][1] == long + "c"


def test_empty_table(spark):
    assert found(spark, []) == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Été, ÉTÉ x2y McAb_\n", "a"), (2, None, "b"), (3, "", "c"), (4, "12 !", "d")], "doc_id long, text string, Word string"
    )
    rows = letter_words(docs)
    assert rows.columns == ["doc_id", "word"]
    assert [tuple(r) for r in rows.collect()] == [(1, w) for w in ["Été", "ÉtÉ", "x", "y", "mcab"]]
