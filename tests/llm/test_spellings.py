"""Spelling variants against comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from shelfwise.llm import spellings


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def _words():
    rng = random.Random(2)
    stems = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(250)}
    return {w: rng.choice([5, 6, 30, 200, 2000]) for w in sorted(stems) + ["z" * 3000, "z" * 3001, "abcdef", "xbcdef", "abcdefg"]}


@pytest.mark.parametrize("most", [20_000, 8])
def test_forms_follow_the_most_frequent_near_word(spark, monkeypatch, most):
    monkeypatch.setattr(spellings, "MOST_WORDS", most)
    counts = _words()
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and _near(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 5 * counts[a] else None

    def root(a):
        return a if form[a] is None else root(form[a])

    want = {(a, n, len(near[a]), form[a], counts.get(form[a]), root(a)) for a, n in counts.items()}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = [tuple(r) for r in spellings.spelling_forms(words).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(root(a) != form[a] for a in counts if form[a])


def test_vocabulary(spark):
    texts = ["Straße STRASSE strasse", "Élévation élévation ÉLÉVATION", "short", "abcdef1ghijkl_abcdef", None, ""] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in spellings.vocabulary(docs, least_count=3).collect()}
    want = Counter("straße strasse strasse ÉlÉvation Élévation élévation abcdef ghijkl abcdef".split() * 3)
    want["ÉlÉvation"], want["Élévation"] = 3, 3
    assert got == dict(want)


def test_no_words(spark):
    none = spellings.vocabulary(spark.createDataFrame([], "text string"))
    assert spellings.spelling_forms(none).count() == 0
