"""Spelling variants: rare words and the frequent word one edit away.

The vocabulary's minimised acceptor is composed with a transducer that makes one
edit and with the acceptor again; the accepted pairs are the words one inserted,
deleted or replaced character apart. Such words agree in the first or in the
last half of the shorter one, so the composition splits by the state that the
agreed half leads to, and each part holds only the words behind that state.
Where very many words share a half, what remains of them is halved again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]"
#: Words behind one initial state; more are split by a further half.
MOST_WORDS = 20_000
_KEY = ["size", "head", "tail"]
_PAIR = "word string, near string, near_n long"


def vocabulary(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of whole texts and how often each occurs: word, n.

    A word is a longest run of Latin letters with A to Z in lower case; shorter
    and rarer ones are left out. ``docs`` needs ``text``; a null text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spelt = docs.select(F.explode(runs).alias("run")).groupBy("run").count()
    word = F.translate("run", capitals, capitals.lower()).alias("word")
    return spelt.groupBy(word).agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word: word, n, n_near, form, form_n, root.

    ``words`` needs ``word`` (distinct, not null) and ``n``. ``n_near`` counts
    the words one edit away. ``form`` is the most frequent of them, the first in
    code-point order among equals, if it occurs ``ratio`` times (2 at least) as
    often as the word; else it and ``form_n`` are null. ``root`` is where forms
    lead in the end, the word itself if it has none. No words give no rows.
    """
    words = cut_lineage(words.select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) one edit apart, in both orders: word, near, near_n."""
    pairs = [
        group.repartition(*_KEY).sortWithinPartitions(*_KEY, "rest").mapInArrow(_compose, _PAIR)
        for group in _by_initial_state(words)
    ]
    out = pairs[0]
    for more in pairs[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _by_initial_state(words: DataFrame) -> Iterator[DataFrame]:
    """Words by what they must share with their partner: size, head, tail, rest, n.

    ``size`` is the shorter word's length, so each word stands under its own
    and under one less. ``rest`` lies between the shared ``head`` and ``tail``.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    left = words.select(sizes, F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("rest"), "n")
    while True:
        half = F.floor((F.col("size") - F.length("head") - F.length("tail")) / 2).cast("int")
        long = F.length("rest")
        first = F.struct(
            F.concat("head", F.substr("rest", F.lit(1), half)).alias("head"),
            F.col("tail").alias("tail"),
            F.substr("rest", half + 1).alias("rest"),
        )
        last = F.struct(
            F.col("head").alias("head"),
            F.concat(F.substr("rest", long - half + 1), "tail").alias("tail"),
            F.substr("rest", F.lit(1), long - half).alias("rest"),
        )
        split = left.select("size", "n", F.explode(F.array(first, last)).alias("part")).select("size", "part.*", "n")
        split = cut_lineage(split.distinct())
        more_to_share = F.col("size") - F.length("head") - F.length("tail") > 1
        large = split.groupBy(*_KEY).count().where((F.col("count") > MOST_WORDS) & more_to_share).select(*_KEY)
        large = cut_lineage(large)
        if large.isEmpty():
            yield split
            return
        yield split.join(large, _KEY, "left_anti")
        left = split.join(large, _KEY, "left_semi")


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accepted pairs of every initial state; its words arrive side by side in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "rest", "n"))))
    out: list[tuple[str, str, int]] = []
    for (_, head, tail), group in groupby(rows, itemgetter(0, 1, 2)):
        counts = {rest: n for *_, rest, n in group}
        if len(counts) < 2:
            continue
        for a, b in accepted_pairs(acceptor(counts)):
            one, other = head + a + tail, head + b + tail
            out += [(one, other, counts[b]), (other, one, counts[a])]
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
    yield _batch(out)


def _batch(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = list(zip(*pairs)) or [(), (), ()]
    types = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "near", "near_n"])


State = tuple[bool, dict[str, int]]


def acceptor(words: Iterable[str]) -> list[State]:
    """The smallest deterministic acceptor of sorted ``words``: whether each state is final, and its arcs.

    The last state is the initial one. States with equal continuations are one.
    """
    numbers: dict[tuple, int] = {}
    states: list[State] = []
    open_states: list[list] = [[False, {}]]
    last = ""

    def close(down_to: int) -> None:
        while len(open_states) > down_to:
            final, arcs = open_states.pop()
            number = numbers.setdefault((final, *arcs.items()), len(states))
            if number == len(states):
                states.append((final, arcs))
            open_states[-1][1][last[len(open_states) - 1]] = number

    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared + 1)
        open_states += [[False, {}] for _ in word[shared:]]
        open_states[-1][0] = True
        last = word
    close(1)
    return [*states, tuple(open_states[0])]


def accepted_pairs(states: list[State]) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words one edit apart, each in one order at least."""
    before = [(len(states) - 1, "")]
    while before:
        state, same = before.pop()
        arcs = states[state][1]
        before += [(to, same + c) for c, to in arcs.items()]
        for c, to in arcs.items():
            for rest in _shared(states, to, state):
                yield same + c + rest, same + rest
        for (c, to), (d, other) in combinations(arcs.items(), 2):
            for rest in _shared(states, to, other):
                yield same + c + rest, same + d + rest


def _shared(states: list[State], one: int, other: int) -> Iterator[str]:
    """Continuations that both states accept."""
    after = [(one, other, "")]
    while after:
        one, other, text = after.pop()
        (final, arcs), (also_final, more) = states[one], states[other]
        if final and also_final:
            yield text
        after += [(arcs[c], more[c], text + c) for c in arcs.keys() & more.keys()]


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends; each pass doubles the steps taken, and counts grow with every step."""
    roots = cut_lineage(forms)
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
