"""Benchmark passages in training documents, found by spaced seeds.

A mask looks at some words of a short window and ignores the others, so a
changed word spoils only the few seeds that look at it. Seeds of documents and
benchmark items are joined by hash. A document's hits are gathered, its words are
split once, and document and item are compared word by word at each alignment
that the hits give. However the changed words lie, an item with half of its
words in place has a seed in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage

#: The words that each mask looks at, counted from the window's first.
MASKS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4), (0, 1, 5))
#: An item is found where this share of its words stands in the document at one alignment.
MIN_SHARE_PERCENT = 50
#: Items with fewer words are found only where all of them stand in the document.
MIN_CHANGED_WORDS = 10
#: The item seeds are sent to every executor only up to this many; beyond it both sides are shuffled.
BROADCAST_SEEDS = 1_000_000

#: White space parts words, with the punctuation beside it; punctuation inside a word belongs to it.
_WHITE = r"\x20\x09-\x0D"
_BETWEEN = rf"(?<![\p{{P}}{_WHITE}])[\p{{P}}{_WHITE}]*[{_WHITE}][\p{{P}}{_WHITE}]*"
_EDGES = " \t\n\x0b\f\r!\"#%&'()*,-./:;?@[\\]_{}"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items stand in documents: doc_id, item_id, first_word, n_equal, n_item_words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. There is one row for each document and
    item, at the alignment with most equal words; case and punctuation at the
    edges of words are ignored. Null and
    empty texts hold nothing. Items under ten words are found only without a
    changed word. Repeated rows give one result, and rows without doc_id or
    item_id are searched like others.
    """
    return _found(_keyed(docs), benchmark).drop("text_key")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = _found(_keyed(docs), benchmark).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(found, F.expr("text_key = key AND row.doc_id <=> id"), "left_anti").select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(_EDGES)), _BETWEEN)


def _seeds(texts: DataFrame, masks: list[tuple[int, ...]], *keys: str) -> DataFrame:
    """One row for each place of each mask in a text: the keys, the number of words, the mask, its first word and the seed."""
    read = texts.select(*keys, _words("text").alias("words")).where("words[0] <> ''")
    looked_at = sorted({k for mask in masks for k in mask})
    columns = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in looked_at]
    windows = read.select(*keys, F.size("words").alias("n_words"), F.posexplode(F.arrays_zip(*columns)).alias("place", "w"))
    hashes = [
        F.when(F.col(f"w.w{max(mask)}").isNotNull(), F.xxhash64(F.lit(str(mask)), *(f"w.w{k}" for k in mask))) for mask in masks
    ]
    return windows.select(*keys, "n_words", "place", F.posexplode(F.array(*hashes)).alias("mask", "seed")).where("seed IS NOT NULL")


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    items = items.withColumn("item_key", F.xxhash64("text"))
    sizes = items.select(F.size(_words("text")).alias("n")).where(F.col("n").between(1, MIN_CHANGED_WORDS - 1)).distinct().collect()
    # A short item has one seed, of all its words.
    whole = [tuple(range(n)) for (n,) in sorted(sizes)]
    masks = list(dict.fromkeys([*MASKS, *whole]))
    own = F.array(*(F.lit(len(mask) if mask in whole else 0) for mask in masks))[F.col("mask")]
    usual = (F.col("n_words") >= MIN_CHANGED_WORDS) & (F.col("mask") < len(MASKS))
    sought = _seeds(items, masks, "item_id", "item_key").where(usual | (F.col("n_words") == own))
    short = F.col("n_words") < MIN_CHANGED_WORDS
    sought = sought.select("item_id", "item_key", F.col("place").alias("item_place"), "seed", short.alias("short"))
    sought = cut_lineage(sought.distinct())
    if sought.count() <= BROADCAST_SEEDS:
        sought = F.broadcast(sought)
    shift = F.col("place") - F.col("item_place")
    hits = _seeds(docs, masks, "doc_id", "text_key").join(sought, "seed").withColumn("shift", shift)
    # A short item stands there whole wherever its seed does, so its first place is enough.
    hits = hits.groupBy("doc_id", "text_key", "item_id", "item_key", F.when(~F.col("short"), shift)).agg(F.min("shift").alias("shift"))
    wanted = items.select(
        F.col("item_id").alias("sought_id"), F.col("item_key").alias("sought_key"), _words("text").alias("item_words")
    )
    alignments = (
        hits.join(wanted, F.expr("item_key = sought_key AND item_id <=> sought_id"))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("alignments"))
    )
    both = docs.join(alignments, F.expr("text_key = hit_key AND doc_id <=> hit_id"))
    # The words come out of a one-row generator: as a plain column they would be split again for each alignment.
    both = both.select("doc_id", "text_key", "alignments", F.inline(F.array(F.struct(_words("text").alias("words")))))
    found = F.filter(F.transform("alignments", _compared), lambda a: a["n_equal"] * 100 >= a["least"] * a["n_item_words"])
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("back"))).alias("best")
    return (
        both.select("doc_id", "text_key", F.inline(found))
        .groupBy("doc_id", "text_key", "item_id", "n_item_words")
        .agg(best)
        .select("doc_id", "text_key", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_equal", "n_item_words")
    )


def _compared(a: Column) -> Column:
    """How many words of an item stand in ``words`` at one alignment, and how many have to."""
    # Before the document's first word an aligned item has words that nothing stands against.
    first, lead, size = F.greatest(a["shift"], F.lit(0)), F.greatest(-a["shift"], F.lit(0)), F.size(a["item_words"])
    here, there = F.slice("words", first + 1, size), F.slice(a["item_words"], lead + 1, size)
    same = F.filter(F.zip_with(here, there, lambda x, y: x == y), lambda equal: equal)
    least = F.when(size < MIN_CHANGED_WORDS, 100).otherwise(MIN_SHARE_PERCENT)
    return F.struct(
        a["item_id"].alias("item_id"),
        size.alias("n_item_words"),
        first.alias("first_word"),
        F.size(same).alias("n_equal"),
        least.alias("least"),
    )
