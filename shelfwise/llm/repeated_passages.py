"""Removal of passages that already occur earlier in the corpus, found by recompression.

A passage repeats when a window of consecutive words also starts earlier.
Recompression gives each window one symbol that depends on the window's words
only, so equal windows bear equal symbols. A symbol is known by all the words
that it depends on. Neighbouring windows share their
symbol and travel as one row; only windows whose symbol occurs elsewhere too
are then compared word for word, by a hash of all their words. Exact copies of
an earlier text need no comparison: all their windows are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import recompression
from shelfwise.llm.arrow import longs, map_texts
from shelfwise.llm.words import Texts, hashes, runs, text_array, words

WINDOW_WORDS = 20
#: After two rounds a symbol depends on about ten words: few windows lack one, and few unlike passages share one.
ROUNDS = 2


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_words, n_removed, kept_text.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. A word goes when one of the 20-word windows over it also starts
    earlier: in a document with a smaller doc_id or earlier in its own. Windows
    are judged on the text as given. ``kept_text`` holds the remaining words
    joined by one space.

    A null text has no words; its kept_text is empty. Texts under 20 words stay
    whole. Rows without doc_id come last in the order. Rows equal in doc_id and
    text are one document and keep the same words; different texts under one
    doc_id are ordered by a hash of the text.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    docs = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    copies = _copies(docs)
    found = map_texts(docs, _symbols, _SYMBOLS).select("text_id", F.inline("found"))
    shared = found.groupBy("symbol").agg(F.count("*").alias("places")).where("places > 1").select("symbol")
    suspects = _per_text(found.join(shared, "symbol", "left_semi"), "stretch", "suspects")
    suspects = suspects.join(copies, "text_id", "left_anti")
    windows = map_texts(docs.join(suspects, "text_id"), _windows, _WINDOWS).select("doc_id", "text_id", F.inline("windows"))
    order = Window.partitionBy("content").orderBy(F.asc_nulls_last("doc_id"), "text_id")
    later = windows.withColumn("place", F.rank().over(order)).where("place > 1 OR start < 0")
    repeated = _per_text(later.select("text_id", F.expr("if(start < 0, -1 - start, start)").alias("start")), "start", "repeated")
    repeated = repeated.union(copies.select("text_id", F.array(F.lit(_ALL))))
    return map_texts(docs.join(repeated, "text_id", "left"), _without, _WITHOUT)


#: In place of a list of window starts: every window of the text.
_ALL = -1


def _copies(docs: DataFrame) -> DataFrame:
    """The texts that equal the text of an earlier document."""
    texts = docs.select(F.xxhash64("text").alias("key"), F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_id").alias("row"))
    firsts = texts.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    return texts.join(firsts, "key").where("row.text_id <> first.text_id").select("row.text_id").distinct()


def _per_text(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``value`` of all rows of one text gathered in a list, which is no longer than the text."""
    return rows.groupBy("text_id").agg(F.collect_set(value).alias(name))


def _window_starts(owner: np.ndarray) -> np.ndarray:
    size = WINDOW_WORDS
    return np.flatnonzero(owner[: max(len(owner) - size + 1, 0)] == owner[size - 1 :])


def _structs(counts: np.ndarray, columns: dict[str, pa.Array]) -> pa.Array:
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), rows)


#: A stretch of windows in one number: its first window in front of ``_COUNT_BITS`` for how many there are.
_COUNT_BITS = 31
_SYMBOLS = "text_id long, found array<struct<symbol: long, stretch: long>>"


def _symbols(part: pa.RecordBatch) -> pa.RecordBatch:
    """The symbols of each text's windows, one for each stretch of windows that share one occurrence."""
    texts = text_array(part.column("text"))
    spans = words(texts)
    hashed, owner = hashes(texts, spans), spans.owner()
    starts = _window_starts(owner)
    symbols = recompression.recompress(hashed, owner, ROUNDS)
    place = recompression.window_symbols(symbols, starts, WINDOW_WORDS)
    bare = place < 0
    # Neighbouring windows with one symbol form a stretch; a window without any stands alone.
    lead = np.flatnonzero((np.diff(place, prepend=-2) != 0) | bare)
    low = np.where(bare, starts, symbols.low[place])[lead]
    high = np.where(bare, starts + WINDOW_WORDS, symbols.high[place])[lead]
    names = recompression.contents(hashed, low, high)
    text = owner[starts]
    found = {
        "symbol": longs(names),
        "stretch": longs((starts[lead] - spans.first[text[lead]] << _COUNT_BITS) + np.diff(np.append(lead, len(starts)))),
    }
    rows = _structs(np.bincount(text[lead], minlength=len(texts)), found)
    return pa.RecordBatch.from_arrays([part.column("text_id"), rows], ["text_id", "found"])


_WINDOWS = "doc_id long, text_id long, windows array<struct<content: long, start: int>>"


def _stretches(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first`` and hold ``count`` numbers."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _windows(part: pa.RecordBatch) -> pa.RecordBatch:
    """A hash of the words of every suspect window; those met earlier in the text have -1 - start for a start."""
    texts = text_array(part.column("text"))
    spans = words(texts)
    content = runs(hashes(texts, spans), WINDOW_WORDS)
    suspects = part.column("suspects")
    text = np.repeat(np.arange(len(texts)), np.diff(suspects.offsets.to_numpy()))
    stretch = suspects.flatten().to_numpy()
    first, count = stretch >> _COUNT_BITS, stretch & ((1 << _COUNT_BITS) - 1)
    start = np.sort(_stretches(first + spans.first[text], count))
    text = np.searchsorted(spans.first, start, side="right") - 1
    order = np.lexsort((start, content[start], text))
    same = (np.diff(text[order]) == 0) & (content[start[order[1:]]] == content[start[order[:-1]]])
    again = np.zeros(len(start), dtype=bool)
    again[order[1:]] = same
    inside = (start - spans.first[text]).astype(np.int32)
    found = {"content": longs(content[start]), "start": pa.array(np.where(again, -1 - inside, inside))}
    rows = _structs(np.bincount(text, minlength=len(texts)), found)
    return pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), rows], ["doc_id", "text_id", "windows"])


_WITHOUT = "doc_id long, n_words long, n_removed long, kept_text string"


def _without(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = text_array(part.column("text"))
    spans = words(texts)
    repeated = part.column("repeated")
    sizes = np.diff(repeated.offsets.to_numpy()) if not repeated.null_count else repeated.value_lengths().fill_null(0).to_numpy()
    start, text = repeated.flatten().to_numpy(), np.repeat(np.arange(len(texts)), sizes)
    copied = text[start == _ALL]
    count = np.maximum(spans.counts()[copied] - WINDOW_WORDS + 1, 0)
    begin = np.concatenate([(start + spans.first[text])[start != _ALL], _stretches(spans.first[copied], count)])
    change = np.bincount(begin, minlength=len(spans.starts) + 1) - np.bincount(
        begin + WINDOW_WORDS, minlength=len(spans.starts) + 1
    )
    gone = np.cumsum(change[: len(spans.starts)]) > 0
    text, removed = joined_words(texts, spans, ~gone)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), longs(spans.counts()), longs(removed), text],
        ["doc_id", "n_words", "n_removed", "kept_text"],
    )


def joined_words(texts: Texts, spans, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's words with ``keep`` joined by one space, and how many words it lost."""
    owner = spans.owner()[keep]
    begin, end = spans.starts[keep], spans.ends[keep]
    follows = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, dtype=bool)
    change = np.zeros(len(texts.data) + 2, np.int8)
    change[begin] += 1
    change[end + follows] -= 1
    chosen = np.cumsum(change[: len(texts.data)], dtype=np.int8).astype(bool)
    blank = np.where(np.isin(texts.data, (9, 10, 11, 12, 13)), np.uint8(32), texts.data)
    sizes = np.bincount(owner, weights=end + follows - begin, minlength=len(texts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(blank[chosen]))
    return text, spans.counts() - np.bincount(owner, minlength=len(texts))
