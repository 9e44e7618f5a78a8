"""Removal of blocks of lines that an earlier document already has, by pairwise alignment.

Lines are hashed, and every document is paired with the earliest holder of each
of its shared lines, so a line with n holders makes n - 1 pairs at most. A short
line counts together with those after it, up to four words. Each
pair is aligned by patience diff: lines that both texts have once mark the course,
in the longest order common to both, and grow into blocks of equal lines. Where no
such line is left, a longest common subsequence is matched. The later document loses
those blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as w
from shelfwise.llm.arrow import lists, longs, map_texts
from shelfwise.plans.lineage import fresh_location

#: Blocks with fewer words stay.
MIN_BLOCK_WORDS = 4
#: The lowest bits of a line's hash, which hold its number of words, MIN_BLOCK_WORDS at most.
_WORD_BITS = 7


def without_aligned_lines(docs: DataFrame) -> DataFrame:
    """Every document without the blocks it shares with earlier ones: doc_id, n_lines, n_removed, kept_text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    are ordered by doc_id (null last), then by a hash of the text. A null or
    empty text has one empty line, which stays. Rows equal in doc_id and text
    are one document and keep the same lines.
    """
    return _cleaned(docs).drop("text_key")


def documents_without_aligned_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the text that :func:`without_aligned_lines` leaves.

    Rows whose text loses every word go; all columns stay.
    """
    cleaned = _cleaned(docs).where("n_removed > 0").distinct()
    cleaned = cleaned.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "kept_text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    rows = rows.join(cleaned, F.expr("text_key = key AND row.doc_id <=> id"), "left")
    rows = rows.where(r"kept_text IS NULL OR kept_text RLIKE '[^\\x20\\x09-\\x0D]'")
    text = F.coalesce("kept_text", "row.text").alias("text")
    return rows.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def _cleaned(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_key"),
    )
    lined = _stored(spark, map_texts(docs, _hashed_lines, _HASHED), "line-hashes")
    doc = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key").alias("doc")
    lined = lined.select(doc, "lines", "short_runs").distinct()
    long_lines = F.filter("lines", lambda line: line.bitwiseAND(_WORD_BITS) == MIN_BLOCK_WORDS)
    each = lined.select("doc", F.explode(F.array_union(long_lines, "short_runs")).alias("line"))
    lined = lined.drop("short_runs")
    holders = each.groupBy("line").agg(F.min("doc").alias("first"), F.count("*").alias("holders")).where("holders > 1")
    pairs = each.join(holders, "line").where("doc <> first").select("doc", "first").distinct()
    earlier = lined.select(F.col("doc").alias("first"), F.col("lines").alias("earlier"))
    both = pairs.join(lined, "doc").join(earlier, "first")
    removed = both.select("doc.doc_id", "doc.text_key", "lines", "earlier").mapInArrow(_aligned, _ALIGNED)
    removed = removed.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed")
    )
    full = docs.join(removed, F.expr("text_key = key AND doc_id <=> id"), "left").drop("id", "key")
    return map_texts(full, _without, _WITHOUT)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_HASHED = "doc_id long, text_key long, lines array<long>, short_runs array<long>"


def _hashed_lines(part: pa.RecordBatch) -> pa.RecordBatch:
    """A hash of each line, and one of each short line with the lines after it that make up enough words."""
    texts = w.text_array(part.column("text"))
    spans, found = w.lines(texts), w.words(texts)
    before = np.searchsorted(found.starts, np.append(spans.starts, len(texts.data)))
    count = np.diff(before)
    hashed = w.hashes(texts, spans) & ~np.uint64(_WORD_BITS) | np.minimum(count, MIN_BLOCK_WORDS).astype(np.uint64)
    short = np.flatnonzero((count > 0) & (count < MIN_BLOCK_WORDS))
    end = np.searchsorted(before, before[short] + MIN_BLOCK_WORDS)
    inside = end <= spans.first[spans.owner()[short] + 1]
    short, end = short[inside], end[inside]
    runs = w.Spans(spans.starts[short], spans.ends[end - 1], np.searchsorted(short, spans.first))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), part.column("text_key"), lists(hashed, spans.first), lists(w.hashes(texts, runs), runs.first)],
        ["doc_id", "text_key", "lines", "short_runs"],
    )


_ALIGNED = "doc_id long, text_key long, removed array<int>"


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            pairs = zip(part.column("earlier").to_pylist(), part.column("lines").to_pylist(), strict=True)
            removed = pa.array([common_blocks(a, b) for a, b in pairs], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), removed], ["doc_id", "text_key", "removed"]
            )


def common_blocks(earlier: list[int], later: list[int]) -> list[int]:
    """Places in ``later`` of the blocks that patience diff aligns and that have enough words."""
    matched = bytearray(len(later))
    open_parts = [(0, len(earlier), 0, len(later))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            matched[b] = 1
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched[b_end] = 1
        if a == a_end or b == b_end:
            continue
        course = _longest_course(_once(earlier, a, a_end), _once(later, b, b_end))
        if course:
            for a_next, b_next in course:
                open_parts.append((a, a_next, b, b_next))
                matched[b_next] = 1
                a, b = a_next + 1, b_next + 1
            open_parts.append((a, a_end, b, b_end))
        else:
            for k in _common_subsequence(earlier[a:a_end], later[b:b_end]):
                matched[b + k] = 1
    out, at = [], 0
    while at < len(later):
        end = at
        while end < len(later) and matched[end]:
            end += 1
        if sum(line & _WORD_BITS for line in later[at:end]) >= MIN_BLOCK_WORDS:
            out.extend(range(at, end))
        at = end + 1
    return out


def _once(lines: list[int], begin: int, end: int) -> dict[int, int]:
    """The lines that occur once in a part, with their places."""
    places: dict[int, int] = {}
    for k in range(begin, end):
        places[lines[k]] = -1 if lines[k] in places else k
    return {line: k for line, k in places.items() if k >= 0}


def _longest_course(earlier: dict[int, int], later: dict[int, int]) -> list[tuple[int, int]]:
    """The longest series of common lines that rises in both texts."""
    common = [(earlier[line], k) for line, k in later.items() if line in earlier]
    tails: list[int] = []
    ends: list[int] = []
    back = [-1] * len(common)
    for n, (a, _) in enumerate(common):
        at = bisect_left(tails, a)
        back[n] = ends[at - 1] if at else -1
        tails[at : at + 1] = [a]
        ends[at : at + 1] = [n]
    out, n = [], ends[-1] if ends else -1
    while n >= 0:
        out.append(common[n])
        n = back[n]
    return out[::-1]


def _common_subsequence(earlier: list[int], later: list[int]) -> list[int]:
    """Places in ``later`` of a longest common subsequence, by Hirschberg's method, whose memory grows with the lines only."""
    common = set(earlier) & set(later)
    places = [k for k, line in enumerate(later) if line in common]
    x = np.array([line for line in earlier if line in common], np.int64)
    y = np.array([later[k] for k in places], np.int64)
    out, open_parts = [], [(0, len(x), 0, len(y))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        if a == a_end or b == b_end:
            continue
        if a_end - a == 1:
            out.extend(places[b + k] for k in np.flatnonzero(y[b:b_end] == x[a])[:1])
            continue
        middle = (a + a_end) // 2
        before = _common_lengths(x[a:middle], y[b:b_end])
        after = _common_lengths(x[middle:a_end][::-1], y[b:b_end][::-1])[::-1]
        split = b + int(np.argmax(before + after))
        open_parts += [(a, middle, b, split), (middle, a_end, split, b_end)]
    out.sort()
    # An equal line right before the next match serves as well and keeps the block whole.
    for n in range(len(out) - 2, -1, -1):
        if later[out[n + 1] - 1] == later[out[n]]:
            out[n] = out[n + 1] - 1
    return out


def _common_lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``x`` and each beginning of ``y``."""
    row = np.zeros(len(y) + 1, np.int64)
    for line in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == line)))
    return row


_WITHOUT = "doc_id long, text_key long, n_lines long, n_removed long, kept_text string"


def _without(part: pa.RecordBatch) -> pa.RecordBatch:
    rows, lost = [], []
    for text, removed in zip(part.column("text").to_pylist(), part.column("removed").to_pylist(), strict=True):
        lines = (text or "").split("\n")
        gone = set(removed or ())
        rows.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text or "")
        lost.append((len(lines), len(gone)))
    counts = np.array(lost, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), part.column("text_key"), longs(counts[:, 0]), longs(counts[:, 1]), pa.array(rows, pa.string())],
        ["doc_id", "text_key", "n_lines", "n_removed", "kept_text"],
    )
