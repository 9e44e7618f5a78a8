"""Quality rules: fixed limits on text statistics and a calibrated n-gram classifier.

The classifier is a logistic regression on the hashed words and three-byte
sequences of a text, each side averaged over the text. A few insults hardly move
an average over a long text, so words that mark labelled texts as toxic are learnt
too, and whether a text has one is a feature of its own. A second fit on labelled
documents that neither has seen turns both into a probability (Platt scaling),
which is held against a fixed limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as w
from shelfwise.llm.arrow import lists, longs, map_texts

#: At most this many labelled documents are learnt from; they are picked by a hash of their doc_id.
TRAINING_ROWS = 2000
#: The same for the words that mark toxic texts, which are counted on the executors.
WORD_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

#: Standard errors by which the share of toxic texts among those with a word must exceed one half to mark it.
_CERTAINTY = 2.5
_BUCKETS = 1 << 15
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass
class QualityModel:
    """Weights of the hashed features, hashes of toxic words, and the line that turns both into log odds of good quality."""

    weights: np.ndarray
    toxic_words: np.ndarray
    line: np.ndarray

    def probability(self, texts: w.Texts) -> np.ndarray:
        features = np.stack([_scores(texts, self.weights), _marked(texts, self.toxic_words), np.ones(len(texts))], axis=1)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(features @ self.line)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Learn from at most ``rows`` documents with a quality of 0 or 1 or a toxic of 1 in ``labels``, toxic words from WORD_ROWS.

    ``labels`` needs doc_id and quality and may have toxic. Good is what has
    quality 1 and is not toxic.
    Returns None when the labelled documents are not of both kinds; the fixed
    limits then decide alone. Texts without a word teach nothing.
    """
    toxic = F.expr("coalesce(toxic, 0) = 1") if "toxic" in labels.columns else F.lit(False)
    known = (
        labels.select(F.col("doc_id").alias("labelled_id"), "quality", toxic.alias("toxic"))
        .where("labelled_id IS NOT NULL AND (quality IN (0, 1) OR toxic)")
        .groupBy("labelled_id")
        .agg(F.min(F.expr("int(quality <=> 1 AND NOT toxic)")).alias("good"), F.max(F.expr("int(toxic)")).alias("toxic"))
        .withColumn("held", F.expr("pmod(xxhash64(labelled_id, 'held'), 4) = 3"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    labelled = lambda most: texts.join(F.broadcast(known.limit(most)), F.expr("id = labelled_id")).drop("id")
    toxic_words = _toxic_words(labelled(max(rows, WORD_ROWS)).where("NOT held"))

    def described(part: pa.RecordBatch) -> pa.RecordBatch:
        block = w.text_array(part.column("text"))
        row, bucket, share = _features(block)
        first = np.searchsorted(row, np.arange(len(block) + 1))
        columns = {name: part.column(name) for name in ("labelled_id", "good", "held")}
        columns |= {"marked": pa.array(_marked(block, toxic_words)), "bucket": lists(bucket, first), "share": lists(share, first)}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    id_type = known.schema["labelled_id"].dataType.simpleString()
    schema = f"labelled_id {id_type}, good int, held boolean, marked boolean, bucket array<int>, share array<double>"
    sample = map_texts(labelled(rows), described, schema).orderBy("labelled_id", F.xxhash64("bucket", "share")).toArrow()
    if not sample.num_rows:
        return None
    sample = sample.combine_chunks()
    good, held, marked = (sample.column(name).to_numpy().astype(float) for name in ("good", "held", "marked"))
    held = held > 0
    if min(good[~held].sum(), (1 - good[~held]).sum(), good[held].sum(), (1 - good[held]).sum()) == 0:
        return None
    row = np.repeat(np.arange(len(good)), pc.list_value_length(sample.column("bucket")).to_numpy())
    bucket, share = (pc.list_flatten(sample.column(name)).to_numpy() for name in ("bucket", "share"))
    weights = _fit(row, bucket, share, good, ~held)
    score = np.bincount(row, weights=weights[bucket] * share, minlength=len(good))
    line = _calibrate(np.stack([score, marked, np.ones(len(good))], axis=1)[held], good[held])
    return QualityModel(weights.astype(np.float32), toxic_words, line)


def quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The statistics and the verdict of every document, one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Columns:
    doc_id, n_words, word_chars (characters in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word sequences that the text has twice or more), base_failed
    (under 50 words, or over half of them repeated), probability (of good
    quality; 1 without a model) and kept. A null or empty
    text has zero in all counts and fails. Rows are judged one by one, so
    repeated rows agree.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def judged(part: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"doc_id": part.column("doc_id"), **_judged(w.text_array(part.column("text")), model)}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_texts(
        docs,
        judged,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, probability double, kept boolean",
    )


def good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that :func:`quality` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                yield part.filter(_judged(w.text_array(part.column("text")), model)["kept"])

    return docs.mapInArrow(run, docs.schema)


def _judged(texts: w.Texts, model: QualityModel | None) -> dict[str, pa.Array]:
    spans = w.words(texts)
    n_words = spans.counts()
    inside = ~w.SPACE[texts.data]
    word_chars = w.totals(inside & ((texts.data & 0xC0) != 0x80), texts.offsets)
    repeated = _repeated_words(w.hashes(texts, spans), spans)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    probability = model.probability(texts) if model else np.ones(len(texts))
    return {
        "n_words": longs(n_words),
        "word_chars": longs(word_chars),
        "n_symbols": longs(w.totals(_SYMBOLS[texts.data], texts.offsets)),
        "n_dup_lines": longs(_repeated_lines(texts, inside)),
        "n_repeat_words": longs(repeated),
        "base_failed": pa.array(failed),
        "probability": pa.array(probability.astype(float)),
        "kept": pa.array(~failed & (probability >= MIN_PROBABILITY)),
    }


def _repeated_lines(texts: w.Texts, inside: np.ndarray) -> np.ndarray:
    spans = w.lines(texts)
    filled = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    full = np.flatnonzero(filled[spans.ends] > filled[spans.starts])
    owner = spans.owner()[full]
    _, same = w.grouped_order(owner, w.hashes(texts, w.Spans(spans.starts[full], spans.ends[full], spans.first)))
    return np.bincount(owner[same], minlength=len(texts))


def _repeated_words(hashed: np.ndarray, spans: w.Spans) -> np.ndarray:
    owner = spans.owner()
    starts = np.flatnonzero(owner[: max(len(owner) - 2, 0)] == owner[2:])
    order, same = w.grouped_order(owner[starts], w.runs(hashed, 3)[starts])
    twice = starts[order[same | np.append(same[1:], False)[: len(same)]]]
    covered = np.zeros(len(hashed), dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    return w.totals(covered, spans.first)


def _buckets(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, w.Spans]:
    """The feature of every word, and of every three bytes from each byte on."""
    spans = w.words(texts)
    of_words = (w.hashes(texts, spans) % np.uint64(_BUCKETS)).astype(np.int32)
    data = np.append(texts.data, np.zeros(2, np.uint8)).astype(np.uint32)
    grams = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    return of_words, (_BUCKETS + (grams >> np.uint32(17))).astype(np.int32), spans


def _scores(texts: w.Texts, weights: np.ndarray) -> np.ndarray:
    of_words, of_grams, spans = _buckets(texts)
    sums = lambda x, at: np.diff(np.concatenate([[0], np.cumsum(weights[x], dtype=float)])[at])
    return sums(of_words, spans.first) / np.maximum(spans.counts(), 1) + sums(of_grams, texts.offsets) / np.maximum(
        np.diff(texts.offsets), 1
    )


def _features(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and share of each feature of each text, row by row."""
    of_words, of_grams, spans = _buckets(texts)
    sizes = np.diff(texts.offsets)
    row = np.concatenate([spans.owner(), np.repeat(np.arange(len(texts)), sizes)])
    cell, count = np.unique_counts(row * (2 * _BUCKETS) + np.concatenate([of_words, of_grams]))
    row, bucket = cell // (2 * _BUCKETS), (cell % (2 * _BUCKETS)).astype(np.int32)
    return row, bucket, count / np.where(bucket < _BUCKETS, spans.counts()[row], sizes[row])


def _lowered_words(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of every word, and a hash of the word in lower case."""
    texts = texts.lowered()
    spans = w.words(texts)
    return spans.owner(), w.hashes(texts, spans)


def _marked(texts: w.Texts, toxic_words: np.ndarray) -> np.ndarray:
    """Whether each text has one of the words."""
    owner, hashed = _lowered_words(texts)
    return np.bincount(owner[np.isin(hashed, toxic_words)], minlength=len(texts)) > 0


def _toxic_words(labelled: DataFrame) -> np.ndarray:
    """Hashes of the words whose texts are toxic in over half of all cases, by the lower end of Wilson's interval."""

    def distinct(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = w.text_array(part.column("text"))
        owner, hashed = _lowered_words(texts)
        order, same = w.grouped_order(owner, hashed)
        once = order[~same]
        words = lists(hashed[once], np.searchsorted(owner[once], np.arange(len(texts) + 1)))
        return pa.RecordBatch.from_arrays([part.column("toxic"), words], ["toxic", "words"])

    each = map_texts(labelled.select("text", "toxic"), distinct, "toxic int, words array<long>").select("toxic", F.explode("words").alias("word"))
    counted = each.groupBy("word").agg(F.count("*").alias("n"), F.avg("toxic").alias("share")).where("share > 0.5").toArrow()
    n, share = (counted.column(name).to_numpy() for name in ("n", "share"))
    z = _CERTAINTY
    lowest = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + (z / (2 * n)) ** 2)) / (1 + z * z / n)
    return np.sort(counted.column("word").to_numpy()[lowest > 0.5]).view(np.uint64)


def _fit(row, bucket, share, good, chosen, steps: int = 150, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression by gradient steps scaled per feature; both kinds of document weigh the same."""
    weights, seen = np.zeros(2 * _BUCKETS), np.full(2 * _BUCKETS, 1e-12)
    part = np.where(chosen, np.where(good > 0, 0.5 / good[chosen].sum(), 0.5 / (1 - good[chosen]).sum()), 0)
    for _ in range(steps):
        score = np.bincount(row, weights=weights[bucket] * share, minlength=len(good))
        error = part * (good - 1 / (1 + np.exp(-np.clip(score, -50, 50))))
        slope = np.bincount(bucket, weights=error[row] * share, minlength=2 * _BUCKETS)
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
    return weights


def _calibrate(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the features in the log odds of good quality, by Newton's method with a small ridge."""
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    line = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        curve = (features.T * (p * (1 - p))) @ features + 1e-3 * np.eye(len(line))
        line += np.linalg.solve(curve, features.T @ (target - p) - 1e-3 * line)
    return line
