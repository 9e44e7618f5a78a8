"""Selection of documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs are counted, one over
documents known to be good and one over all documents. The ratio of a
document's probabilities under the two is its importance weight. Adding Gumbel
noise to the log weights and keeping the k largest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as w
from shelfwise.llm.arrow import map_texts
from shelfwise.plans.lineage import cut_lineage

#: The ids of good documents are sent to every executor only up to this many; beyond it both sides are shuffled.
BROADCAST_IDS = 1_000_000
#: A document's log weight is that of this many of its n-grams on average, so that length alone earns no place.
REFERENCE_NGRAMS = 200

_BUCKETS = 1 << 16


def resampled(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 11) -> DataFrame:
    """Draw ``share`` of the documents by importance: doc_id, log_weight and kept, one row each.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``, and names as good what has quality 1 and is not
    toxic. Without ``share``, as large a share is drawn as the labels call good.
    The number drawn is exact, but for rows that tie in weight, doc_id and text.

    A null or empty text has log weight 0. Without a good document all weights
    are 0 and the draw is uniform; without labels every document is kept.
    Repeated rows share their noise and are drawn together.
    """
    judged = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("good_id"))
    judged = judged.agg(F.min(F.expr("quality = 1 AND coalesce(toxic, 0) = 0")).alias("good"))
    if share is None:
        share = judged.agg(F.avg(F.col("good").cast("int"))).first()[0]
    good = judged.where("good").select("good_id")
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.join(good, F.col("doc_id") == F.col("good_id"), "left")
    counts = marked.select("text", F.isnotnull("good_id").alias("good")).mapInArrow(_counted, _COUNTED)
    ratios = _log_ratios(counts.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toArrow())

    def weighed(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, owner, sizes = _ngrams(w.text_array(part.column("text")))
        total = np.bincount(owner, weights=ratios[grams], minlength=len(sizes))
        weight = REFERENCE_NGRAMS * total / np.maximum(sizes, 1)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_key"), pa.array(weight)], ["doc_id", "text_key", "log_weight"]
        )

    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    scored = map_texts(keyed, weighed, "doc_id long, text_key long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = cut_lineage(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    lowest = 0.0 if share is None else _kth_largest(scored, "key", round(share * scored.count()))
    kept = F.lit(True) if share is None else F.col("key") >= F.lit(lowest)
    return scored.select("doc_id", "log_weight", kept.alias("kept"))


def _kth_largest(rows: DataFrame, key: str, k: int) -> float:
    """The k-th largest value of a column of finite doubles, by counts over ever narrower ranges.

    Each pass brings a thousand counts to the Spark driver, whatever the size of
    the table.
    """
    low, high, size = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if k <= 0 or not size:
        return float("inf")
    above = 0
    while low < high:
        step = (high - low) / 1000
        if low + step <= low:
            break
        inside = rows.where(F.col(key).between(low, high))
        cell = F.least(F.floor((F.col(key) - low) / step), F.lit(999))
        cells = inside.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for row in sorted(cells.collect(), key=lambda r: -r["cell"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        else:
            return low
    return low


def _ngrams(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs in lower case, the text of each, and how many each text has."""
    texts = texts.lowered()
    spans = w.words(texts)
    hashed, owner = w.hashes(texts, spans), spans.owner()
    pairs = np.flatnonzero(owner[:-1] == owner[1:])
    grams = np.concatenate([hashed, w.runs(hashed, 2)[pairs]]) % np.uint64(_BUCKETS)
    owner = np.concatenate([owner, owner[pairs]])
    return grams.astype(np.int32), owner, np.bincount(owner, minlength=len(texts))


_COUNTED = "bucket int, target long, raw long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts of every bucket, over good documents and over all."""
    target, raw = np.zeros(_BUCKETS, np.int64), np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        for part in w.blocks(batch, "text"):
            grams, owner, _ = _ngrams(w.text_array(part.column("text")))
            good = part.column("good").to_numpy(zero_copy_only=False)
            raw += np.bincount(grams, minlength=_BUCKETS)
            target += np.bincount(grams[good[owner]], minlength=_BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(_BUCKETS, dtype=np.int32)), pa.array(target), pa.array(raw)], ["bucket", "target", "raw"]
    )


def _log_ratios(counts: pa.Table) -> np.ndarray:
    target, raw = np.ones(_BUCKETS), np.ones(_BUCKETS)
    place = counts.column("bucket").to_numpy()
    target[place] += counts.column("target").to_numpy()
    raw[place] += counts.column("raw").to_numpy()
    if target.sum() == _BUCKETS:
        return np.zeros(_BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())
