"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed length that cover them from end to end.
Filters of two widths slide over each window, each keeps its strongest match,
and a softmax layer turns the matches into language probabilities. The network
is trained in numpy on labelled text; a document's language is the one with the
highest mean log probability over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import words as w
from shelfwise.llm.arrow import map_texts

#: At most this many documents of each language are learnt from, picked by a hash of their text.
TRAINING_ROWS_PER_LANGUAGE = 500
WINDOW_BYTES = 128
FILTERS = 16
WIDTHS = (2, 4)
UNDETERMINED = "und"

_CLASSES = 64


def _byte_classes() -> np.ndarray:
    """64 classes of bytes: letters without case, space, digits, other ASCII, and 32 for the bytes of other letters."""
    out = np.full(256, 28, np.uint8)
    out[[0, 9, 10, 11, 12, 13, 32]] = 0
    out[48:58] = 27
    for k in range(26):
        out[65 + k] = out[97 + k] = 1 + k
    out[128:] = 32 + np.arange(128) % 32
    return out


_CLASS = _byte_classes()


@dataclass
class LanguageModel:
    """Filters by width as tables (position, byte class, filter), and the layer above them."""

    languages: list[str]
    filters: list[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row per window, one column per language."""
        strongest = [_slide(_pairs(table), windows).max(axis=1) for table in self.filters]
        return _log_softmax(np.maximum(np.concatenate(strongest, axis=1), 0) @ self.layer + self.bias)


def _pairs(table: np.ndarray) -> np.ndarray:
    """A filter's table over pairs of neighbouring classes, so that sliding it takes half the look-ups."""
    return (table[0::2, :, None, :] + table[1::2, None, :, :]).reshape(len(table) // 2, _CLASSES * _CLASSES, -1)


def _slide(pairs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    pair = windows[:, :-1].astype(np.int32) * _CLASSES + windows[:, 1:]
    places = windows.shape[1] - 2 * len(pairs) + 1
    out = pairs[0].take(pair[:, :places], axis=0)
    for k in range(1, len(pairs)):
        out += pairs[k].take(pair[:, 2 * k : 2 * k + places], axis=0)
    return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _windows(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The byte classes of all windows, padded with spaces, and the text of each."""
    sizes = np.diff(texts.offsets)
    count = -(-sizes // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), count)
    padded = np.zeros((len(owner), WINDOW_BYTES), np.uint8)
    place = np.repeat(np.cumsum(count * WINDOW_BYTES) - count * WINDOW_BYTES - texts.offsets[:-1], sizes)
    padded.reshape(-1)[place + np.arange(len(texts.data))] = _CLASS[texts.data]
    return padded, owner


def train(
    labelled: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE, passes: int = 12, seed: int = 7
) -> LanguageModel | None:
    """Learn from ``labelled`` (text, lang), at most ``rows_per_language`` texts of each language.

    Rows without text or lang teach nothing; None comes back when no row is left.
    """
    rank = Window.partitionBy("lang").orderBy("order", "text")
    sample = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL AND text <> ''")
        .select("text", "lang", F.xxhash64("text").alias("order"))
        .withColumn("place", F.row_number().over(rank))
        .where(F.col("place") <= rows_per_language)
        .orderBy("lang", "place")
        .select("text", "lang")
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        return None
    languages = sorted(set(sample.column("lang").to_pylist()))
    known = np.searchsorted(languages, sample.column("lang").to_pylist())
    rng = np.random.default_rng(seed)
    windows, target, at = [], [], 0
    for part in w.blocks(sample.to_batches()[0], "text"):
        cut, owner = _windows(w.text_array(part.column("text")))
        chosen = np.sort(rng.permutation(len(owner))[: 4 * part.num_rows])
        windows.append(cut[chosen])
        target.append(known[at + owner[chosen]])
        at += part.num_rows
    return _fit(np.concatenate(windows), np.concatenate(target), languages, rng, passes)


def _fit(windows: np.ndarray, target: np.ndarray, languages: list[str], rng, passes: int, rate: float = 0.02) -> LanguageModel:
    model = LanguageModel(
        list(languages),
        [rng.normal(0, 0.3, (width, _CLASSES, FILTERS)).astype(np.float32) for width in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*model.filters, model.layer, model.bias]
    seen = [np.full_like(p, 1e-4) for p in parts]
    share = len(target) / len(languages) / np.maximum(np.bincount(target, minlength=len(languages)), 1)
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(target)), -(-len(target) // 128)):
            x, y = windows[chosen], target[chosen]
            values = [_slide(_pairs(table), x) for table in model.filters]
            best = [v.argmax(axis=1) for v in values]
            raw = np.concatenate([np.take_along_axis(v, b[:, None], 1)[:, 0] for v, b in zip(values, best)], axis=1)
            hidden = np.maximum(raw, 0)
            error = np.exp(_log_softmax(hidden @ model.layer + model.bias))
            error[np.arange(len(y)), y] -= 1
            error *= (share[y] / len(y))[:, None]
            back = (error @ model.layer.T) * (raw > 0)
            slopes = []
            for k, (table, place) in enumerate(zip(model.filters, best)):
                slope = np.zeros_like(table)
                of = np.broadcast_to(np.arange(FILTERS), place.shape)
                for at in range(len(table)):
                    np.add.at(slope[at], (np.take_along_axis(x, place + at, 1), of), back[:, k * FILTERS : (k + 1) * FILTERS])
                slopes.append(slope)
            for part, square, slope in zip(parts, seen, [*slopes, hidden.T @ error, error.sum(axis=0)]):
                square += slope**2
                part -= (rate * slope / np.sqrt(square)).astype(np.float32)
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every document: doc_id, lang_pred and score, one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns play no part. A text
    that is null or has no letter is ``und`` with score 0, as is every text
    without a model. ``score`` is the mean probability of the language over the
    text's windows. Repeated rows agree.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def named(part: pa.RecordBatch) -> pa.RecordBatch:
        column = part.column("text")
        texts = w.text_array(column)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = _best(texts, model) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
        lettered &= model is not None
        names = np.array([*(model.languages if model else []), UNDETERMINED], dtype=object)
        lang = names[np.where(lettered, best, len(names) - 1)]
        columns = [part.column("doc_id"), pa.array(lang, pa.string()), pa.array(np.where(lettered, score, 0.0))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return map_texts(docs, named, "doc_id long, lang_pred string, score double")


def _best(texts: w.Texts, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    windows, owner = _windows(texts)
    logs = [model.log_probabilities(windows[k : k + 256]) for k in range(0, len(windows), 256)]
    logs = np.concatenate([*logs, np.zeros((0, len(model.languages)))])
    count = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    mean = lambda x: np.stack([np.bincount(owner, weights=x[:, k], minlength=len(texts)) / count for k in range(x.shape[1])], 1)
    best = mean(logs).argmax(axis=1)
    return best, np.clip(mean(np.exp(logs))[np.arange(len(texts)), best], 0, 1)
