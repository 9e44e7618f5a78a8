"""Token counts of every prefix of a text under a SentencePiece BPE model.

No piece of the model reaches across a space or a line feed into what follows,
so a text's tokens are those of its stretches: the spaces before a word and the
word, or a line feed and what follows it. The count at a prefix that ends with
a stretch is the count at the stretch before plus its own tokens, and inside a
stretch it is the count before it plus that of the stretch's beginning. The
counts of all prefixes therefore come from going through each distinct stretch once.

Inside a stretch, dynamic programming gives the count at every character: of all
pieces that can end a prefix, exactly one also stands beside the last piece of
what is before it, and the count there is one more than before that piece. Two
pieces stand beside each other if no merge would have joined the end of one with
the beginning of the other first; undoing their own merges, latest first, shows it.
A text's tokens, and answers about a budget or a truncated text, are read from
these counts.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as w
from shelfwise.llm.arrow import longs, map_texts

#: Distinct stretches whose counts each Python worker remembers.
_REMEMBERED = 1_000_000


class PrefixCounter:
    """Counts tokens at every prefix, remembering the counts of stretches met before."""

    def __init__(self, model_path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self._known = (np.zeros(0, np.uint64), np.zeros(0, np.int32))
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        crossing = any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)
        plain = all(self._model.normalize(x) == "▁" + x.replace(" ", "▁") for x in ("  a \n ", "ﬁ ½　\t"))
        in_bytes = sum(map(self._model.is_byte, range(len(pieces)))) == 256
        self.splits = plain and in_bytes and not crossing
        ordinary = lambda k: not (self._model.is_control(k) or self._model.is_unknown(k) or self._model.is_byte(k))
        merged = sorted((-self._model.get_score(k), len(p), p) for k, p in enumerate(pieces) if ordinary(k))
        # The order in which merges make the pieces; single characters are there from the start.
        self._ranks = {p: rank if length > 1 else -1 for rank, (_, length, p) in enumerate(merged)}
        self._longest = max(map(len, self._ranks), default=1)
        # What pieces end with, and whether it is a piece itself.
        self._ends = {p[k:]: p[k:] in self._ranks for p in self._ranks for k in range(len(p))}
        self._halves = functools.cache(self._last_merge)
        self._beside = functools.lru_cache(_REMEMBERED)(self._stay_apart)

    def count(self, text: str) -> int:
        """Tokens of one text, encoded as a whole."""
        return len(self._model.encode(text))

    def prefixes(self, text: str, most: int | None = None) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a text; with ``most``, up to where no longer prefix has so few."""
        if not self.splits:
            return self._one_by_one(text, most)
        return [0, *self._inside("▁" + text, most)[2:]]

    def _one_by_one(self, text: str, most: int | None) -> list[int]:
        """The same for models whose pieces cross words: every prefix is encoded, which is slow for long texts."""
        counts: list[int] = []
        for end in range(len(text) + 1):
            counts.append(self.count(text[:end]))
            if most is not None and len(counts) > self._longest and min(counts[-self._longest :]) > most:
                break
        return counts

    def _inside(self, text: str, most: int | None) -> list[int]:
        """Tokens of every beginning of ``text``, which has all its spaces, the one that the model puts first included."""
        counts, over = [0], 0
        for n in self._onward(text.replace(" ", "▁"), counts, [""]):
            over = over + 1 if most is not None and n > most else 0
            if over > self._longest:
                break
        return counts

    def _onward(self, text: str, counts: list[int], last: list[str]) -> Iterator[int]:
        """Take the counts of a text's first beginnings, and the last piece of each, on to the longer ones."""
        ends, beside = self._ends, self._beside
        for end in range(len(counts), len(text) + 1):
            count, token = counts[-1] + len(text[end - 1].encode()), ""
            for begin in range(end - 1, -1, -1):
                piece = text[begin:end]
                whole = ends.get(piece)
                if whole is None:
                    break
                if whole and beside(last[begin], piece):
                    count, token = counts[begin] + 1, piece
                    break
            counts.append(count)
            last.append(token)
            yield count

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character and for what no merges make."""
        rank = self._ranks[piece]
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            earlier = self._ranks.get(left, rank) < rank and self._ranks.get(right, rank) < rank
            if earlier and self._made(left) and self._made(right) and self._unjoined(left, right, rank):
                return left, right
        return None

    def _made(self, piece: str) -> bool:
        return len(piece) == 1 or self._halves(piece) is not None

    def _unjoined(self, left: str, right: str, before: int) -> bool:
        """Whether no merge ranked under ``before`` joins two neighbouring pieces, or the parts they were made of."""
        while self._ranks.get(left + right, before) >= before:
            a, b = self._ranks[left], self._ranks[right]
            if a < 0 and b < 0:
                return True
            # Of equal merges the left one comes first.
            if a > b:
                before, left = a, self._halves(left)[1]
            else:
                before, right = b + 1, self._halves(right)[0]
        return False

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether ``piece`` is a token after the token ``before``, which is empty where no merge reaches back."""
        return self._made(piece) and (not before or self._unjoined(before, piece, len(self._ranks)))

    def longest_within(self, stretch: str, leading: bool, most: int) -> int:
        """Characters of the longest beginning of a stretch that has at most ``most`` tokens."""
        counts = self.prefixes(stretch, most) if leading else self._inside(stretch, most)
        return max(k for k, n in enumerate(counts) if n <= most)

    def stretches(self, texts: w.Texts) -> tuple[w.Spans, np.ndarray]:
        """The stretches of each text and their tokens; a running total of these counts every prefix."""
        spans = _stretches(texts) if self.splits else w.Spans(texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts) + 1))
        leading = np.zeros(len(spans.starts), dtype=bool)
        leading[spans.first[:-1][spans.counts() > 0]] = True
        hashed = w.hashes(texts, spans) ^ leading.astype(np.uint64)
        names, place, back = _distinct(hashed)
        at = np.searchsorted(self._known[0], names)
        known = np.append(self._known[0], np.uint64(0))[at] == names if len(self._known[0]) else np.zeros(len(names), bool)
        counts = np.zeros(len(names), np.int32)
        counts[known] = self._known[1][at[known]]
        new = np.flatnonzero(~known)
        counts[new] = self._counted(texts, spans, leading, place[new])
        if len(new) and len(self._known[0]) < _REMEMBERED:
            merged = np.concatenate([self._known[0], names[new]])
            order = np.argsort(merged)
            self._known = merged[order], np.concatenate([self._known[1], counts[new]])[order]
        return spans, counts[back]

    def _counted(self, texts: w.Texts, spans: w.Spans, leading: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tokens of the stretches at ``place``; the model puts a space before the first one of a text."""
        data = texts.data.tobytes()
        parts = [data[a:b].decode("utf-8", "replace") for a, b in zip(spans.starts[place].tolist(), spans.ends[place].tolist())]
        if not self.splits:
            return np.fromiter(map(self.count, parts), np.int32, len(parts))
        parts = [("▁" * first + part).replace(" ", "▁") for part, first in zip(parts, leading[place].tolist())]
        tokens, before, counts, last = np.zeros(len(parts), np.int32), "", [0], [""]
        # In order, so that a beginning that several stretches share is gone through once.
        for k in sorted(range(len(parts)), key=parts.__getitem__):
            same = len(os.path.commonprefix((before, parts[k])))
            del counts[same + 1 :], last[same + 1 :]
            for _ in self._onward(parts[k], counts, last):
                pass
            tokens[k], before = counts[-1], parts[k]
        return tokens


def _stretches(texts: w.Texts) -> w.Spans:
    data = texts.data
    space = data == 32
    begins = data == 10
    begins[1:] |= space[1:] & ~space[:-1]
    begins[:1] |= True
    begins[texts.offsets[texts.offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    return w.Spans(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, texts.offsets))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values ascending, a place of each, and for each value its number among them."""
    order = np.argsort(values)
    ranked = values[order]
    lead = np.concatenate([np.ones(min(1, len(ranked)), dtype=bool), ranked[1:] != ranked[:-1]])
    back = np.empty(len(values), np.int64)
    back[order] = np.cumsum(lead) - 1
    return ranked[lead], order[lead], back


@functools.lru_cache(maxsize=2)
def _counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document and what of it fits a budget: one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``model_path`` names a SentencePiece model that every executor can read.
    Columns: doc_id, n_bytes (of UTF-8), n_tokens (without begin, end or added
    tokens), over_limit (n_tokens > limit) and limit_bytes, the length of the
    longest prefix of whole characters within the limit. A null text counts as
    empty: no bytes, no tokens. Repeated rows agree.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = w.text_array(part.column("text"))
        spans, counts = _counter(model_path).stretches(texts)
        upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        before = upto[spans.first[:-1]]
        fits = np.searchsorted(upto, before + limit, side="right") - 1
        fits = np.minimum(fits, spans.first[1:])
        ends = np.append(spans.starts, len(texts.data))[fits] if len(spans.starts) else texts.offsets[1:]
        tokens = np.diff(upto[spans.first])
        for k in np.flatnonzero(tokens > limit).tolist():
            at = fits[k]
            stretch = texts.data[spans.starts[at] : spans.ends[at]].tobytes().decode("utf-8", "replace")
            kept = _counter(model_path).longest_within(stretch, at == spans.first[k], limit - int(upto[at] - before[k]))
            ends[k] += len(stretch[:kept].encode())
        columns = {
            "doc_id": part.column("doc_id"),
            "n_bytes": longs(np.diff(texts.offsets)),
            "n_tokens": longs(tokens),
            "over_limit": pa.array(tokens > limit),
            "limit_bytes": longs(np.minimum(ends, texts.offsets[1:]) - texts.offsets[:-1]),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_texts(docs, counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, limit_bytes long")


def prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """The tokens of every prefix of every document: doc_id and prefix_tokens, one row each.

    ``prefix_tokens[k]`` is the number of tokens of the first k characters, so
    a look-up tells what a truncated text costs. A null text counts as empty and
    has the one count 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = [_counter(model_path).prefixes(text or "") for text in part.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "prefix_tokens"])

    return map_texts(docs, counted, "doc_id long, prefix_tokens array<int>")
