"""Alignment of two tokenizers: where their tokens end together, and how usual each such pair is.

Both tokenizers start afresh where white space follows a word, so each distinct
stretch of text between such places is encoded once per task. A block of
documents names the pairs of tokens that end together in it, sorted by the
second tokenizer's side, and writes them as compressed runs, one per part of
that side's ids. A task for each part merges its runs through a heap: a token's pairs
from all blocks come together, which gives their counts and the highest of them,
and the counts go back to the blocks in the order of their runs. A pair costs one
entry a block, however many documents have it.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import blocks, totals
from shelfwise.plans.lineage import cut_lineage

#: Parts that the second tokenizer's ids are dealt to, each merged by one task.
PARTS = 256
#: Texts of a block hold about this many bytes.
BLOCK_BYTES = 4 << 20
#: Distinct stretches that a Python worker remembers before it starts anew.
REMEMBERED = 400_000

_OTHER_WHITE = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = " " + _OTHER_WHITE
_LONGS = ("doc_id", "n_a", "n_b", "n_groups")
_BLOCK = (
    ", ".join(f"{name} array<bigint>" for name in _LONGS)
    + ", groups_sha256 array<string>, n_stretches binary, stretches binary, n_links binary, links binary, runs array<binary>"
)
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The first
    tokenizer is a byte-level BPE file of the tokenizers library, the second a
    SentencePiece model; every executor must be able to read both. Both get the
    text behind one space and without special tokens.

    Columns: doc_id; n_a and n_b, the tokens of either; n_groups, the stretches
    between places where tokens of both end; n_links, the pairs of tokens that
    end together; n_best, the links whose pair is the most frequent one of its
    second token in all documents (ties included); count_sum, the links' pair
    counts in all documents added up; groups_sha256, a digest of the groups as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that a tokenizer does
    not give back byte for byte, have no tokens: zeros and an empty digest.
    Repeated rows are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(byte_level_path, pieces_path)
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                yield encoder.block(part.column("doc_id"), part.column("text").to_pylist())

    encoded = cut_lineage(docs.mapInArrow(encode, _BLOCK).withColumn("block", F.monotonically_increasing_id()))
    runs = encoded.select("block", F.posexplode("runs").alias("part", "run"))
    counts = runs.groupBy("part").applyInArrow(_merged, "block long, part int, counts binary")
    counts = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("counts"))
    together = encoded.drop("runs").join(counts.select("block", F.col("counts.counts").alias("counts")), "block")
    return together.mapInArrow(_documents, _RESULT)


class _Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class PairEncoder:
    """Encodes stretches of text with both tokenizers and remembers what came out."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        import tokenizers

        self._a = tokenizers.Tokenizer.from_file(byte_level_path)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        byte_of = _bytes_by_letter()
        a_entries = [self._a.id_to_token(k) or "" for k in range(self._a.get_vocab_size())]
        self._a_bytes = [bytes(byte_of.get(c, 0) for c in entry) for entry in a_entries]
        pieces = [self._b.id_to_piece(k).replace("▁", " ") for k in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.encode() for k, piece in enumerate(pieces)
        ]
        self._sizes = [np.array([*map(len, entries)], np.int64) for entries in (self._a_bytes, self._b_bytes)]
        ids = range(max(len(a_entries), len(pieces)))
        self._written = [f"{k}{mark}" for k in ids for mark in ",|;"]
        # white space that a piece joins to what stands before it does not part stretches
        joined = f"(?<=[^{_WHITE}])[{_WHITE}]|(?<= )[{_OTHER_WHITE}]"
        inside = re.escape("".join({c for piece in pieces for c in re.findall(joined, piece)}))
        onward = f"(?:[{inside}][{_WHITE}]*[^{_WHITE}]*)*" if inside else ""
        self._stretch = re.compile(f"[{_WHITE}]*[^{_WHITE}]+{onward}|[{_WHITE}]+")
        self._forget()

    def _forget(self) -> None:
        """Start anew: the number of each stretch and, by number, its groups as text, tokens and links."""
        self._numbers = _Numbers()
        self._groups: list[str] = []
        self._n_a = self._n_b = self._n_links = self._links = np.zeros(0, np.int64)

    def block(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        """One row for a block of documents: their tokens counted, and the pairs to be counted over all blocks."""
        if len(self._numbers) > REMEMBERED:
            self._forget()
        number = self._numbers.__getitem__
        split = [np.array([*map(number, self._stretch.findall(" " + text))] if text else [], np.int64) for text in texts]
        self._learn([*islice(self._numbers, len(self._groups), None)])
        if not self._n_links.all():  # a tokenizer changed some stretch: texts that hold it have no tokens
            split = [s if self._n_links[s].all() else s[:0] for s in split]

        groups = ["".join(map(self._groups.__getitem__, stretches.tolist())) for stretches in split]
        n_stretches = np.array([*map(len, split)], np.int64)
        used, stretches = np.unique(np.concatenate([*split, np.zeros(0, np.int64)]), return_inverse=True)
        n_links = self._n_links[used]
        per_text = lambda values: totals(values[used][stretches], _offsets(n_stretches))

        links = self._links[_ranges(_offsets(self._n_links)[used], n_links)]
        pairs, links = np.unique(links, return_inverse=True)
        times = np.repeat(np.bincount(stretches, minlength=len(used)), n_links)
        counts = np.bincount(links, times, len(pairs)).astype(np.int64)
        part = (pairs >> 32) % PARTS
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        cuts = np.searchsorted(part[order], np.arange(1, PARTS))
        runs = [_packed(np.stack(run)) for run in zip(np.split(pairs[order], cuts), np.split(counts[order], cuts))]

        row = {
            "doc_id": doc_ids.to_pylist(),
            "n_a": per_text(self._n_a),
            "n_b": per_text(self._n_b),
            "n_groups": per_text(self._n_links),
            "groups_sha256": [hashlib.sha256(g[:-1].encode()).hexdigest() if g else "" for g in groups],
            "n_stretches": _packed(n_stretches),
            "stretches": _packed(stretches),
            "n_links": _packed(n_links),
            "links": _packed(place[links]),
            "runs": runs,
        }
        return pa.RecordBatch.from_arrays([_one(v) for v in row.values()], [*row])

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches; those that a tokenizer changes get no links."""
        a = [e.ids for e in self._a.encode_batch_fast(stretches, add_special_tokens=False)]
        # the model puts a space before what it is given: it stands for the first one, or is taken off again
        b = self._b.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        for k, stretch in enumerate(stretches):
            if stretch == " ":
                b[k] = [self._b.piece_to_id("▁")]
            elif stretch[0] != " ":
                b[k] = b[k][1:]
        if not self._same("".join(stretches), [*chain(*a)], [*chain(*b)]):
            same = [self._same(*each) for each in zip(stretches, a, b)]
            a, b = ([ids if ok else [] for ids, ok in zip(of_all, same)] for of_all in (a, b))

        n_a, n_b = np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
        a, b = np.array([*chain(*a)], np.int64), np.array([*chain(*b)], np.int64)
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        a_last, b_last = (np.isin(x, y, assume_unique=True) for x, y in ((a_ends, b_ends), (b_ends, a_ends)))
        # a group's tokens of the first tokenizer stand before those of the second
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, b_until)[np.cumsum(a_last) - a_last]] = 3 * a + a_last
        written[np.arange(len(b)) + np.append(a_until, 0)[np.cumsum(b_last) - b_last]] = 3 * b + 2 * b_last
        text = [*map(self._written.__getitem__, written.tolist())]
        cuts = _offsets(n_a + n_b).tolist()
        self._groups += ["".join(text[i:j]) for i, j in zip(cuts, cuts[1:])]
        self._n_a, self._n_b = np.append(self._n_a, n_a), np.append(self._n_b, n_b)
        self._n_links = np.append(self._n_links, totals(a_last, _offsets(n_a)))
        self._links = np.append(self._links, b[b_last] << 32 | a[a_last])

    def _same(self, text: str, a: list[int], b: list[int]) -> bool:
        """Whether both tokenizers give the text back."""
        as_bytes = text.encode()
        return as_bytes == b"".join(map(self._a_bytes.__getitem__, a)) == b"".join(map(self._b_bytes.__getitem__, b))


@functools.lru_cache(maxsize=1)
def _encoder(byte_level_path: str, pieces_path: str) -> PairEncoder:
    return PairEncoder(byte_level_path, pieces_path)


def _bytes_by_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else in turn from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _merged(runs: pa.Table) -> pa.Table:
    """Counts of all pairs of one part, in the order of each run: twice the count, and one more for the highest.

    The heap holds the next token of every run, so a token's pairs come from all
    runs at once and are done with when the next token comes.
    """
    unpacked = [_unpacked(run).reshape(2, -1) for run in runs["run"].to_pylist()]
    found = [np.empty(run.shape[1], np.int64) for run in unpacked]
    ends = [[*(np.flatnonzero(np.diff(pairs >> 32)) + 1).tolist(), len(pairs)] for pairs, _ in unpacked]
    heap = [(int(run[0, 0] >> 32), k, 0, 0) for k, run in enumerate(unpacked) if run.shape[1]]
    heapq.heapify(heap)
    while heap:
        token, same = heap[0][0], []
        while heap and heap[0][0] == token:
            _, k, nth, start = heap[0]
            end = ends[k][nth]
            same.append((k, start, end))
            if end < len(found[k]):
                heapq.heapreplace(heap, (int(unpacked[k][0, end] >> 32), k, nth + 1, end))
            else:
                heapq.heappop(heap)
        slices = np.concatenate([unpacked[k][:, a:b] for k, a, b in same], axis=1)
        _, pair = np.unique(slices[0], return_inverse=True)
        counts = np.bincount(pair, slices[1]).astype(np.int64)
        back = (2 * counts + (counts == counts.max()))[pair]
        for (k, a, b), part in zip(same, np.split(back, np.cumsum([b - a for _, a, b in same])[:-1])):
            found[k][a:b] = part
    return pa.table({"block": runs["block"], "part": runs["part"], "counts": pa.array(map(_packed, found), pa.binary())})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document from a row per block and its pairs' counts."""
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            counts = np.concatenate([_unpacked(part) for part in row["counts"]])[_unpacked(row["links"])]
            of_stretch = lambda values: totals(values, _offsets(_unpacked(row["n_links"])))[_unpacked(row["stretches"])]
            of_text = lambda values: totals(of_stretch(values), _offsets(_unpacked(row["n_stretches"])))
            columns = {name: row[name] for name in _LONGS}
            columns |= {"n_links": row["n_groups"], "n_best": of_text(counts & 1), "count_sum": of_text(counts >> 1)}
            arrays = [pa.array(v, pa.int64()) for v in columns.values()]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(row["groups_sha256"], pa.string())], [*columns, "groups_sha256"])


def _one(value: object) -> pa.Array:
    """A column of one row."""
    if isinstance(value, bytes):
        return pa.array([value], pa.binary())
    kind = {bytes: pa.binary(), str: pa.string()}.get(type(value[0]), pa.int64())
    return pa.array([value], pa.list_(kind))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - _offsets(sizes)[:-1], sizes) + np.arange(sizes.sum())


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed; bytes of equal weight lie together, as the high ones are mostly alike."""
    planes = np.ascontiguousarray(numbers, "<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(value: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()
