"""Words, lines and their 64-bit hashes for a whole batch of texts at once.

A word is a run of bytes other than space and tab to carriage return. Those
separators are single bytes in UTF-8, so words are found on the encoded text
without decoding it. Every function works on numpy arrays over one block of
texts, so the cost per word is a few array passes and not a Python step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes, which bounds the arrays built from them.
BLOCK_BYTES = 1 << 20

#: Spans up to this many bytes are hashed eight bytes at a time; longer ones one by one.
_LONG_SPAN = 256

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """A block of texts: their bytes end to end and where each one begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with the letters A to Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)


def text_array(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as an empty text."""
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        column, width = column.cast(pa.string()), np.int32
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0])


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, at least one row each."""
    sizes = np.diff(text_array(batch.column(column)).offsets)
    begin = held = 0
    for row, size in enumerate(sizes.tolist()):
        if row > begin and held + size > limit:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += size
    if batch.num_rows > begin:
        yield batch.slice(begin)


@dataclass
class Spans:
    """Parts of a block of texts in order: byte ranges, and where each text's parts begin among them."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each part belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(texts: Texts) -> Spans:
    """Every word of every text."""
    inside = ~SPACE[texts.data]
    fresh = np.ones(len(inside) + 1, dtype=bool)
    fresh[1:] = np.append(~inside, True)[: len(inside)] if len(inside) else True
    fresh[texts.offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    closes = np.ones(len(inside), dtype=bool)
    closes[:-1] = ~inside[1:]
    closes[texts.offsets[texts.offsets > 0] - 1] = True
    ends = np.flatnonzero(inside & closes) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def lines(texts: Texts) -> Spans:
    """Every line of every text, split at line feeds; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.offsets[1:], breaks]), kind="stable")
    per_text = 1 + np.diff(np.searchsorted(breaks, texts.offsets))
    return Spans(starts, ends, np.concatenate([[0], np.cumsum(per_text)]))


def hashes(texts: Texts, spans: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes everywhere."""
    sizes = spans.ends - spans.starts
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(texts.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    out = mix(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live = np.flatnonzero((sizes > 0) & (sizes <= _LONG_SPAN))
    for at in range(0, _LONG_SPAN, 8):
        if at:
            live = live[sizes[live] > at]
        if not len(live):
            break
        part = eights[spans.starts[live] + at] & _MASKS[np.minimum(sizes[live] - at, 8)]
        out[live] = mix(out[live] ^ part)
    for k in np.flatnonzero(sizes > _LONG_SPAN).tolist():
        digest = hashlib.blake2b(texts.data[spans.starts[k] : spans.ends[k]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values, one for every start that has them."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[:n].copy()
    for k in range(1, length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += values[k : k + n]
    return mix(out)


def totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``marks`` are set between each two neighbouring ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def grouped_order(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values of one owner side by side, and whether each one equals the one before it."""
    bits = np.uint64(max(1, int(owner[-1]).bit_length() if len(owner) else 1))
    keys = (owner.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return order, np.concatenate([np.zeros(min(1, len(keys)), dtype=bool), keys[1:] == keys[:-1]])
