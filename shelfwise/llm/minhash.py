"""Shingle sets and their one-permutation MinHash signatures, in numpy over blocks of texts.

One hash of each shingle both picks one of the signature's slots and competes
for the slot's minimum, so a shingle is hashed once however long the signature
is. A slot that no shingle picked borrows the value of another slot, found by
probing slots in an order that depends only on the slot (optimal
densification); equal slots of two signatures then still occur with the
probability of the sets' Jaccard similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from shelfwise.llm import words as w

#: Leading bits of a shingle's hash that stand for the shingle.
SHINGLE_BITS = 44

#: Empty slots filled at a time.
_CHUNK = 2048


def shingle_sets(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as hashes, ascending, end to end, and where each text's begin.

    A shingle is ``size`` consecutive words in lower case (A to Z). A text with
    fewer words has its whole sequence as the only shingle, one without words
    has none.
    """
    texts = texts.lowered()
    spans = w.words(texts)
    hashed, counts = w.hashes(texts, spans), spans.counts()
    rows = spans.owner()
    fits = np.flatnonzero(rows[: max(len(rows) - size + 1, 0)] == rows[size - 1 :])
    values, rows = w.runs(hashed, size)[fits], rows[fits]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [w.runs(hashed[spans.first[k] : spans.first[k + 1]], int(counts[k]))[0] for k in short]
        values = np.concatenate([values, np.array(whole, np.uint64) ^ counts[short].astype(np.uint64)])
        rows = np.concatenate([rows, short])
    # One sort of the whole block: the text's number in front, then as many bits of the hash as fit.
    taken = np.uint64(min(64 - SHINGLE_BITS, max(1, len(texts).bit_length())))
    keys = np.sort((rows.astype(np.uint64) << (np.uint64(64) - taken)) | (values >> taken))
    keys = keys[np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))]
    rows = (keys >> (np.uint64(64) - taken)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(texts)))])
    return (keys << taken) >> np.uint64(64 - SHINGLE_BITS), first


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, equal for sets that hold the same shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(shingles), dtype=np.uint64)])
    return w.mix(total[first[1:]] - total[first[:-1]])


@lru_cache(maxsize=8)
def _probes(slots: int) -> np.ndarray:
    """For each slot, the order in which it looks for a filled slot to borrow from."""
    cells = np.arange(slots * slots, dtype=np.uint64).reshape(slots, slots)
    return np.argsort(w.mix(cells + np.uint64(0x9E3779B97F4A7C15)), axis=1)


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values for each set; ``slots`` is a power of two. Empty sets get zeros."""
    sets = len(first) - 1
    width = SHINGLE_BITS - (slots.bit_length() - 1)
    owner = np.repeat(np.arange(sets), np.diff(first))
    cell = owner * slots + (shingles >> np.uint64(width)).astype(np.int64)
    lead = np.flatnonzero(np.diff(cell, prepend=-1))
    table = np.zeros((sets, slots), np.uint64)
    table.reshape(-1)[cell[lead]] = (shingles[lead] & np.uint64((1 << width) - 1)) + np.uint64(1)
    filled = table > 0
    rows, slot = np.nonzero(~filled & (np.diff(first) > 0)[:, None])
    for at in range(0, len(rows), _CHUNK):
        r, s = rows[at : at + _CHUNK], slot[at : at + _CHUNK]
        order = _probes(slots)[s]
        pick = np.argmax(filled[r[:, None], order], axis=1)
        table[r, s] = table[r, order[np.arange(len(r)), pick]]
    return table


def bucket_keys(signature: np.ndarray, rows: int, buckets: int) -> np.ndarray:
    """The ``buckets`` buckets that each set falls into, each a hash of ``rows`` slots.

    Two sets meet in a bucket when all its slots agree. The slots are taken in
    turn while they last, then again in other orders.
    """
    sets, slots = signature.shape
    turns = -(-buckets * rows // slots)
    order = np.concatenate([np.arange(slots), *_probes(slots)[: turns - 1]])[: buckets * rows].reshape(buckets, rows)
    out = np.broadcast_to(np.arange(rows * 1000, rows * 1000 + buckets, dtype=np.uint64), (sets, buckets)).copy()
    for k in range(rows):
        out = w.mix(out ^ signature[:, order[:, k]])
    return out
