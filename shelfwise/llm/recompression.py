"""Recompression of word sequences: equal passages get equal symbols inside.

Each round names every run of one repeated symbol, then splits the symbols into
two sides by a hash of their names and names every pair of a left symbol
followed by a right one. A name is a hash of what it stands for, so all tasks
give the same name to the same content without exchanging a dictionary. How a
symbol came about depends on a few words around it only; those words are kept
with it, and a passage that holds them all holds the same symbol wherever it
stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfwise.llm.words import mix

_PLACE = np.uint64((1 << 20) - 1)


@dataclass
class Symbols:
    """Symbols of a block of texts in order: names, texts, and the words each one depends on."""

    names: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(names: np.ndarray, owner: np.ndarray, rounds: int) -> Symbols:
    """The symbols of ``rounds`` rounds over words with hashes ``names`` in the texts ``owner``."""
    at = np.arange(len(names))
    symbols = Symbols(names, owner, at, at + 1)
    for step in range(rounds):
        symbols = _name_pairs(_name_runs(symbols), np.uint64(step + 1))
        # One word beyond a text's end is as good as several, and keeps both bounds in order across texts.
        symbols.low = np.maximum.accumulate(symbols.low)
        symbols.high = np.minimum.accumulate(symbols.high[::-1])[::-1]
    return symbols


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each symbol ends its text, and the dependence of the symbols before and after it.

    Beyond a text's end anything could follow elsewhere, so a symbol that
    depends on it depends on a word outside the text.
    """
    last = np.append(s.owner[1:] != s.owner[:-1], True)
    before = np.concatenate([[-1], np.where(last[:-1], s.low[1:] - 1, s.low[:-1])])
    after = np.append(np.where(last[:-1], s.high[:-1] + 1, s.high[1:]), s.high[-1] + 1)
    return last, before, after


def _name_runs(s: Symbols) -> Symbols:
    if not len(s.names):
        return s
    last, before, after = _neighbours(s)
    lead = np.flatnonzero(np.concatenate([[True], last[:-1] | (s.names[1:] != s.names[:-1])]))
    size = np.diff(np.append(lead, len(s.names)))
    names = s.names[lead]
    many = size > 1
    names[many] = mix(names[many] ^ mix(size[many].astype(np.uint64)))
    return Symbols(names, s.owner[lead], before[lead], after[lead + size - 1])


def _name_pairs(s: Symbols, salt: np.uint64) -> Symbols:
    if not len(s.names):
        return s
    last, before, after = _neighbours(s)
    left = (mix(s.names + salt) & np.uint64(1)) == 0
    joined = left & ~last & ~np.append(left[1:], True)
    taken = np.concatenate([[False], joined[:-1]])
    low = np.where(left, s.low, before)
    high = np.where(left, after, s.high)
    names = s.names.copy()
    first = np.flatnonzero(joined)
    names[first] = mix(names[first] * np.uint64(0x9E3779B97F4A7C15) + names[first + 1] + salt)
    high[first] = s.high[first + 1]
    keep = ~taken
    return Symbols(names[keep], s.owner[keep], low[keep], high[keep])


def window_symbols(s: Symbols, starts: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the smallest-named symbol that depends on its words only.

    The result holds places among the symbols, or -1 where a window holds no
    such symbol. Of equal names the first counts.
    """
    if not len(s.names) or not len(starts):
        return np.full(len(starts), -1)
    begin = np.searchsorted(s.low, starts)
    end = np.searchsorted(s.high, starts + size, side="right")
    width = end - begin
    # The name in front and the symbol's place, cut to the same bits, behind.
    best = (s.names | _PLACE) ^ _PLACE | (np.arange(len(s.names), dtype=np.uint64) & _PLACE)
    out = np.full(len(starts), -1)
    reach = 1
    while reach <= size:
        here = np.flatnonzero((width >= reach) & (width < 2 * reach))
        least = np.minimum(best[begin[here]], best[end[here] - reach]) & _PLACE
        out[here] = begin[here] + ((least.astype(np.int64) - begin[here]) & int(_PLACE))
        best = np.minimum(best, np.append(best[reach:], best[-1:].repeat(min(reach, len(best)))))
        reach *= 2
    return out


def contents(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of the words from ``low`` to ``high``, equal for equal words wherever they stand."""
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), base, np.uint64)), dtype=np.uint64)
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64))
    return mix((sums[high] - sums[low]) * inverse[low] + (high - low).astype(np.uint64))
