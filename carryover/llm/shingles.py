"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _segment_words(data: np.ndarray) -> np.ndarray:
    """A polynomial hash per word, from running sums over the bytes."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], white, [True])).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return _mix((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, len(data) + 1)[first])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word.  Long texts are read in segments that end at white
    space, which bounds the memory for everything but one endless word."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    out, at = [], 0
    while at < len(data):
        end = at + _SEGMENT
        while end < len(data) and not (data[end] == 32 or 9 <= data[end] <= 13):
            end += 1
        out.append(_segment_words(data[at:end]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def shingles(text: str, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words, hashed and sorted.  A text of fewer
    words has one shingle of them all; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[i:len(words) - size + 1 + i]
    return np.unique(_mix(h))


def min_hashes(hashes: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """``n`` values, each the smallest of all hashes in an order of its own.
    Two sets agree in a value as often as they are similar (Jaccard)."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        part = hashes[None, at:at + 2048] * factors[:, None]
        np.minimum(out, part.min(axis=1), out=out)
    return (_mix(out) >> np.uint64(32)).astype(np.uint32)
