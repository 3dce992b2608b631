"""Word shingles of a text as 64-bit hashes, in NumPy."""

from __future__ import annotations

import numpy as np

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of a base, modulo 2**64."""
    if len(_powers.get(name, ())) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, A-Z taken as a-z; words are split at space and tab to carriage return."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(b):
        return np.empty(0, dtype=np.uint64)
    inside = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[b] * _power(_BASE, "base", len(b)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power(_UNDO, "undo", len(b) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the ``WIDTH``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    w = word_hashes(text or "")
    if not len(w):
        return w
    width = min(len(w), WIDTH)
    total = np.full(len(w) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + w[k : len(w) - width + 1 + k]
    return np.unique(mix(total))
