"""Hashing of whole texts into words and word shingles, one vectorised pass a text.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Hashes are 64-bit and depend on content alone, so every task and every run
agrees on them.
"""

from __future__ import annotations

import numpy as np

_PRIME = 0x100000001B3
_INVERSE = pow(_PRIME, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xFF51AFD7ED558CCD)

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
NOT_SPACE = np.ones(256, dtype=np.int8)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = 0
LETTERS = np.zeros(256, dtype=np.int8)  # ASCII letters and every character beyond ASCII
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the prime and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _PRIME), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str | None, inside_word: np.ndarray = NOT_SPACE, longest: int | None = None) -> np.ndarray:
    """The hash of every word of ``text`` in order; empty for null or blank text.

    ``inside_word`` tells for each byte whether it belongs to a word; of each
    word only the first ``longest`` bytes are hashed, if that is given.
    """
    if not text:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = inside_word[raw]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    if longest:
        end = np.minimum(end, start + longest)
    up, down = _power_table(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LOWER[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A shorter text gives one hash of its whole word sequence, a text without
    words gives none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    n = min(width, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for j in range(n):
        out = out * _FOLD + h[j : len(h) - n + 1 + j]
    return np.unique(mix(out))
