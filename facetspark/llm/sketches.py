"""Sketches of sets in which equal coordinates measure how alike two sets are.

Fast similarity sketching: round after round, every element is thrown into one of
the coordinates, and a coordinate keeps the first and then smallest hash that it
gets. What is still empty after as many rounds as there are coordinates takes the
smallest hash of all elements in a further round of its own, so that every
coordinate is filled and the share of equal coordinates is close to the Jaccard
similarity, for small sets too. Most sets need only a few rounds.
"""

from __future__ import annotations

import numpy as np

from facetspark.llm.words import mix

BANDS = 36
ROWS = 5  # coordinates a band
SIZE = BANDS * ROWS

_VALUE = np.uint64(44)  # bits of the hash below the round and the coordinate
_ROUND = np.uint64(10)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _hashes(tokens: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    return mix(mix(tokens + (rounds.astype(np.uint64) + np.uint64(1))[:, None] * _STEP))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """``SIZE`` coordinates of a set of 64-bit hashes with at least one element."""
    out = np.zeros(SIZE, np.uint64)
    empty = np.ones(SIZE, bool)
    done = 0
    while done < SIZE and empty.any():
        rounds = np.arange(done, min(SIZE, done + max(1, 4 * SIZE // len(tokens))))
        h = _hashes(tokens, rounds)
        bins = (h >> _VALUE) % np.uint64(SIZE)
        value = h & np.uint64((1 << int(_VALUE)) - 1) | rounds.astype(np.uint64)[:, None] << _VALUE
        thrown = np.sort((bins << (_VALUE + _ROUND) | value).ravel())
        bins = (thrown >> (_VALUE + _ROUND)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        first = first[empty[bins[first]]]
        out[bins[first]] = thrown[first]
        empty[bins[first]] = False
        done = int(rounds[-1]) + 1
    left = np.flatnonzero(empty)
    if len(left):
        out[left] = _hashes(tokens, SIZE + left).min(axis=1)
    return mix(out)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key a band; equal keys mean that all coordinates of the band are equal."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = mix(keys * _STEP + column)
    return keys.view(np.int64)
