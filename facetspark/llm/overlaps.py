"""Comparing the sets of one group with each other, or with sets that ask for them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def overlaps(members: list[np.ndarray], queries: list[np.ndarray]) -> np.ndarray:
    """Common elements of every query with every member, by one lookup in the members' sorted elements."""
    tokens = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    out = np.zeros((len(queries), len(members)), np.int64)
    for i, q in enumerate(queries):
        low, high = np.searchsorted(tokens, q, "left"), np.searchsorted(tokens, q, "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        out[i] = np.bincount(owner[at], minlength=len(members))
    return out


def as_links(a: np.ndarray | list, b: np.ndarray | list) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_inside(ids: np.ndarray, sizes: np.ndarray, common: np.ndarray, percent: int) -> pa.Table:
    """Links that connect all sets of a group that are connected; ``common`` holds the overlaps of all with all."""
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    root = np.arange(len(ids))
    kept = []
    for i, j in np.argwhere(np.triu(linked, 1)).tolist():
        if root[i] != root[j]:
            root[root == root[j]] = root[i]
            kept.append((i, j))
    at = np.array(kept, np.int64).reshape(-1, 2)
    return as_links(ids[at[:, 0]], ids[at[:, 1]])
