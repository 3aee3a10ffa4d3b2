"""Two-stage suffix sorting of byte strings."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the one after it; the last is not."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    # Within a run of equal bytes, all suffixes compare as the last one does.
    last = np.ones(n, bool)
    last[:-1] = text[:-1] != text[1:]
    ends = np.flatnonzero(last)
    return np.repeat(rises[ends], np.diff(ends, prepend=-1))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted by comparison.  Each other
    suffix is one byte in front of a suffix with a place already, so one scan over the
    buckets of first bytes, from small to large, puts them all in order.
    """
    n = len(text)
    small = smaller_than_next(text)
    direct = np.flatnonzero(small)
    raw = text.tobytes()
    key = text[direct].astype(np.int32) * 256 + text[np.minimum(direct + 1, n - 1)]
    order = np.argsort(key, kind="stable")
    direct, key = direct[order], key[order]
    cuts = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key)).tolist()
    placed = direct.tolist()
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            placed[a:b] = sorted(placed[a:b], key=lambda i: raw[i:i + depth])
    direct = np.array(placed, np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257))

    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        fronts[text[-1]].append(np.array([n - 1]))  # the last suffix stands before all that start with its byte
    out = []

    def put_predecessors(block: np.ndarray, byte: int) -> np.ndarray:
        """Give the larger suffixes in front of ``block`` their place; return those of the same bucket."""
        before = block[block > 0] - 1
        before = before[~small[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.diff(first.astype(np.int16), prepend=-1)).tolist()
        same = before[:0]
        for a, b in zip(starts, [*starts[1:], len(before)]):
            if first[a] == byte:
                same = before[a:b]
            else:
                fronts[first[a]].append(before[a:b])
        return same

    for byte in range(256):
        block = np.concatenate(fronts[byte]) if fronts[byte] else np.zeros(0, np.int64)
        while len(block):
            out.append(block)
            block = put_predecessors(block, byte)
        block = direct[bounds[byte]:bounds[byte + 1]]
        if len(block):
            out.append(block)
            put_predecessors(block, byte)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def common_prefix_reaches(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b``, which all have ``length`` bytes, share that many."""
    same = np.ones(len(a), bool)
    wide = np.lib.stride_tricks.sliding_window_view(text, 8) if len(text) >= 8 else None
    alive = np.arange(len(a))
    for at in [*range(0, length - 7, 8), max(length - 8, 0)] if wide is not None and length >= 8 else []:
        equal = (wide[a[alive] + at] == wide[b[alive] + at]).all(axis=1)
        same[alive[~equal]] = False
        alive = alive[equal]
    for at in range(length if length < 8 else 0):
        same &= text[a + at] == text[b + at]
    return same


def repeated_starts(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Marks the ``usable`` places whose next ``length`` bytes also start at another usable place."""
    order = suffix_array(text, length)
    order = order[usable[order]]
    found = np.zeros(len(text), bool)
    same = common_prefix_reaches(text, order[:-1], order[1:], length)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return found
