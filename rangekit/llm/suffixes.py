"""Sorted suffixes of a collection of strings, built column by column.

All strings grow from their ends at once: every round puts one more symbol of
each string into the collection's Burrows-Wheeler transform, at the place that
the symbol's rank gives, and updates the common prefixes beside it.
"""

from __future__ import annotations

import numpy as np

END = 0


def _range_minima(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:stop]`` for every pair; pairs ordered by start keep this linear."""
    if not len(starts):
        return np.empty(0, values.dtype)
    padded = np.append(values, values.dtype.type(0))
    return np.minimum.reduceat(padded, np.column_stack([starts, stops]).ravel())[::2]


def sorted_suffixes(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of the strings that ``text`` holds one after another.

    Returns the positions in ``text`` where the non-empty suffixes start, in
    sorted order, and the length of the prefix that each shares with the one
    before it.  Prefixes never run past the end of a string.
    """
    ends = np.cumsum(lengths).astype(np.int32)
    lengths = lengths.astype(np.int32)
    begins = ends - lengths
    n = len(lengths)
    symbols = np.append(text, 0).astype(np.uint16) + 1

    def before(suffix: np.ndarray, string: np.ndarray) -> np.ndarray:
        """The symbol in front of each suffix, or END at the start of its string."""
        return np.where(suffix > begins[string], symbols[suffix - 1], END).astype(np.uint16)

    strings = np.arange(n)
    suffixes = ends.copy()
    transform = before(suffixes, strings)
    common = np.zeros(n, np.int32)
    newest = np.arange(n)  # where each string's longest suffix so far stands
    for _ in range(int(lengths.max(initial=0))):
        growing = np.flatnonzero(transform[newest] != END)
        growing = growing[np.argsort(newest[growing])]
        strings, newest = strings[growing], newest[growing]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ended = int((transform == END).sum())
        mine = rank[newest]
        symbol = transform[newest]
        place = n + mine - ended
        size = len(transform) + len(newest)
        fresh = np.zeros(size, bool)
        fresh[place] = True
        grown = np.zeros(size, common.dtype)
        grown[~fresh] = common
        # A suffix shares one symbol more with its neighbour than what both extend.
        following = np.minimum(mine + 1, len(order) - 1)
        has_next = (mine + 1 < len(order)) & (transform[order[following]] == symbol)
        grown[place[has_next] + 1] = 1 + _range_minima(common, newest[has_next] + 1, order[following[has_next]] + 1)
        has_last = (mine > 0) & (transform[order[np.maximum(mine - 1, 0)]] == symbol)
        last = order[mine[has_last] - 1]
        grown[place[has_last]] = 1 + _range_minima(common, last + 1, newest[has_last] + 1)
        suffix = np.empty(size, suffixes.dtype)
        suffix[~fresh] = suffixes
        start = suffixes[newest] - 1
        suffix[place] = start
        placed = np.empty(size, np.uint16)
        placed[~fresh] = transform
        placed[place] = before(start, strings)
        suffixes, transform, common, newest = suffix, placed, grown, place
    return suffixes[n:], common[n:]
