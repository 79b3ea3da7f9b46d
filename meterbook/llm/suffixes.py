"""Suffix arrays by two-stage sorting.

Suffixes that are smaller than the one after them are sorted directly. All
others follow by induction: reading the buckets of equal first symbols in
order, each suffix puts the one that starts a symbol earlier at the next free
place of that one's bucket.
"""

from __future__ import annotations

import numpy as np


def _symbols(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``depth`` symbols from each position on, as byte strings that sort like them."""
    padded = np.concatenate((text.astype(">u4"), np.zeros(depth, dtype=">u4")))
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[at]
    return np.ascontiguousarray(rows).view(f"S{4 * depth}").reshape(-1)


def suffix_array(text: np.ndarray, depth: int, alphabet: int = 257) -> np.ndarray:
    """The positions of a text of whole numbers, ordered by the ``depth`` symbols that follow.

    Symbols from ``alphabet`` on may be many, but two of them must not be
    neighbours. Beyond ``depth`` symbols the order may be any.
    """
    n = len(text)
    following = np.append(text[1:], -1)
    differs = np.flatnonzero(text != following)
    turn = differs[np.searchsorted(differs, np.arange(n))]  # the end of each run of equal symbols
    ascends = text[turn] < following[turn]
    direct = np.flatnonzero(ascends)
    direct = direct[np.argsort(_symbols(text, direct, depth), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(alphabet + 1))
    induced: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
    rare: list[np.ndarray] = []
    ordered: list[np.ndarray] = []

    def induce(bucket: np.ndarray, symbol: int) -> np.ndarray:
        """File the suffixes before those of a bucket; returns the ones that belong in it, too."""
        before = bucket[bucket > 0] - 1
        before = before[~ascends[before]]
        first = text[before]
        own = before[first == symbol]
        before, first = before[first != symbol], first[first != symbol]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        common = int(np.searchsorted(first, alphabet))
        rare.append(before[common:])
        if common:
            cuts = np.flatnonzero(np.diff(first[:common])) + 1
            for part in np.split(before[:common], cuts):
                induced[text[part[0]]].append(part)
        return own

    last = n - 1
    if not ascends[last]:  # nothing follows the last suffix, so it is the first of its bucket
        (induced[text[last]] if text[last] < alphabet else rare).append(np.array([last]))
    for symbol in range(alphabet):
        part = np.concatenate(induced[symbol]) if induced[symbol] else np.zeros(0, dtype=np.int64)
        while len(part):
            ordered.append(part)
            part = induce(part, symbol)
        part = direct[bounds[symbol] : bounds[symbol + 1]]
        if len(part):
            ordered.append(part)
            induce(part, symbol)
    left = np.concatenate(rare) if rare else np.zeros(0, dtype=np.int64)
    left = np.concatenate((left, direct[bounds[alphabet] :]))
    return np.concatenate((*ordered, left[np.argsort(text[left], kind="stable")]))


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many symbols each suffix has in common with the one before it in the order, up to ``depth``."""
    padded = np.concatenate((text, np.full(depth, -1, dtype=text.dtype)))
    common = np.zeros(len(order), dtype=np.int64)
    alive = np.arange(1, len(order))
    for k in range(depth):
        alive = alive[padded[order[alive] + k] == padded[order[alive - 1] + k]]
        common[alive] += 1
    return common
