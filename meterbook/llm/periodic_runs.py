"""Passages that repeat themselves at once, found in every text.

A run is a longest stretch of words in which each word equals the one a fixed
period before it. Every run contains, one period long, a word sequence that is
the longest Lyndon word at its start under one of two opposite word orders. So
each position gives two candidates, and each candidate is extended to both sides
by longest common extensions: the depth of the lowest common ancestor of two
leaves in the suffix tree of the words, or of the words reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import NOT_SPACE, Spans, Texts, blocks, mix, windows

#: Fewest words of a run, and fewest repetitions of its period.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words that one pair of suffix trees is built over; a longer repetitive stretch has a pair of its own.
TREE_WORDS = 1 << 15


def leaf_tour(symbols: list[int]) -> tuple[list[int], list[int]]:
    """The suffixes in sorted order, and the common prefix of each with the one before it.

    Ukkonen's construction adds one symbol after the other; a tour of the tree
    then passes the leaves and notes how deep the path turns between two of
    them. The last symbol must occur nowhere else.
    """
    n, base = len(symbols), max(symbols) + 1
    start, end, link = [0], [0], [0]
    child_of: dict[int, int] = {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if length == 0:
                edge = i
            key = node * base + symbols[edge]
            child = child_of.get(key)
            if child is None:
                child_of[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[child]
                size = end[child] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(start)
                child_of[key] = inner
                start += (first, i)
                end += (first + length, n)
                link += (0, 0)
                start[child] = first + length
                child_of[inner * base + symbols[first + length]] = child
                child_of[inner * base + symbol] = inner + 1
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return _tour(child_of, base, start, end, n)


def _tour(child_of: dict[int, int], base: int, start: list[int], end: list[int], n: int) -> tuple[list[int], list[int]]:
    """Walk the tree depth first, children by symbol, and list its leaves and turns."""
    keys = np.fromiter(child_of.keys(), dtype=np.int64, count=len(child_of))
    kids = np.fromiter(child_of.values(), dtype=np.int64, count=len(child_of))
    child_of.clear()
    order = np.argsort(keys)
    first = np.searchsorted(keys[order], np.arange(len(start) + 1) * base).tolist()
    kids = kids[order].tolist()
    suffixes, turns = [], []
    path = [(0, 0, 0)]
    while path:
        node, depth, turn = path.pop()
        low, high = first[node], first[node + 1]
        if low == high:
            suffixes.append(start[node] - depth)
            turns.append(turn)
            continue
        depth += end[node] - start[node]
        path.extend([(kids[k], depth, depth) for k in range(high - 1, low, -1)])
        path.append((kids[low], depth, turn))
    return suffixes, turns


class CommonExtensions:
    """How many symbols are equal from two positions on, in constant time for each pair."""

    def __init__(self, symbols: np.ndarray):
        suffixes, turns = leaf_tour(symbols.tolist())
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self._least = [np.array(turns, dtype=np.int32)]
        width = 1
        while 2 * width <= len(turns):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """For each value the position of the next smaller one, or the end."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(symbols: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a sequence as rows of start, length and smallest period, sorted by start and period."""
    symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 2
    symbols = np.concatenate(([0], symbols, [1]))  # both ends differ from everything else
    n = len(symbols)
    ahead = CommonExtensions(symbols)
    ends = np.concatenate((_next_smaller(ahead.rank.tolist()), _next_smaller((-ahead.rank).tolist())))
    starts = np.tile(np.arange(n), 2)
    periods = ends - starts
    fits = (ends < n) & (min_repeats * periods <= n) & (starts > 0)
    starts, periods = starts[fits], periods[fits]
    right = starts + periods + ahead(starts, starts + periods)
    del ahead
    behind = CommonExtensions(symbols[::-1])
    left = starts - behind(n - starts, n - starts - periods)
    runs = np.stack((left - 1, right - left, periods), axis=1)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * periods)]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repetitive(words: np.ndarray, spans: Spans, size: int) -> np.ndarray:
    """The words that stand in ``size`` consecutive words which their text holds twice or more."""
    covered = np.zeros(len(words) + 1, dtype=np.int32)
    if len(words) >= size:
        owner = spans.text_of()
        whole = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
        keys = (windows(words, size) ^ mix(owner[: len(owner) - size + 1].astype(np.uint64)))[whole]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, whole[twice], 1)
        np.add.at(covered, whole[twice] + size, -1)
    return np.cumsum(covered)[:-1] > 0


def find_in_block(texts: Texts, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[Spans, np.ndarray]:
    """The words of a block of texts, and its runs as rows of first word, length and period.

    With three repetitions or more, every word of a run stands in a window of
    a third of the shortest run that the text holds again. Trees are built only
    over stretches of such words, as no run reaches beyond one.
    """
    spans = texts.spans(NOT_SPACE)
    words = texts.hashes(spans.starts, spans.ends)
    covered = _repetitive(words, spans, max(min_words // 3, 1)) if min_repeats >= 3 else np.ones(len(words), dtype=bool)
    joined = np.zeros(len(words) + 1, dtype=bool)  # whether a word continues the stretch of the one before it
    owner = spans.text_of()
    joined[1:-1] = covered[1:] & covered[:-1] & (owner[1:] == owner[:-1])
    begins, ends = np.flatnonzero(covered & ~joined[:-1]), np.flatnonzero(covered & ~joined[1:]) + 1
    long = ends - begins >= min_words
    stretches = list(zip(begins[long].tolist(), ends[long].tolist()))
    found, group, size = [], [], 0
    for stretch in stretches:
        if group and size + stretch[1] - stretch[0] > TREE_WORDS:
            found.append(_search(words, group, min_words, min_repeats))
            group, size = [], 0
        group.append(stretch)
        size += stretch[1] - stretch[0] + 1
    if group:
        found.append(_search(words, group, min_words, min_repeats))
    return spans, np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def _search(words: np.ndarray, stretches: list[tuple[int, int]], min_words: int, min_repeats: int) -> np.ndarray:
    """The runs of several stretches, joined by words that occur only once."""
    codes = np.unique(np.concatenate([words[a:b] for a, b in stretches]), return_inverse=True)[1]
    lengths = np.array([b - a for a, b in stretches])
    begins = np.concatenate(([0], np.cumsum(lengths[:-1] + 1)))
    joined = np.full(int(lengths.sum()) + len(stretches), -1, dtype=np.int64)
    inside = np.ones(len(joined), dtype=bool)
    inside[begins + lengths] = False
    joined[inside] = codes
    joined[~inside] = codes.max() + 1 + np.arange(len(stretches))
    runs = runs_of(joined, min_words, min_repeats)
    stretch = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] += np.array([a for a, _ in stretches])[stretch] - begins[stretch]
    return runs


def _collapse(texts: Texts, spans: Spans, runs: np.ndarray) -> pa.Array:
    """The texts without what a run says again after its first period, words joined by one space."""
    dropped = np.zeros(len(spans) + 1, dtype=np.int32)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
    owner = spans.text_of()[kept]
    data = texts.data.copy()
    data[spans.ends[kept]] = ord(" ")
    last = np.append(owner[1:] != owner[:-1], True) if len(kept) else np.zeros(0, dtype=bool)
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[spans.starts[kept]] += 1
    np.add.at(edges, spans.ends[kept] + ~last, -1)
    stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(stays, dtype=np.int64)))[texts.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])]).cast(pa.string())


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Per text: its key, ``n_words``, its ``runs`` and the ``collapsed`` text.

    ``runs`` lists (start, length, period) in words counted from 0, sorted by
    start and period. ``collapsed`` keeps only the first period of every run.
    A null or blank text has no words, no runs and an empty collapsed text.
    Repeated rows each give a row, an empty table an empty result; other
    columns are not read. A task holds about 400 bytes for each word in the
    longest repetitive stretch of one text.
    """
    row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = Texts.of(batch.column("text"))
            spans, runs = find_in_block(texts, min_words, min_repeats)
            owner = np.searchsorted(spans.first, runs[:, 0], "right") - 1
            order = np.lexsort((runs[:, 2], runs[:, 0]))
            runs, owner = runs[order], owner[order]
            places = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - spans.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(row))
            firsts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n_words": pa.array(spans.per_text().astype(np.int64)),
                "runs": pa.ListArray.from_arrays(firsts, places), "collapsed": _collapse(texts, spans, runs)})

    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    found = chosen.mapInArrow(
        run, f"key {chosen.schema['key'].dataType.simpleString()}, n_words bigint, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)
