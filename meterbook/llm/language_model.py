"""Scoring texts with a word n-gram model as a weighted backoff automaton.

A state of the automaton is the word just read. It has an arc for every word
that followed it in the training texts, and a failure arc that leads, at a
price, to the root, which has an arc for every known word and one for all
others. Reading a text from left to right adds up the weights of the arcs taken.

The model is spread over the cluster like the texts. Each chunk of texts asks
for the arcs that it can take; the counts behind them are summed per range of
word hashes over all chunks and go back to the chunk, which builds its part of
the automaton and runs its texts through it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import NOT_SPACE, Texts, mix, sums_per_text

#: Weight of the root's distribution in a state, as a number of words read there.
SMOOTHING = 200.0
#: Text of one chunk and of one range of hashes.
CHUNK_BYTES, RANGE_BYTES = 8 << 20, 16 << 20

_START, _END = mix(np.array([1, 2], dtype=np.uint64))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text; the pairs with the word before; each text's first token."""
    texts = Texts.of(column, lower=True)
    words = texts.spans(NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    tokens = np.empty(first[-1], dtype=np.uint64)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[first[1:] - 1] = False
    tokens[is_word], tokens[~is_word] = texts.hashes(words.starts, words.ends), _END
    before = np.concatenate(([_START], tokens[:-1]))
    before[first[:-1]] = _START
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), first


def _edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins in the sorted keys, and their end."""
    starts = np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the weights of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(weights[order], first) if len(keys) else weights[:0]
    return keys[first], sums


_REQUEST = "chunk int, range int, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWER = "chunk int, range int, word_counts binary, pair_counts binary, tokens bigint, vocabulary bigint"


def _ask(ranges: int):
    """For one chunk, its distinct words and pairs per range with their counts in its training texts."""

    def run(table: pa.Table) -> pa.Table:
        tokens, pairs, first = _tokens(table["text"])
        learned = np.repeat(table["learn"].to_numpy().astype(np.int64), np.diff(first))
        columns = []
        for keys, drop in ((tokens, 0), (pairs, 2)):
            keys, counts = _counted(keys, learned)
            edges = _edges(keys, ranges)
            packed = np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, drop:]
            for values in (packed, counts.astype("<u4")):
                columns.append(pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()))
        chunk = pa.array([table["chunk"][0].as_py()] * ranges, pa.int32())
        return pa.table([chunk, pa.array(range(ranges), pa.int32()), *columns],
                        names=["chunk", "range", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _sum_up(table: pa.Table) -> pa.Table:
    """For one range, the counts over all chunks, in the order in which each chunk asked."""
    columns, totals = {}, {}
    for name, width in (("word", 8), ("pair", 6)):
        parts = [np.frombuffer(p.as_py(), np.uint8).reshape(-1, width) for p in table[f"{name}s"]]
        sizes = [len(p) for p in parts]
        wide = np.zeros((sum(sizes), 8), dtype=np.uint8)
        wide[:, 8 - width :] = np.concatenate(parts)
        keys = wide.view("<u8").reshape(-1)
        counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in table[f"{name}_counts"]]).astype(np.int64)
        order = np.argsort(keys)
        new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[: len(keys)]
        group = np.cumsum(new) - 1
        sums = np.bincount(group, counts[order]).astype(np.int64)
        answer = np.empty(len(keys), dtype="<u8")
        answer[order] = sums[group]
        ends = np.cumsum(sizes)
        columns[name] = pa.array([answer[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())
        totals[name] = int(sums.sum()), int((sums > 0).sum())
    size = table.num_rows
    return pa.table({"chunk": table["chunk"], "range": table["range"], "word_counts": columns["word"],
                     "pair_counts": columns["pair"], "tokens": [totals["word"][0]] * size,
                     "vocabulary": [totals["word"][1]] * size})


class Automaton:
    """The arcs that a chunk of texts can take, by the order of its distinct words and pairs."""

    def __init__(self, answers: pa.Table, smoothing: float):
        answers = answers.sort_by("range")
        self.words = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in answers["word_counts"]]).astype(float)
        self.pairs = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in answers["pair_counts"]]).astype(float)
        self.tokens, self.vocabulary = (sum(answers[c].to_pylist()) for c in ("tokens", "vocabulary"))
        self.smoothing = smoothing
        self.root = np.log10((self.words + 1) / (self.tokens + self.vocabulary + 1))

    def weights(self, words: np.ndarray, pairs: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The weight of each step: along the state's own arc, or over its failure arc and the root's."""
        read = self.words[states]
        arc = self.pairs[pairs] + self.smoothing * 10 ** self.root[words]
        failure = np.log10(self.smoothing / (read + self.smoothing)) + self.root[words]
        return np.where(self.pairs[pairs] > 0, np.log10(arc / (read + self.smoothing)), failure)


def _score(smoothing: float):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, first = _tokens(table["text"])
        distinct, words = np.unique(tokens, return_inverse=True)
        _, pairs = np.unique(pairs, return_inverse=True)
        automaton = Automaton(answers, smoothing)
        states = np.concatenate(([0], words[:-1]))
        states[first[:-1]] = np.searchsorted(distinct, _END)  # as many texts begin as end
        return pa.table({
            "key": table["key"], "learned": table["learn"], "n_tokens": np.diff(first),
            "n_known": sums_per_text(automaton.words[words] > 0, first),
            "train_tokens": [automaton.tokens] * table.num_rows,
            "base_score": sums_per_text(automaton.root[words], first),
            "score": sums_per_text(automaton.weights(words, pairs, states), first)})

    return run


def score_texts(docs: DataFrame, learn: Column, smoothing: float = SMOOTHING, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    Words are cut at white space, with A-Z in lower case; the end of a text
    counts as a token, so an empty or null text has one. Returns the key,
    ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each word by its own frequency) and
    ``score`` (the automaton's). Rows that repeat a key are scored each. A null
    ``learn`` counts as false, and with nothing to learn from every token is
    unknown. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = (max(1, math.ceil(total / size)) for size in (CHUNK_BYTES, RANGE_BYTES))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int"))
    answers = rows.groupBy("chunk").applyInArrow(_ask(ranges), _REQUEST).groupBy("range").applyInArrow(
        _sum_up, _ANSWER)
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(smoothing), f"key {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                           "base_score double, score double")
    return scored.withColumnRenamed("key", key)
