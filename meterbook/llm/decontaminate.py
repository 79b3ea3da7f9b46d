"""Benchmark decontamination with suffix arrays over the training texts.

The documents are searched shard by shard. A shard's suffix array holds, in
sorted order, the word suffixes that begin like some benchmark text does; every
suffix of every benchmark text is then looked up in it by binary search. The
ranges found give the places of all verbatim matches, and matches that continue
each other join into the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.storage import Shared
from meterbook.llm.text_arrays import Texts, blocks, byte_table

#: Bytes of words after lower-casing: digits, letters and everything beyond ASCII.
WORD = byte_table((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF))
#: Text of one shard, and benchmark text that is searched for at once.
SHARD_BYTES = 2 << 20
QUERY_BYTES = 8 << 20

MATCHES = "array<struct<item_id: string, item_word: bigint, doc_word: bigint, n_words: bigint>>"


class Queries:
    """The suffixes of a set of benchmark texts, ready for binary search."""

    def __init__(self, item_ids: list[str], column: pa.Array, window: int):
        texts = Texts.of(column, lower=True)
        words = texts.spans(WORD)
        hashes = texts.hashes(words.starts, words.ends)
        self.window = window
        self.vocabulary = np.unique(hashes)
        ids = self.number(hashes)
        counts = words.per_text()
        reach = np.minimum(counts, window)  # a shorter text is one window
        starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - reach[i] + 1)
                                 for i in np.flatnonzero(reach)] or [np.zeros(0, np.int64)]).astype(np.int64)
        self.items = np.repeat(np.arange(len(item_ids)), np.where(reach > 0, counts - reach + 1, 0))
        self.item_ids = np.array(item_ids, dtype=object)
        self.places = starts - words.first[self.items]
        self.sizes = reach[self.items]
        self.least = int(self.sizes.min()) if len(self.sizes) else window
        rows = _rows(ids, starts, window)
        beyond = np.arange(window)[None, :] >= self.sizes[:, None]
        self.low, self.high = _keys(np.where(beyond, 0, rows)), _keys(np.where(beyond, 2**32 - 1, rows))
        self.pairs = np.unique(_pairs(ids)[starts[self.sizes > 1]]) if self.least > 1 else None

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Benchmark words as numbers from 1, other words as 0."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _rows(ids: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` word numbers from each start on."""
    padded = np.concatenate((ids, np.zeros(window, dtype=np.int64)))
    return padded[starts[:, None] + np.arange(window)[None, :]]


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    width = rows.shape[1] * 4
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{width}").reshape(-1)


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Each word number joined with the next one."""
    following = np.concatenate((ids[1:], [0]))
    return ids << 32 | following


def search(queries: Queries, texts: Texts) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Words and matched words per text, and the longest matches as (text, item, item word, text word, words)."""
    words = texts.spans(WORD)
    n_words = words.per_text()
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    if not len(queries.low) or not len(words):
        return n_words, np.zeros(len(texts), dtype=np.int64), []
    owner = words.text_of()
    ids = queries.number(texts.hashes(words.starts, words.ends))
    begins = ids > 0
    last = len(ids) - 1
    if queries.pairs is not None:
        pairs = _pairs(ids)
        at = np.flatnonzero(begins)
        begins[at] = np.isin(pairs[at], queries.pairs, kind="sort")
    candidates = np.flatnonzero(begins)
    ends = candidates + queries.least - 1
    candidates = candidates[ends <= last]
    candidates = candidates[owner[candidates] == owner[candidates + queries.least - 1]]
    rows = _rows(ids, candidates, queries.window)
    inside = candidates[:, None] + np.arange(queries.window)[None, :] < words.first[owner[candidates] + 1][:, None]
    suffixes = _keys(np.where(inside, rows, 0))
    order = np.argsort(suffixes)  # the shard's suffix array
    ranked = suffixes[order]
    left, right = np.searchsorted(ranked, queries.low, "left"), np.searchsorted(ranked, queries.high, "right")
    found = np.maximum(right - left, 0)
    query = np.repeat(np.arange(len(found)), found)
    if not len(query):
        return n_words, np.zeros(len(texts), dtype=np.int64), []
    nth = np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)
    place = candidates[order[left[query] + nth]]
    size = queries.sizes[query]
    np.add.at(hit, place, 1)
    np.add.at(hit, place + size, -1)
    covered = (np.cumsum(hit)[:-1] > 0).astype(np.int64)
    return n_words, np.bincount(owner, covered, minlength=len(texts)).astype(np.int64), _longest(
        owner[place], queries.items[query], queries.places[query], place - words.first[owner[place]], size)


def _longest(text, item, item_word, text_word, size) -> list[tuple]:
    """Join the matches that continue each other by one word in both texts."""
    order = np.lexsort((text_word, text_word - item_word, item, text))
    text, item, item_word, text_word, size = (x[order] for x in (text, item, item_word, text_word, size))
    follows = np.zeros(len(text), dtype=bool)
    follows[1:] = ((text[1:] == text[:-1]) & (item[1:] == item[:-1])
                   & (text_word[1:] - text_word[:-1] == 1) & (item_word[1:] - item_word[:-1] == 1))
    first = np.flatnonzero(~follows)
    until = np.append(first[1:], len(text)) - 1
    return list(zip(text[first], item[first], item_word[first], text_word[first],
                    text_word[until] + size[until] - text_word[first]))


def _shared_queries(docs: DataFrame, benchmark: DataFrame, window: int, item: str, text: str) -> list:
    """The benchmark in broadcasts of bounded size, read one after the other."""
    spark, shared, ids, texts, size = docs.sparkSession, [], [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if row[1] and size + len(row[1]) > QUERY_BYTES and ids:
            shared.append(Shared(spark, Queries(ids, pa.array(texts, pa.string()), window)))
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    return [*shared, Shared(spark, Queries(ids, pa.array(texts, pa.string()), window))]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit``, sorted ``item_ids`` and the longest ``matches``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A benchmark text matches where ``window`` of its consecutive
    words stand in a document, or all its words if it has fewer. ``n_hit``
    counts the document's words inside any match. Null and empty texts have no
    words and match nothing; repeated rows each get their own result. Other
    columns are not read.
    """
    shared = _shared_queries(docs, benchmark, window, item, item_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part.load() for part in shared]
        for batch in blocks(batches, "text", SHARD_BYTES):
            texts = Texts.of(batch.column("text"), lower=True)
            hits, found = [], [[] for _ in range(batch.num_rows)]
            for queries in parts:
                n_words, n_hit, matches = search(queries, texts)
                hits.append(n_hit)
                for i, k, item_word, doc_word, size in matches:
                    found[i].append({"item_id": queries.item_ids[k], "item_word": item_word,
                                     "doc_word": doc_word, "n_words": size})
            if len(parts) > 1:  # matches of several parts may overlap
                hits = [np.array([_covered(m) for m in found], dtype=np.int64)]
            items = [sorted({m["item_id"] for m in own if m["item_id"] is not None}) for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n_words, pa.int64()), pa.array(hits[0], pa.int64()),
                 pa.array(items, pa.list_(pa.string())),
                 pa.array(found, pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int64()),
                                                     ("doc_word", pa.int64()), ("n_words", pa.int64())])))],
                names=["key", "n_words", "n_hit", "item_ids", "matches"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {chosen.schema['key'].dataType.simpleString()}, n_words bigint, n_hit bigint, item_ids array<string>"
    return chosen.mapInArrow(run, f"{schema}, matches {MATCHES}").withColumnRenamed("key", key)


def _covered(matches: list[dict]) -> int:
    """Words inside any of the matches of one document."""
    total = end = 0
    for start, size in sorted((m["doc_word"], m["n_words"]) for m in matches):
        total += max(0, start + size - max(start, end))
        end = max(end, start + size)
    return total


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, unchanged and with all their columns."""
    shared = _shared_queries(docs, benchmark, window, item, item_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part.load() for part in shared]
        for batch in blocks(batches, text, SHARD_BYTES):
            texts = Texts.of(batch.column(text), lower=True)
            clean = np.ones(batch.num_rows, dtype=bool)
            for queries in parts:
                clean &= search(queries, texts)[1] == 0
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
