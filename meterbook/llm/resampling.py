"""Choosing documents that look like a target corpus.

Words and word pairs are counted in hashed buckets, over all documents and over
the target. A document's weight is the mean gain of its features' buckets. Random
noise on the weights turns taking the highest scores into drawing without
replacement in proportion to the weights. The scores are ordered by a distributed
radix sort, which gives every document its exact rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import Spans, Texts, blocks, byte_table, sums_per_text

WORD_BYTES = byte_table((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF))
#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Bits of a sort key that one pass orders by, and bits of the number of rows that one task orders at once.
DIGIT_BITS, BLOCK_BITS = 11, 15
#: Longest word whose checksum is worked out together with the others'.
SHORT_WORD = 32


def _crc_table() -> np.ndarray:
    """What each byte value does to a CRC-32 (the reversed polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def checksums(texts: Texts, words: Spans, before: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, each continuing the checksum in ``before``."""
    sizes = words.ends - words.starts
    order = np.argsort(-np.minimum(sizes, SHORT_WORD + 1).astype(np.int16), kind="stable")
    n_long = int((sizes > SHORT_WORD).sum())
    state, starts = ~before[order], words.starts[order]
    counts = np.bincount(np.minimum(sizes, SHORT_WORD + 1), minlength=SHORT_WORD + 2)
    active = len(words) - np.cumsum(counts)  # words longer than 0, 1, 2 ... bytes
    for k in range(SHORT_WORD):
        at = slice(n_long, int(active[k]))
        if active[k] <= n_long:
            break
        state[at] = CRC[(state[at] ^ texts.data[starts[at] + k]) & 0xFF] ^ (state[at] >> np.uint32(8))
    found = np.empty(len(words), dtype=np.uint32)
    found[order] = ~state
    for i in order[:n_long].tolist():
        found[i] = zlib.crc32(texts.data[words.starts[i] : words.ends[i]], int(before[i]))
    return found


def features(texts: Texts, buckets: int) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """The words of lower-cased texts, the buckets of words and of word pairs, and which word begins each pair."""
    words = texts.spans(WORD_BYTES)
    single = checksums(texts, words, np.zeros(len(words), dtype=np.uint32))
    owner = words.text_of()
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = CRC[(~single[pairs] ^ np.uint32(ord(" "))) & 0xFF] ^ (~single[pairs] >> np.uint32(8))
    second = Spans(words.starts[pairs + 1], words.ends[pairs + 1], words.first)
    return words, single % buckets, checksums(texts, second, ~spaced) % buckets, pairs


def count_buckets(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many words and word pairs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in blocks(batches, "text"):
            _, single, double, _ = features(Texts.of(batch.column("text"), lower=True), buckets)
            counts += np.bincount(single, minlength=buckets) + np.bincount(double, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": counts[filled]})

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    counts = [0] * buckets
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Per bucket, 1000 times the log of its share in the target over its share in the source, rounded down."""
    size, n_source, n_target = len(source), sum(source), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (n_source + size) / ((s + 1) * (n_target + size))))
            for s, t in zip(source, target)]


def weigh(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its key, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""
    table = np.array(gains, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words, single, double, pairs = features(Texts.of(batch.column("text"), lower=True), len(table))
            total = table[single]
            total[pairs] += table[double]
            n_words = words.per_text().astype(np.int64)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = sums_per_text(total, words.first) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_pydict(
                {"key": batch.column("key"), "n_words": n_words, "n_features": n_features, "weight": weight})

    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = f"key {chosen.schema['key'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def add_noise(weighed: DataFrame, seed: int, key: str = "doc_id") -> DataFrame:
    """Column ``score``: the weight plus Gumbel noise that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def rank_by_score(spark: SparkSession, rows: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """The rows with their ``rank`` from 1 on by descending score, equal scores by ascending key, null keys last.

    A radix sort from the least significant digit on. Each pass counts the
    digits of every block of rows, adds the counts up over digits and blocks,
    and so knows the place of every row; blocks are ordered apart, in tasks of
    a fixed size. A pass reads the table that the one before it wrote below
    ``path``. Digits that are the same in all rows need no pass.
    """
    sign = -(2**63)
    low = F.coalesce(F.col(f"`{key}`").cast("bigint").bitwiseXOR(F.lit(sign)), F.lit(-1))
    rows.withColumns({"_low": low, "_place": F.monotonically_increasing_id()}).write.parquet(f"{path}/pass-0")
    table = spark.read.parquet(f"{path}/pass-0")
    span = table.agg(F.count("*").alias("n"), F.max("score").alias("top"), F.min("score").alias("least"),
                     F.bit_or("_low").alias("any"), F.bit_and("_low").alias("all")).first()
    if not span["n"]:
        return rows.withColumn("rank", F.lit(None).cast("bigint")).limit(0)
    n_blocks = (span["n"] >> BLOCK_BITS) + 1
    table = table.withColumns({"_high": F.lit(span["top"]) - F.col("score"), "_block": F.col("_place") % n_blocks})
    varying = {"_low": span["any"] ^ span["all"], "_high": (1 << (span["top"] - span["least"]).bit_length()) - 1}
    digits = [(name, shift) for name in ("_low", "_high") for shift in range(0, 64, DIGIT_BITS)
              if (varying[name] >> shift) & ((1 << min(DIGIT_BITS, 64 - shift)) - 1)]
    for k, (name, shift) in enumerate(digits, 1):
        digit = F.shiftrightunsigned(name, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        _place_by_digit(table.withColumn("_digit", digit)).write.parquet(f"{path}/pass-{k}")
        table = spark.read.parquet(f"{path}/pass-{k}").withColumn("_block", F.shiftright("_place", BLOCK_BITS))
    if not digits:  # all rows are alike
        table = _place_by_digit(table.withColumn("_digit", F.lit(0)))
    return table.select(*(F.col(f"`{name}`") for name in rows.columns), (F.col("_place") + 1).alias("rank"))


def _place_by_digit(table: DataFrame) -> DataFrame:
    """Give every row its place among all rows by ``_digit``; equal digits keep their order."""
    table = table.withColumn("_block", F.col("_block").cast("bigint"))
    counts = table.groupBy("_block", "_digit").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_total"))  # a row per digit, of which there are few
    bases = totals.select(F.col("_digit").alias("_of"), (F.sum("_total").over(Window.orderBy("_digit")) - F.col("_total")).alias("_base"))
    earlier = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
    offsets = counts.withColumn("_earlier", earlier).join(bases, F.col("_digit") == F.col("_of")).select(
        F.col("_block").alias("_in"), F.col("_of"), (F.col("_base") + F.col("_earlier")).alias("_offset"))
    kept = table.drop("_digit").columns

    def place(rows: pa.Table, starts: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.argsort(rows.column("_place").to_numpy(), kind="stable")))
        digit = rows.column("_digit").to_numpy().astype(np.uint16)
        order = np.argsort(digit, kind="stable")  # a counting sort for 16-bit numbers
        sorted_digits = digit[order]
        first = np.zeros(1 << DIGIT_BITS, dtype=np.int64)
        first[starts.column("_of").to_numpy()] = starts.column("_offset").to_numpy()
        within = np.arange(len(order)) - np.searchsorted(sorted_digits, sorted_digits)
        rows = rows.take(pa.array(order)).select(kept)
        at = rows.schema.get_field_index("_place")
        return rows.set_column(at, "_place", pa.array(first[sorted_digits] + within))

    return table.groupBy("_block").cogroup(offsets.groupBy("_in")).applyInArrow(place, table.select(kept).schema)


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, path: str, percent: int = 25, min_words: int = 20,
             seed: int = 7, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``n_features``, ``weight``, ``score`` and its ``rank`` among those drawn, else null.

    ``percent`` of the documents with at least ``min_words`` words is drawn. Keys
    are whole numbers. A null text has no words, so its weight is 0 and it is
    never drawn; a null key is drawn after equal scores with keys. Repeated rows
    are drawn each for itself. An empty target makes no document likelier than
    its length and noise do; an empty table gives an empty result. Working
    tables go below ``path``.
    """
    gains = bucket_gains(count_buckets(docs, text, buckets), count_buckets(target, text, buckets))
    add_noise(weigh(docs, gains, key, text), seed, key).write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    fit = F.col("n_words") >= min_words
    ranked = rank_by_score(spark, scored.where(fit), f"{path}/order", key)
    n_drawn = percent * scored.where(fit).count() // 100
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank"))
    unfit = scored.where(~fit).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.withColumn("rank", rank).unionByName(unfit).drop("n_words")
