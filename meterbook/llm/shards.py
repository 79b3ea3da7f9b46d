"""Writing a corpus as evenly filled shards in one global random order.

A two-pass external shuffle. The first pass scatters the records uniformly into
buckets that fit in memory, by a seeded hash of their key. The second puts each
bucket in random order (Spark's ``shuffle`` of an array is a Fisher-Yates
shuffle) and writes it. A record's place in the whole order is the number of
records in earlier buckets plus its place in its own; equal stretches of that
order are the shards, so their record counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text of one bucket, which a task holds in memory while it shuffles it.
BUCKET_BYTES = 8 << 20


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, key: str = "doc_id",
                 text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the records in random order below ``path``, in folders ``shard=0`` and on.

    Files hold the records' columns in a struct ``record``, so no column name
    can clash, and ``slot``, the record's place in its shard from 0 without
    gaps. Null keys and texts, repeated rows and texts of any length are
    records like any other; a table without rows gives no shards. The same
    seed, key values and number of Spark partitions give the same order.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    total = docs.agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).first()
    rows = total["rows"]
    buckets = max(shards, math.ceil((total["bytes"] or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).alias("bucket")

    counts = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("n"))
    before = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))

    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    ordered = F.sort_array(F.collect_list(F.struct(F.col("key"), F.col("record"))))
    shuffled = (
        docs.select(bucket, F.col(key).alias("key"), record)
        .groupBy("bucket").agg(F.shuffle(ordered, F.lit(seed)).alias("records"))
        .join(before, "bucket")
        .select("before", F.posexplode("records").alias("pos", "item"))
    )
    place = F.col("before") + F.col("pos")
    shard = F.expr(f"(before + pos) * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    (
        shuffled.select(shard.cast("int").alias("shard"), place.alias("place"), F.col("item.record").alias("record"))
        .select("shard", (F.col("place") - first).alias("slot"), "record")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The written records as (shard, slot, record); ``docs`` gives the records' columns."""
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema.fields)
    return spark.read.schema(f"slot bigint, record struct<{fields}>, shard int").parquet(path)
