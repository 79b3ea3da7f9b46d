"""Packing documents into sequences of fixed length with a grouping genetic algorithm.

Token ids stay with the texts; only lengths are packed. A piece that fills a
sequence is one by itself. The shorter pieces are dealt
into regions of bounded size, and several islands evolve packings of each. A
crossover copies whole full sequences from one packing into another, drops the
sequences that now hold a piece twice and puts the displaced pieces where they
fit best. Between epochs the best packing of each island moves to the next one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.tokens import shared_encoder

#: Pieces that are packed together; more pieces make more regions.
REGION_PIECES = 16384
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 6, 4


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """One row per piece: key, ``piece``, ``start``, ``length`` and ``ids_crc32`` of its ids.

    A document is its ids and ``end_id``; a null text counts as empty. One of
    more than ``capacity`` ids is cut so that only the first piece is shorter.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_encoder(definition.value) as encoder:
            end = np.array([end_id], dtype=encoder.dtype).tobytes()
            for batch in batches:
                rows = []
                for place, value in enumerate(batch.column("text")):
                    ids = np.frombuffer(encoder.encode(value.as_py()) + end, dtype=encoder.dtype).astype("<u4")
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start) % capacity or capacity
                        rows.append((place, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                        start, piece = start + length, piece + 1
                place, piece, start, length, checksum = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(place)), "piece": piece.astype(np.int32), "start": start,
                    "length": length, "ids_crc32": checksum})

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, items: np.ndarray, packing: np.ndarray, room: np.ndarray, capacity: int) -> None:
    """Put the items, in their order, into the fullest bins that take them; ``packing`` gets their bins.

    ``room`` has the free room of every bin, used or not. Bins of equal room
    stand in one list, and the set bits of a number tell which lists have any.
    """
    lists: dict[int, list[int]] = {}
    for b in np.flatnonzero(room < capacity):
        lists.setdefault(int(room[b]), []).append(int(b))
    empty = iter(np.flatnonzero(room == capacity).tolist())
    some = sum(1 << r for r in lists if r)
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        wide = some >> size
        if wide:
            free = size + (wide & -wide).bit_length() - 1
            b = lists[free].pop()
            if not lists[free]:
                some ^= 1 << free
        else:
            free, b = capacity, next(empty)
        packing[item] = b
        if free > size:
            lists.setdefault(free - size, []).append(b)
            some |= 1 << (free - size)


def _rooms(sizes: np.ndarray, packing: np.ndarray, capacity: int) -> np.ndarray:
    return capacity - np.bincount(packing[packing >= 0], sizes[packing >= 0], minlength=len(sizes)).astype(np.int64)


def crossover(sizes: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``base`` with about half of the donor's full bins injected and the displaced items put back."""
    full = (_rooms(sizes, donor, capacity) == 0) & (rng.random(len(sizes)) < 0.5)
    injected = full[donor]
    broken = np.zeros(len(sizes), dtype=bool)
    broken[base[injected]] = True
    child = np.where(broken[base], -1, base)
    unused = np.flatnonzero(_rooms(sizes, child, capacity) == capacity)
    _, groups = np.unique(donor[injected], return_inverse=True)
    child[injected] = unused[groups]
    displaced = np.flatnonzero(child < 0)
    displaced = displaced[np.argsort(-sizes[displaced], kind="stable")]
    best_fit(sizes, displaced, child, _rooms(sizes, child, capacity), capacity)
    return child


def fitness(sizes: np.ndarray, packing: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of as many, those with some full and some nearly empty."""
    used = capacity - _rooms(sizes, packing, capacity)
    return -int((used > 0).sum()), float((used.astype(np.float64) ** 2).sum())


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations, from the given ones and newly made ones."""
    rng = np.random.default_rng(seed)
    population = list(elites)
    while len(population) < POPULATION:
        noise = rng.random(len(sizes)) * capacity * 0.02 * len(population)
        packing = np.full(len(sizes), -1, dtype=np.int64)
        best_fit(sizes, np.argsort(-(sizes + noise), kind="stable"), packing,
                 np.full(len(sizes), capacity, dtype=np.int64), capacity)
        population.append(packing)
    score = lambda packing: fitness(sizes, packing, capacity)
    for _ in range(GENERATIONS):
        population.sort(key=score, reverse=True)
        donor = int(rng.integers(1, len(population)))
        population[-1] = crossover(sizes, population[0], population[donor], capacity, rng)
    return max(population, key=score)


def pack(pieces: DataFrame, path: str, capacity: int = 1024) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity``.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its columns
    stay. Working tables go below ``path``. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    pieces.write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    fields = pieces.columns
    full, short = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    regions = max(1, math.ceil(short.count() / REGION_PIECES))
    dealt = short.select(F.pmod(F.xxhash64(*fields), F.lit(regions)).alias("region"), F.struct(*fields).alias("row"))
    gathered = dealt.groupBy("region").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    gathered.write.parquet(f"{path}/regions")
    gathered = spark.read.parquet(f"{path}/regions")

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes = np.array(row["sizes"], dtype=np.int64)
            elites = [np.frombuffer(e, dtype="<i4").astype(np.int64) for e in row["elites"] or []]
            best = evolve(sizes, elites, capacity, row["region"] * ISLANDS + row["island"] + len(elites))
            bins, waste = fitness(sizes, best, capacity)
            yield pa.RecordBatch.from_pydict({
                "region": [row["region"]], "island": pa.array([row["island"]], pa.int32()), "bins": [-bins],
                "spread": [waste], "packing": pa.array([best.astype("<i4").tobytes()], pa.binary())})

    islands = gathered.select("region", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                              F.transform("rows", lambda r: r["length"]).alias("sizes"))
    tasks = min(regions * ISLANDS, max(spark.sparkContext.defaultParallelism, regions))
    best = None
    for k in range(EPOCHS):
        if best is None:
            start = islands.withColumn("elites", F.lit(None).cast("array<binary>"))
        else:  # each island goes on from its own best packing and that of the island before it
            moves = best.select("region", "packing", F.explode(F.array(
                "island", ((F.col("island") + 1) % ISLANDS).cast("int"))).alias("island"))
            arrived = moves.groupBy("region", "island").agg(F.sort_array(F.collect_list("packing")).alias("elites"))
            start = islands.join(arrived, ["region", "island"])
        done = start.repartition(tasks, "region", "island").mapInArrow(
            epoch, "region bigint, island int, bins bigint, spread double, packing binary")
        done.write.parquet(f"{path}/epoch-{k}")
        best = spark.read.parquet(f"{path}/epoch-{k}")

    order = F.struct(-F.col("bins"), "spread", -F.col("island"))
    chosen = best.groupBy("region").agg(F.max_by("packing", order).alias("packing"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = batch.column("rows").slice(k, 1).flatten()
                sizes = rows.field("length").to_numpy(zero_copy_only=False)
                packing = np.frombuffer(batch.column("packing")[k].as_py(), dtype="<i4").astype(np.int64)
                order = np.argsort(packing, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                first = np.concatenate(([True], np.diff(packing[order]) > 0))
                offset = np.zeros(len(sizes), dtype=np.int64)
                offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.field(f) for f in fields), pa.array(packing + (batch.column("region")[k].as_py() << 32)),
                     pa.array(offset)], names=[*fields, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    packed = gathered.join(chosen, "region").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(alone)
