"""Bloom filters of 64-bit hashes, for choosing rows where they are read.

A table of hashes becomes a few bits for each, which every task gets. Rows that
belong to the table always pass; so does about one in a hundred of the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import mix

BITS_PER_HASH = 12
#: Each hash sets its bits in one part of the filter; parts are built in parallel.
PART_BITS = 18


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    """The three bits of each hash within its part."""
    mixed = mix(hashes.view(np.uint64))
    return [((mixed >> np.uint64(shift)) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64) for shift in (0, 20, 40)]


def hash_filter(hashes: DataFrame) -> Broadcast:
    """The filter of a table with one column of hashes, for ``may_hold``."""
    parts = max(1, math.ceil(hashes.count() * BITS_PER_HASH / (1 << PART_BITS)))

    def build(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, dtype=bool)
        for places in _places(table["hash"].to_numpy()):
            bits[places] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    numbered = hashes.toDF("hash").withColumn("part", F.pmod("hash", F.lit(parts)).cast("int"))
    built = numbered.groupBy("part").applyInArrow(build, "part int, bits binary").collect()
    bits = np.zeros((parts, (1 << PART_BITS) // 8), dtype=np.uint8)
    for row in built:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash passes the filter."""
    part, passes = hashes % len(bits), np.ones(len(hashes), dtype=bool)
    for places in _places(hashes):
        passes &= (bits[part, places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
    return passes
