"""Token ids in binary shard files with constant-time access by document key.

A shard file holds the ids of its documents end to end, then an index. A
minimal perfect hash sends each of its keys to a slot of its own; the slot has
the document's place and a fingerprint that tells foreign keys apart. Finding a
document takes a few bit tests and one range read, however large the shard.

Layout: ``payload | index | length of the index (8 bytes) | "TOKENSH1"``. The
index is an Arrow stream with one row.
"""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.llm.storage import locate, task_file
from meterbook.llm.text_arrays import mix
from meterbook.llm.tokens import shared_encoder

MAGIC = b"TOKENSH1"
#: Text of one shard file.
SHARD_BYTES = 24 << 20


def _digests(keys: list) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and a 32-bit fingerprint of each key's text."""
    raw = b"".join(hashlib.blake2b(str(k).encode(), digest_size=12).digest() for k in keys)
    table = np.frombuffer(raw, dtype=[("hash", "<u8"), ("print", "<u4")])
    return table["hash"].copy(), table["print"].copy()


class PerfectHash:
    """Sends n distinct hashes to the numbers 0 to n - 1.

    On each level the keys fall on twice as many bits; a key alone on its bit
    is placed there and the others go on to the next level. A key's number is
    the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        flags = np.unpackbits(bits)[: sum(sizes)]
        self._flags, self._rank = flags, np.cumsum(flags, dtype=np.int64) - flags

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, flags, left = [], [], hashes
        while len(left):
            at = cls._place(left, len(sizes), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            sizes.append(2 * len(left))
            flags.append(alone)
            left = left[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(flags)) if flags else np.zeros(0, np.uint8))

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(hashes + step) % np.uint64(size)).astype(np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1; a hash that was not in the set may get some number."""
        found, base = np.full(len(hashes), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            at = base + self._place(hashes[open_], level, size)
            hit = self._flags[at] == 1
            found[open_[hit]] = self._rank[at[hit]]
            base += size
        return found


def _first_places(keys: pa.Array) -> dict:
    """The place of each key's first document; null keys have none."""
    first: dict = {}
    for place, key in enumerate(keys.to_pylist()):
        if key is not None:
            first.setdefault(key, place)
    return first


def _index(keys: pa.Array, lengths: list[int], width: int) -> bytes:
    """The index of a shard; of repeated keys the first document is the one found, null keys are not."""
    first = _first_places(keys)
    hashes, prints = _digests(list(first))
    table = PerfectHash.build(hashes)
    slots = table.numbers(hashes)
    places, fingerprints = np.zeros(len(first), dtype="<i8"), np.zeros(len(first), dtype="<u4")
    places[slots], fingerprints[slots] = list(first.values()), prints
    starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    row = pa.RecordBatch.from_arrays(
        [pa.array([width]), pa.array([starts]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
         pa.array([table.sizes], pa.list_(pa.int64())), pa.array([table.bits.tobytes()], pa.binary()),
         pa.array([places.tobytes()], pa.binary()), pa.array([fingerprints.tobytes()], pa.binary())],
        names=["width", "starts", "keys", "sizes", "bits", "places", "fingerprints"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


class TokenShard:
    """One shard file, open for reading."""

    def __init__(self, uri: str):
        system, path = locate(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        length, magic = struct.unpack("<q8s", self._file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"not a token shard: {uri}")
        row = pa.ipc.open_stream(self._file.read_at(length, size - 16 - length)).read_next_batch()
        self.dtype = np.dtype(f"<u{row['width'][0].as_py()}")
        self.starts = row["starts"].flatten().to_numpy()
        self.keys = row["keys"].flatten()
        self._table = PerfectHash(row["sizes"][0].as_py(), np.frombuffer(row["bits"][0].as_py(), np.uint8))
        self._places = np.frombuffer(row["places"][0].as_py(), "<i8")
        self._prints = np.frombuffer(row["fingerprints"][0].as_py(), "<u4")

    def __len__(self) -> int:
        return len(self.starts) - 1

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at a place in the shard."""
        start, end = int(self.starts[place]), int(self.starts[place + 1])
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self.dtype)

    def find(self, keys: list) -> np.ndarray:
        """The place of each key's document, or -1 if the shard does not have it."""
        hashes, prints = _digests(keys)
        slots = self._table.numbers(hashes)
        places = np.full(len(keys), -1, dtype=np.int64)
        known = np.flatnonzero(slots >= 0)
        known = known[self._prints[slots[known]] == prints[known]]
        places[known] = self._places[slots[known]]
        return places

    def get(self, key) -> np.ndarray | None:
        """The ids of a key's document, or None if the shard does not have it."""
        place = int(self.find([key])[0])
        return self.document(place) if place >= 0 else None

    def close(self) -> None:
        self._file.close()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Encode the texts and write shard files below ``path``, in ascending key order.

    ``tokenizer`` is a tokenizer's JSON definition. ``end_id`` follows every
    document, also an empty or null text, so each takes at least one id. Rows
    with a null key come first. ``path/shards`` lists the files; what a failed
    task leaves is not in it. Other columns are not read.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    definition = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths = [], []
        system, folder = locate(path)
        name = task_file("tokens")
        system.create_dir(folder, recursive=True)
        with shared_encoder(definition.value) as encoder, system.open_output_stream(f"{folder}/{name}") as file:
            end = np.array([end_id], dtype=encoder.dtype).tobytes()
            for batch in batches:
                keys.append(batch.column("key"))
                for value in batch.column("text"):
                    ids = encoder.encode(value.as_py()) + end
                    lengths.append(len(ids) // encoder.dtype.itemsize)
                    file.write(ids)
            if keys:
                index = _index(pa.concat_arrays(keys), lengths, encoder.dtype.itemsize)
                file.write(index + struct.pack("<q8s", len(index), MAGIC))
        if keys:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([name.split("-")[1]]).cast(pa.int64()), "file": [name],
                                              "documents": [len(lengths)], "ids": [sum(lengths)]})

    parts = max(1, math.ceil(total / shard_bytes))
    ordered = chosen.repartitionByRange(parts, "key").sortWithinPartitions("key")
    files = ordered.mapInArrow(write, "shard bigint, file string, documents bigint, ids bigint")
    files.write.parquet(f"{path}/shards")


def read_shard_list(spark: SparkSession, path: str) -> DataFrame:
    """The shard files in order, with the number of ids in the shards before each."""
    files = spark.read.parquet(f"{path}/shards")
    return files.withColumn("before", F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))


def checksums(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """Every document as its shard file has it: key, start among all ids, ``n_tokens`` and ``ids_crc32``.

    Documents are found by key through the shard's index. Only those that it can't
    find, the later ones of a repeated key and those of null keys, are read by place.
    The checksum is over the ids as unsigned little-endian 32-bit integers,
    whatever width the file stores.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard(f"{path}/{row['file']}")
            first, places = _first_places(shard.keys), np.arange(len(shard))
            found = shard.find(list(first))
            if (found < 0).any():
                raise ValueError(f"the index does not find all keys: {path}/{row['file']}")
            places[list(first.values())] = found
            sums = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in places]
            yield pa.RecordBatch.from_arrays(
                [shard.keys, pa.array(shard.starts[places] + row["before"]), pa.array(np.diff(shard.starts)[places]),
                 pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])
            shard.close()

    files = read_shard_list(spark, path)
    spread = files.repartition(max(1, files.count()), "shard")
    return spread.mapInArrow(read, f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
