"""Similarity join of documents by the Jaccard index of their word shingles.

The join is exact and works in four steps.

1. Of equal texts one is compared, for all of them.
2. A text can only link to another if most of its shingles occur elsewhere.
   Shingle hashes are packed into blocks per hash range, the ranges are compared
   in parallel, and only texts with enough shared shingles go on.
3. Texts with equal sets count as one. The others fall into families: in any
   one order of all shingles, two linked sets share one of their first shingles,
   so connecting the sets that do leaves no link between families. Rare shingles
   come first, by exact counts, so that passages which many texts quote don't join
   their families, however many texts there are.
4. Within a family a token-group matrix finds the links. Similar sets form
   groups, and the matrix has the union of each group's shingles. How many of a
   set's shingles the union holds bounds its overlap with every member, so only
   groups over the bound are opened and compared set by set.

Texts are chosen where they are read, by filters of hashes, and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.components import components
from meterbook.llm.hash_filter import hash_filter, may_hold
from meterbook.llm.text_arrays import NOT_SPACE, Texts, blocks, mix, windows
from meterbook.sources.tables import new_work_dir, remove_work_dir

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
PERCENT = 75
#: Text whose shingles travel as one block, and text per hash range.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
#: Sets that one task compares; larger families are compared two slices at a time.
SLICE_SETS = 2048
#: Shingles that stand in more sets than this count as equally common.
MOST_COUNTED = 2**16 - 1


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; fewer words are one shingle, no words none."""
    sets = []
    for batch in blocks([pa.RecordBatch.from_arrays([column], names=["text"])], "text"):
        texts = Texts.of(batch.column("text"), lower=True)
        words = texts.spans(NOT_SPACE)
        hashes = texts.hashes(words.starts, words.ends)
        shingles = windows(hashes, SHINGLE_WORDS)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                own = np.sort(shingles[start : end - SHINGLE_WORDS + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            else:
                sets.append(windows(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def _may_lack(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles a linked set can lack."""
    return size - -(-size * percent // 100)


def _asked(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's smallest shingles are looked for elsewhere: 2/5, or more if linked sets can lack those."""
    return np.minimum(size, np.maximum(_may_lack(size, percent) + 1, -(-size * 2 // 5)))


def _least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each size, the fewest of the shingles asked for that a set has in common with any linked set.

    Of the shingles that two sets share, each set asks for the smallest. It misses
    at most as many as it has shingles that the other one lacks.
    """
    distinct, place = np.unique(sizes, return_inverse=True)
    least = np.zeros(len(distinct), dtype=np.int64)
    for i, size in enumerate(distinct.tolist()):
        if size:
            other = np.arange(-(-size * percent // 100), size * 100 // percent + 1)
            common = -(-percent * (size + other) // (100 + percent))
            linked = common <= np.minimum(size, other)
            found = np.minimum(_asked(np.int64(size), percent) - size, _asked(other, percent) - other) + common
            least[i] = found[linked].min()
    return least[place]


def _chosen(batches: Iterator[pa.RecordBatch], filters: dict) -> Iterator[pa.RecordBatch]:
    """The rows whose hashes pass the filter of each column."""
    for batch in batches:
        passes = [may_hold(bits.value, batch.column(name).to_numpy()) for name, bits in filters.items()]
        chosen = np.logical_and.reduce(passes)
        if chosen.any():
            yield batch if chosen.all() else batch.filter(pa.array(chosen))


def _requests(number: int, sets: list[np.ndarray], about: pa.RecordBatch, ranges: int) -> pa.RecordBatch:
    """One block's shingle hashes and whose they are, in one row per hash range; the first row tells about the block."""
    keys = mix(np.concatenate(sets))
    order = np.argsort(keys)
    keys, owner = keys[order], np.repeat(np.arange(len(sets), dtype="<u4"), [len(s) for s in sets])[order]
    edges = np.searchsorted(keys, np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges))
    edges = np.append(edges, len(keys))
    packed = np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, 2:]  # the top 48 bits
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, about.schema) as writer:
        writer.write_batch(about)
    spans = [(r, a, b) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a or r == 0]
    return pa.RecordBatch.from_arrays([
        pa.array([r for r, _, _ in spans], pa.int32()),
        pa.array([number] * len(spans), pa.int64()),
        pa.array([packed[a:b].tobytes() for _, a, b in spans], pa.binary()),
        pa.array([owner[a:b].tobytes() for _, a, b in spans], pa.binary()),
        pa.array([sink.getvalue().to_pybytes() if r == 0 else None for r, _, _ in spans], pa.binary()),
    ], names=["range", "block", "keys", "owners", "about"])


_REQUESTS = "range int, block bigint, keys binary, owners binary, about binary"


def _share_requests(texts: DataFrame, filters: dict, ranges: int, percent: int) -> DataFrame:
    """The smallest of each text's shingle hashes, in one row per block of texts and hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(_chosen(batches, filters), "text", BLOCK_BYTES):
            sets = shingle_sets(batch.column("text"))
            size = np.array([len(s) for s in sets], dtype=np.int64)
            about = pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), pa.array(_least_shared(size, percent))],
                names=["id", "size", "need"])
            yield _requests(number, [s[:n] for s, n in zip(sets, _asked(size, percent))], about, ranges)
            number += 1

    return texts.select("id", "row", "text").mapInArrow(run, _REQUESTS)


def _unpack(packed: np.ndarray) -> np.ndarray:
    """Hashes from their top 48 bits."""
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, 2:] = packed
    return wide.view("<u8").reshape(-1)


def _count_shared(counted: bool):
    """For each block of one hash range, the owners of the hashes that stand in another place, too.

    If ``counted``, also these hashes and in how many places they stand.
    """

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_py(), np.uint8).reshape(-1, 6) for k in table["keys"]]
        ends = np.cumsum([len(p) for p in parts])
        keys = _unpack(np.concatenate(parts))
        order = np.argsort(keys)
        new = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))) if len(keys) else order
        times = np.diff(np.append(new, len(keys)))
        count = np.empty(len(keys), dtype="<u2")
        count[order] = np.repeat(np.minimum(times, MOST_COUNTED), times)
        found = {"owners": [], "keys": [], "counts": []}
        for owners, part, end in zip(table["owners"], parts, ends):
            own = count[end - len(part) : end]
            found["owners"].append(np.frombuffer(owners.as_py(), "<u4")[own > 1].tobytes())
            if counted:
                found["keys"].append(part[own > 1].tobytes())
                found["counts"].append(own[own > 1].tobytes())
        return pa.table({"block": table["block"], "about": table["about"]}
                        | {name: pa.array(values, pa.binary()) for name, values in found.items() if values})

    return run


def _about(table: pa.Table) -> pa.RecordBatch:
    return pa.ipc.open_stream(next(a.as_py() for a in table["about"] if a.is_valid)).read_next_batch()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _select_candidates(table: pa.Table) -> pa.Table:
    """The texts of one block with the sizes of their sets and whether enough shingles are shared."""
    texts = _about(table)
    shared = np.bincount(_joined(table["owners"], "<u4"), minlength=texts.num_rows)
    size, need = texts.column("size").to_numpy(), texts.column("need").to_numpy()
    return pa.table({"id": texts.column("id"), "n_shingles": size, "candidate": (shared >= need) & (size > 0)})


def _sets_of(texts: DataFrame, filters: dict) -> DataFrame:
    """The texts' sets: the text's id, an id equal for equal sets, and the packed hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(_chosen(batches, filters), "text"):
            sets = shingle_sets(batch.column("text"))
            ids = [int(mix(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))).reshape(1))[0]) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(ids, dtype=np.uint64).view(np.int64)),
                 pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())], names=["id", "set", "hashes"])

    return texts.select("id", "row", "text").mapInArrow(run, "id bigint, set bigint, hashes binary").where(
        F.length("hashes") > 0)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, set) for the first shingles of each set, rare ones first; two linked sets have one in common.

    Shingles of a single set are the first of all. They connect nothing and are left out.
    """
    total = sets.agg(F.sum(F.length("hashes"))).first()[0] or 0
    ranges = max(1, math.ceil(total / RANGE_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "hashes", BLOCK_BYTES):
            own = [np.frombuffer(h.as_py(), "<u8") for h in batch.column("hashes")]
            about = pa.RecordBatch.from_arrays(
                [batch.column("set"), pa.array([len(s) for s in own], pa.int64())], names=["set", "size"])
            yield _requests(number, own, about, ranges)
            number += 1

    def choose(table: pa.Table) -> pa.Table:
        about, owners = _about(table), _joined(table["owners"], "<u4")
        keys, counts = _unpack(_joined(table["keys"], np.uint8).reshape(-1, 6)), _joined(table["counts"], "<u2")
        size = about.column("size").to_numpy()
        shared = np.bincount(owners, minlength=len(size))
        order = np.lexsort((keys, counts, owners))
        place = np.arange(len(keys)) + np.repeat(size - np.cumsum(shared), shared)  # among all shingles of its set
        first = order[place <= np.repeat(_may_lack(size, percent), shared)]
        return pa.table({"shingle": keys[first].view("<i8"), "set": about.column("set").to_numpy()[owners[first]]})

    counted = sets.select("set", "hashes").mapInArrow(ask, _REQUESTS).groupBy("range").applyInArrow(
        _count_shared(True), "block bigint, about binary, owners binary, keys binary, counts binary")
    return counted.groupBy("block").applyInArrow(choose, "shingle bigint, set bigint")


def _sizes_of(docs: DataFrame) -> DataFrame:
    """The documents' keys and the sizes of their sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sizes = [len(s) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64())], names=["key", "n_shingles"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, n_shingles bigint")


class TokenGroups:
    """Sets in groups of similar ones, with the union of the shingles of each group."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        _, self.group = np.unique(np.array([s[0] for s in sets]), return_inverse=True)
        tokens = np.concatenate(sets)
        groups = np.repeat(self.group, self.sizes)
        order = np.lexsort((groups, tokens))
        tokens, groups = tokens[order], groups[order]
        new = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])))
        self.tokens, self.groups = tokens[new], groups[new]

    def overlaps(self, query: np.ndarray) -> np.ndarray:
        """How many of the query's shingles the union of each group has."""
        left, right = np.searchsorted(self.tokens, query, "left"), np.searchsorted(self.tokens, query, "right")
        count = right - left
        at = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.groups[at], minlength=self.group.max() + 1)

    def links(self) -> np.ndarray:
        """For each set the first of the sets that links connect it with."""
        root = np.arange(len(self.sets))
        for q, query in enumerate(self.sets):
            opened = self.overlaps(query) >= -(-len(query) * self.percent // 100)
            # Earlier sets were compared with this one before; what is connected needs no comparison.
            members = q + 1 + np.flatnonzero(opened[self.group[q + 1 :]] & (root[q + 1 :] != root[q]))
            members = members[100 * np.minimum(self.sizes[members], len(query))
                              >= self.percent * np.maximum(self.sizes[members], len(query))]
            if not len(members):
                continue
            tokens = np.concatenate([self.sets[m] for m in members])
            at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
            ends = np.cumsum(self.sizes[members])
            common = np.add.reduceat((query[at] == tokens).astype(np.int64), ends - self.sizes[members])
            linked = 100 * common >= self.percent * (len(query) + self.sizes[members] - common)
            if linked.any():
                joined = np.unique(np.append(root[members[linked]], root[q]))
                root[np.isin(root, joined)] = joined[0]
        return root


def _linked_sets(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets that connect exactly the linked ones.

    ``families`` has the set as ``node``, the ``id`` of one text that has it, and the family as ``component``.
    """
    sized = families.groupBy("component").agg(F.count("*").alias("size")).where("size > 1").select(
        "component", F.ceil(F.col("size") / SLICE_SETS).cast("int").alias("slices"))
    rows = families.count()
    cells = max(1, math.ceil(rows / SLICE_SETS))
    placed = families.join(sized, "component").withColumn("slice", F.pmod(F.xxhash64("node"), "slices").cast("int"))
    others = F.when(F.col("slices") > 1, F.expr("filter(sequence(0, slices - 1), x -> x <> slice)")).otherwise(
        F.array(F.lit(0)))
    family = F.when(F.col("slices") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(cells)))
    placed = placed.select("id", family.alias("family"), "slice", "slices",
                           F.explode(others).alias("other"))
    pairs = placed.select("id", "family", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"),
                          (F.col("slices") > 1).alias("large"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        matrix = TokenGroups([np.frombuffer(h.as_py(), "<u8") for h in table["hashes"]], percent)
        ids = table["set"].to_numpy()
        return pa.table({"a": ids, "b": ids[matrix.links()]})

    return pairs.join(sets, "id").groupBy("family", "i", "j", "large").applyInArrow(
        compare, "a bigint, b bigint")


def group_similar(docs: DataFrame, path: str, percent: int = PERCENT, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two documents link when their sets of five-word shingles have a Jaccard
    index of ``percent`` / 100 or more. A document without words, or with a null
    text, has no shingles and links to nothing. Rows with the same key are one
    document with the links of all of them; a null key stays null. Other
    columns are not read. Working tables go below ``path``.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = chosen.where("key is not null").select(
        "key", "text", F.xxhash64("text").alias("id"), F.xxhash64("key", "text").alias("row"))
    texts.select("key", "id", "row", F.octet_length("text").alias("bytes")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy("id").agg(F.min("key").alias("first"), F.min("row").alias("row"), F.max("bytes").alias("bytes")
                           ).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    total = copies.agg(F.sum("bytes")).first()[0] or 0

    filters = {"row": hash_filter(copies.select("row"))}
    requests = _share_requests(texts, filters, max(1, math.ceil(total / RANGE_BYTES)), percent)
    counted = requests.groupBy("range").applyInArrow(_count_shared(False), "block bigint, about binary, owners binary")
    counted.groupBy("block").applyInArrow(
        _select_candidates, "id bigint, n_shingles bigint, candidate boolean").write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")

    filters["id"] = hash_filter(measured.where("candidate").select("id"))
    _sets_of(texts, filters).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    _rarest_shingles(sets, percent).write.parquet(f"{path}/shingles")
    shingles = spark.read.parquet(f"{path}/shingles")
    stars = shingles.groupBy("shingle").agg(F.min("set").alias("b"))
    families = components(shingles.join(stars, "shingle").select(F.col("set").alias("a"), "b").distinct(),
                          f"{path}/families")
    one_text = sets.groupBy(F.col("set").alias("node")).agg(F.min("id").alias("id"))
    families.join(one_text, "node").write.parquet(f"{path}/placed")
    # Written, so that the comparison runs once however often its links are read.
    _linked_sets(sets, spark.read.parquet(f"{path}/placed"), percent).write.parquet(f"{path}/edges")
    linked = components(spark.read.parquet(f"{path}/edges"), f"{path}/links")

    of_set = sets.select("id", F.col("set").alias("node")).distinct().join(linked, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component"))
    names = of_set.join(copies, "id").groupBy("component").agg(F.min("first").alias("name"))
    of_text = of_set.join(names, "component").select("id", "name")
    sizes = measured.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    named = copies.select("id", "first").join(sizes, "id").join(of_text, "id", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("name", "first")).alias("name"))
    rows.join(named, "id").select("key", "n_shingles", "name").write.parquet(f"{path}/documents")
    found = spark.read.parquet(f"{path}/documents")
    of_key = found.groupBy("key").agg(F.min("name").alias("component_id"))
    nameless = _sizes_of(chosen.where("key is null"))
    return found.join(of_key, "key").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")).union(
        nameless.select("key", "n_shingles", "key"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that have the smallest key of their group, unchanged; null keys stay.

    The working tables of the join go once the keys to drop are written.
    """
    spark = docs.sparkSession
    path, kept = new_work_dir(spark, "near-duplicates"), new_work_dir(spark, "dropped")
    grouped = group_similar(docs, path, percent, key, text)
    grouped.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("key")).write.parquet(kept)
    remove_work_dir(spark, path)
    dropped = spark.read.parquet(kept)
    return docs.join(dropped, docs[key] == dropped["key"], "left_anti")
