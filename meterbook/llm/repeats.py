"""Removing long repeated passages with suffix arrays.

Every byte that lies in a string of `length` bytes which also starts anywhere
else is removed. To find these strings over all texts without sorting every
suffix, texts are cut where their content says so:

1. The smallest hash of any gram, half as long, in a string of `length` bytes marks a
   place in it, the same one wherever the string stands. The strings that start
   within `STEP` bytes of each other have a core in common, at a fixed distance
   from that place.
2. The cores' hashes are compared over all texts, per range of hashes. A core
   that stands nowhere else ends the search there; one whose whole surroundings
   stand elsewhere settles all its strings.
3. For the rest the core shrinks to a single symbol between the few bytes around
   it. A suffix array of these short texts, with the common prefixes of its
   neighbours, tells which strings repeat.

A chunk of texts asks and is answered as in `language_model`.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.suffixes import common_prefixes, suffix_array
from meterbook.llm.text_arrays import Texts, mix

LENGTH, STEP = 400, 25
CHUNK_BYTES, RANGE_BYTES = 4 << 20, 12 << 20
#: Bytes whose windows are searched for at once; a longer text is searched in such pieces, too.
PIECE_BYTES = 1 << 18
_POSITION_BITS = np.uint64(28)
_PAD = 256


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = np.concatenate((values, np.full(-len(values) % width, 2**64 - 1, dtype=np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class Cores:
    """The cores of all strings of ``length`` bytes in a chunk of texts, in the order of their hashes."""

    def __init__(self, column: pa.Array, length: int):
        self.texts, self.length = Texts.of(column), length
        data, offsets = self.texts.data, self.texts.offsets
        places, cores, wholes = [], [], []
        at = 0
        while at < len(self.texts):  # whole texts together, as many as fit in a piece
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
            first, last = int(offsets[at]), int(offsets[to])
            for start in range(first, last, PIECE_BYTES):  # pieces overlap, so that no string is cut
                end = min(last, start + PIECE_BYTES + 3 * length)
                found = self._search(data, max(first, start - 2 * length), end, offsets[at : to + 1])
                for values, new in zip((places, cores, wholes), found):
                    values.append(new)
            at = to
        place, core, whole = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, cores, wholes))
        self.place, kept = np.unique(place, return_index=True)
        core, whole = core[kept].astype(np.uint64), whole[kept].astype(np.uint64)
        order = np.argsort(core, kind="stable")
        self.place, self.core, self.whole = self.place[order], core[order], whole[order]

    def _search(self, data: np.ndarray, start: int, end: int, offsets: np.ndarray):
        part = Texts(data[start:end], np.zeros(1, dtype=np.int64))
        size, length = end - start, self.length
        gram = length - length // (2 * STEP) * STEP  # a whole number of steps shorter
        if size <= length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        sums = part.running_hash()
        grams = part.hashes(np.arange(size - gram + 1), np.arange(gram, size + 1), sums)
        grams = grams >> _POSITION_BITS << _POSITION_BITS | np.arange(len(grams), dtype=np.uint64)
        mark = (_smallest(grams, length - gram + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(start, start + len(mark)), "right") - 1
        begins, ends = offsets[text] - start, offsets[text + 1] - 1 - start
        string = np.flatnonzero(np.arange(len(mark)) + length <= ends)
        step = np.minimum((mark[string] - string) // STEP, (length - gram) // STEP - 1)
        place = mark[string] - step * STEP
        new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.zeros(0, np.int64)
        place, begins, ends = place[new], begins[string[new]], ends[string[new]]
        left, right = np.maximum(place - STEP, begins), np.minimum(place + length, ends)
        cores = part.hashes(place, place + length - STEP, sums)
        wholes = part.hashes(left, right, sums) ^ mix((place - left).astype(np.uint64))
        known = (left > 0) | (begins == 0)  # else the piece before has the core with all its surroundings
        known &= (right < size) | (ends < size)
        return place[known] + start, cores[known], wholes[known]

    def edges(self, ranges: int) -> np.ndarray:
        """Where each range of core hashes begins, and the end."""
        starts = np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
        return np.append(np.searchsorted(self.core, starts), len(self.core))

    def text_bounds(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = np.searchsorted(self.texts.offsets, places, "right") - 1
        return self.texts.offsets[text], self.texts.offsets[text + 1] - 1


def _pack(values: np.ndarray) -> np.ndarray:
    """The top 48 bits of hashes."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, 2:]


def _unpack(parts: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, 2:] = packed
    return wide.view("<u8").reshape(-1)


def _in_order(table: pa.Table) -> pa.Table:
    """A chunk's rows in the same order each time it is read."""
    return table.sort_by([("key", "ascending"), ("tie", "ascending")])


def _bytes_of(table: pa.Table, name: str) -> list[bytes]:
    return table[name].to_pylist()


def _ask(ranges: int, length: int):
    def run(table: pa.Table) -> pa.Table:
        cores = Cores(_in_order(table)["text"], length)
        edges = cores.edges(ranges)
        spans = [(r, a, b) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        core, whole = _pack(cores.core), _pack(cores.whole)
        return pa.table([
            pa.array([table["chunk"][0].as_py()] * len(spans), pa.int32()), pa.array([r for r, _, _ in spans], pa.int32()),
            pa.array([core[a:b].tobytes() for _, a, b in spans], pa.binary()),
            pa.array([whole[a:b].tobytes() for _, a, b in spans], pa.binary())],
            names=["chunk", "range", "cores", "wholes"])

    return run


def _compare(table: pa.Table) -> pa.Table:
    """For each core of one range: bit 1 if its whole surroundings repeat, bit 2 if its edges must be compared."""
    cores, wholes = _unpack(_bytes_of(table, "cores")), _unpack(_bytes_of(table, "wholes"))
    sizes = np.array([len(x) // 6 for x in _bytes_of(table, "cores")])
    order = np.lexsort((wholes, cores))
    core, whole = cores[order], wholes[order]
    new_core = np.concatenate(([True], core[1:] != core[:-1]))
    new_whole = new_core | np.concatenate(([True], whole[1:] != whole[:-1]))
    of_core, of_whole = np.cumsum(new_core) - 1, np.cumsum(new_whole) - 1
    repeats = np.bincount(of_whole)[of_whole] > 1
    kinds = np.bincount(of_core, new_whole)[of_core]
    states = np.empty(len(cores), dtype=np.uint8)
    states[order] = repeats + 2 * (new_whole & (kinds > 1))
    ends = np.cumsum(sizes)
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "states": pa.array([states[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())})


_SPANS = "chunk int, range int, starts binary, ends binary, cores binary, places binary, around binary"


def _settle(ranges: int, length: int):
    """The spans that are known to repeat, and the edges of the cores that are left."""

    def run(table: pa.Table, states: pa.Table) -> pa.Table:
        cores = Cores(_in_order(table)["text"], length)
        state = np.frombuffer(b"".join(_bytes_of(states.sort_by("range"), "states")), np.uint8)
        begins, ends = cores.text_bounds(cores.place)
        whole = (state & 1) == 1
        starts = np.maximum(cores.place - STEP, begins)[whole]
        stops = np.minimum(cores.place + length, ends)[whole]
        chunk = table["chunk"][0].as_py()
        rows = [(chunk, -1 - chunk % ranges, starts.astype("<i8").tobytes(), stops.astype("<i8").tobytes(), None, None, None)]
        edges = cores.edges(ranges)
        offsets = np.concatenate((np.arange(-STEP, 0), np.arange(length - STEP, length)))
        data = cores.texts.data
        for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            left = a + np.flatnonzero(state[a:b] & 2)
            if len(left):
                at = cores.place[left][:, None] + offsets
                inside = (at >= begins[left][:, None]) & (at < ends[left][:, None])
                around = np.where(inside, data[np.clip(at, 0, len(data) - 1)].astype("<u2"), np.uint16(_PAD))
                rows.append((chunk, r, None, None, _pack(cores.core[left]).tobytes(),
                             cores.place[left].astype("<i8").tobytes(), around.tobytes()))
        names = ("chunk", "range", "starts", "ends", "cores", "places", "around")
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def _sort_suffixes(length: int):
    """Spans that repeat among the cores of one range, found in the suffix array of what is around them."""

    def run(table: pa.Table) -> pa.Table:
        if table["around"].null_count:  # spans that are known already
            return table.select(["chunk", "starts", "ends"])
        cores = _unpack(_bytes_of(table, "cores"))
        places = np.frombuffer(b"".join(_bytes_of(table, "places")), "<i8")
        around = np.frombuffer(b"".join(_bytes_of(table, "around")), "<u2").reshape(-1, 2 * STEP).astype(np.int64)
        _, number = np.unique(cores, return_inverse=True)
        text = np.concatenate((around[:, :STEP], number[:, None] + 257, around[:, STEP:],
                               np.full((len(cores), 1), _PAD)), axis=1).reshape(-1)
        width, depth = 2 * STEP + 2, STEP + 1
        order = suffix_array(text, depth)
        same = common_prefixes(text, order, depth) == depth
        repeated = np.zeros(len(text), dtype=bool)
        repeated[order[same]] = True
        repeated[order[np.flatnonzero(same) - 1]] = True
        whole = np.lib.stride_tricks.sliding_window_view(around == _PAD, STEP, axis=1)  # the bytes of each string
        entry, shift = np.nonzero(repeated.reshape(-1, width)[:, : STEP + 1] & ~whole.any(axis=2))
        starts = places[entry] + shift - STEP
        sizes = np.array([len(x) // 8 for x in _bytes_of(table, "places")])
        part = np.searchsorted(np.cumsum(sizes), entry, "right")
        cuts = np.searchsorted(part, np.arange(len(sizes) + 1))
        spans = [(starts[a:b].astype("<i8"), (starts[a:b] + length).astype("<i8")) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"chunk": table["chunk"], "starts": pa.array([a.tobytes() for a, _ in spans], pa.binary()),
                         "ends": pa.array([b.tobytes() for _, b in spans], pa.binary())})

    return run


def _finish(table: pa.Table, spans: pa.Table) -> pa.Table:
    """The texts of a chunk without the bytes in any span."""
    table = _in_order(table)
    texts = Texts.of(table["text"])
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    for name, step in (("starts", 1), ("ends", -1)):
        np.add.at(change, np.frombuffer(b"".join(_bytes_of(spans, name)), "<i8"), step)
    removed = np.cumsum(change, out=change)[:-1] > 0
    del change
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    kept, counts = [], []
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:] - 1):
        gone = removed[start:end]
        kept.append(texts.data[start:end][~gone].tobytes())
        counts.append((end - start, int(gone.sum()), int(begins[start:end].sum())))
    n_bytes, n_removed, n_spans = (pa.array(c, pa.int64()) for c in zip(*counts))
    missing = np.array(table["text"].is_null().to_pylist(), dtype=bool)
    return pa.table({"row": table["row"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans,
                     "kept": pa.array(kept, pa.binary(), mask=missing)})


def _digest(table: pa.Table, spans: pa.Table) -> pa.Table:
    done = _finish(table, spans)
    sums = [hashlib.sha256(x or b"").hexdigest() for x in _bytes_of(done, "kept")]
    return done.set_column(done.schema.get_field_index("kept"), "kept", pa.array(sums))


def _removed(docs: DataFrame, finish, kept: str, key: str, text: str, others: list[str], length: int) -> DataFrame:
    """The documents' other columns as ``row``, the counts and what ``finish`` keeps of each text."""
    if length < 2 * STEP:
        raise ValueError(f"length must be at least {2 * STEP}, not {length}")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"),
                       F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = (max(1, math.ceil(total / size)) for size in (CHUNK_BYTES, RANGE_BYTES))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("key", "tie"), F.lit(chunks)).cast("int"))
    asked = rows.groupBy("chunk").applyInArrow(_ask(ranges, length), "chunk int, range int, cores binary, wholes binary")
    states = asked.groupBy("range").applyInArrow(_compare, "chunk int, range int, states binary")
    left = rows.groupBy("chunk").cogroup(states.groupBy("chunk")).applyInArrow(_settle(ranges, length), _SPANS)
    spans = left.groupBy("range").applyInArrow(_sort_suffixes(length), "chunk int, starts binary, ends binary")
    return rows.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(
        finish, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, "
                f"n_spans bigint, kept {kept}")


def measure_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the bytes that stay.

    All copies of a repeated string of ``length`` bytes are removed, also overlapping ones in one
    text. Matches never run across texts. A null text counts as empty, and rows
    that repeat a key and text are copies of each other.
    """
    found = _removed(docs, _digest, "string", key, text, [key], length)
    return found.select(f"row.{key}", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without passages of ``length`` bytes or more that repeat; other columns stay as they are.

    A character that a passage cuts in two goes with it. Null texts stay null.
    """
    found = _removed(docs, _finish, "binary", key, text, [c for c in docs.columns if c != text], length)
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(
        F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return found.select(*[whole.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
