"""Texts of an Arrow column as flat byte arrays, with words and hashes found by numpy.

A block of texts is one array of UTF-8 bytes in which every text is followed by
a line feed, so no word or window can run from one text into the next.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that numpy works on at once; a longer text is one block.
BLOCK_BYTES = 2 << 20
#: Powers of the hash base are computed for a multiple of so many bytes.
POWERS_STEP = 1 << 18
#: The module under which a process keeps its encoder from task to task.
ENCODERS = "_meterbook_encoders"


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth table over byte values, true inside the (first, last) ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words cut at ASCII white space (tab to carriage return, and space).
NOT_SPACE = ~byte_table((0x09, 0x0D), (0x20, 0x20))
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_RNG = np.random.default_rng(20240229)
_BYTE_KEYS = _RNG.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Kept(dict):
    """What a process has computed for its next block; it never travels with a task's code."""

    def __reduce__(self):
        return dict, ()


_POWERS = _Kept()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < max(n, 1):
        size = (n // POWERS_STEP + 1) * POWERS_STEP
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """A block of texts: text i is ``data[offsets[i] : offsets[i + 1] - 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        """The texts of a string column; null counts as empty.

        An encoder that an earlier task left in this process is dropped: with the
        words that it remembers it may take more memory than the texts.
        """
        sys.modules.pop(ENCODERS, None)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        blank, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        ended = pc.binary_join_element_wise(column, blank, line_feed)
        _, ends, data = ended.buffers()
        offsets = np.frombuffer(ends, dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
        data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if len(ended) else np.zeros(0, np.uint8)
        return cls(LOWER[data] if lower else data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Bytes of each text."""
        return np.diff(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> Spans:
        """The maximal runs of bytes that the truth table holds; it must not hold the line feed."""
        flags = np.zeros(len(self.data) + 1, dtype=np.int8)
        flags[1:] = inside[self.data]
        turns = np.flatnonzero(flags[1:] != flags[:-1])
        starts, ends = turns[0::2], turns[1::2]
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def running_hash(self) -> np.ndarray:
        """Prefix sums from which the hash of any run of bytes follows."""
        up, _ = _powers(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * up, out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte runs; equal runs have equal hashes wherever they stand."""
        sums = self.running_hash() if sums is None else sums
        _, down = _powers(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Spans:
    """Runs of bytes in order; those of text i are ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive hashes (as many as fit)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + hashes[k : n + k]
    return mix(total)


def sums_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values ``first[i]`` up to ``first[i + 1]``, 0 where there are none."""
    running = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[first[1:]] - running[first[:-1]]


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths + 64, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
