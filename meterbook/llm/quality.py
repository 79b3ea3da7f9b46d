"""Quality rules in a short-circuit cascade.

A text is kept when no rule rejects it. The rules are independent, so their
order changes the work and not the verdict. A sample tells what each rule costs
and how many texts it rejects; rules then run by rejections per cost, and each
sees only the texts that the rules before it left.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import NOT_SPACE, Texts, blocks, byte_table, mix, sums_per_text, windows

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_LINE_FEED = ~byte_table((0x0A, 0x0A))
LETTERS = byte_table((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
#: First bytes of characters, as opposed to the bytes that continue one.
CHARACTER_STARTS = ~byte_table((0x80, 0xBF))
#: Texts that the costs and rejection rates of the rules are estimated on.
SAMPLE_TEXTS = 2000


class Measures:
    """Counts over a block of texts, each computed when first asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    def _words(self):
        return self.texts.spans(NOT_SPACE)

    def _sums(self):
        return self.texts.running_hash()

    def _n_words(self):
        return self["words"].per_text()

    def _in_words(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes in the words of each text."""
        return sums_per_text((flags & NOT_SPACE)[self.texts.data], self.texts.offsets)

    def _word_chars(self):
        return self._in_words(CHARACTER_STARTS)

    def _n_symbols(self):
        return sums_per_text(SYMBOLS[self.texts.data], self.texts.offsets)

    def _n_letter_words(self):
        """Words with a letter; any byte beyond ASCII counts as one."""
        words = self["words"]
        letters = np.concatenate(([0], np.cumsum(LETTERS[self.texts.data], dtype=np.int64)))
        return sums_per_text(letters[words.ends] > letters[words.starts], words.first)

    def _lines(self):
        """Lines that hold a word."""
        lines, words = self.texts.spans(NOT_LINE_FEED), self["words"]
        full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        return lines.starts[full], lines.ends[full], lines.text_of()[full]

    def _n_lines(self):
        return np.bincount(self["lines"][2], minlength=len(self.texts))

    def _n_dup_lines(self):
        starts, ends, owner = self["lines"]
        keys = self.texts.hashes(starts, ends, self["sums"]) ^ mix(owner.astype(np.uint64))
        _, firsts = np.unique(keys, return_index=True)
        return np.bincount(owner, minlength=len(self.texts)) - np.bincount(owner[firsts], minlength=len(self.texts))

    def _n_repeat_words(self):
        """Words inside a window of three that the text holds twice or more."""
        words = self["words"]
        owner = words.text_of()
        keys = windows(self.texts.hashes(words.starts, words.ends, self["sums"]), 3)
        if not len(keys):
            return np.zeros(len(self.texts), dtype=np.int64)
        whole = owner[:-2] == owner[2:]
        keys, at = (keys ^ mix(owner[:-2].astype(np.uint64)))[whole], np.flatnonzero(whole)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        covered = np.zeros(len(words), dtype=bool)
        for step in range(3):
            covered[at[repeated] + step] = True
        return sums_per_text(covered, words.first)


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` gives true."""

    name: str
    rejects: Callable[[Measures], np.ndarray] = field(repr=False)


#: The stock rules; shares are of words unless a name says otherwise.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 2 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 5 * m["n_lines"]),
    Rule("without_letters", lambda m: 10 * m["n_letter_words"] < 6 * m["n_words"]),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text",
                sample_texts: int = SAMPLE_TEXTS) -> tuple[Rule, ...]:
    """The rules by texts rejected per second, as measured on about ``sample_texts`` texts."""
    rows = docs.count()
    share = min(1.0, sample_texts / max(rows, 1))
    chosen = docs.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), dtype=np.int64)
        for batch in blocks(batches, "text"):
            texts = Texts.of(batch.column("text"))
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[k] += int(rule.rejects(Measures(texts)).sum())
                seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    measured = (
        chosen.select(F.col(text).alias("text")).mapInArrow(trial, "rule bigint, seconds double, rejected bigint")
        .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    )
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in measured}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -worth.get(k, 0.0)))


def judge(batch: pa.RecordBatch, column: str, rules: tuple[Rule, ...], measures: Measures | None = None) -> np.ndarray:
    """The position of the rule that rejects each text, or -1; later rules see only what is left."""
    verdict = np.full(batch.num_rows, -1, dtype=np.int32)
    alive = np.arange(batch.num_rows)
    measures = measures or Measures(Texts.of(batch.column(column)))
    for k, rule in enumerate(rules):
        rejected = rule.rejects(measures)
        verdict[alive[rejected]] = k
        alive = alive[~rejected]
        if not len(alive):
            break
        if 2 * len(alive) < len(rejected):  # less to scan is worth a new copy
            measures = Measures(Texts.of(batch.column(column).take(pa.array(alive))))
        elif rejected.any():
            measures = _Rest(measures, ~rejected)
    return verdict


class _Rest:
    """The measures of the texts that a mask keeps."""

    def __init__(self, measures, mask: np.ndarray):
        self._measures, self._mask = measures, mask

    def __getitem__(self, name: str) -> np.ndarray:
        return self._measures[name][self._mask]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measured: tuple[str, ...] = (),
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key, ``rejected_by`` (null when kept) and the counts asked for.

    ``measured`` names counts of `Measures` to return for every text. A null
    text counts as empty; other columns are not read.
    """
    names = [rule.name for rule in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            measures = Measures(Texts.of(batch.column("text")))
            counts = {name: pa.array(measures[name], pa.int64()) for name in measured}
            verdict = judge(batch, "text", rules, measures)
            by = pa.array([names[k] if k >= 0 else None for k in verdict], pa.string())
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "rejected_by": by} | counts)

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {chosen.schema['key'].dataType.simpleString()}, rejected_by string"
    found = chosen.mapInArrow(run, schema + "".join(f", {name} bigint" for name in measured))
    return found.withColumnRenamed("key", key)
