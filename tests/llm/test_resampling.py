"""Importance resampling against a plain computation of its definition."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest

from meterbook.llm import resampling
from meterbook.sources.tables import new_work_dir
from tests.llm.corpus import LOWER, make_docs, make_texts

TARGET = ["the bed and cafe", "abc deé üß", None, ""]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(texts):
    source = collections.Counter(f for t in texts for f in _features(t)[1])
    target = collections.Counter(f for t in TARGET for f in _features(t)[1])
    n, m = sum(source.values()) + 10_000, sum(target.values()) + 10_000
    rows = []
    for i, text in enumerate(texts):
        words, found = _features(text)
        gains = [math.floor(1000 * math.log((target[f] + 1) * n / ((source[f] + 1) * m))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, len(words) >= 20])
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[: 25 * len(fit) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def test_equals_plain_computation(spark):
    texts = make_texts(9)
    found = resampling.resample(spark, make_docs(spark, texts), spark.createDataFrame([(t,) for t in TARGET], "text string"),
                                new_work_dir(spark, "test"))
    assert sorted(map(tuple, found.collect())) == _expected(texts)


@pytest.mark.parametrize("block_bits", [3, 15])
def test_ranks_of_ties_repeated_rows_and_null_keys(spark, monkeypatch, block_bits):
    monkeypatch.setattr(resampling, "BLOCK_BITS", block_bits)
    rows = [(k * 7919 % 5000 - 2500, k % 3 - 1) for k in range(120)] + [(5, 0), (5, 0), (None, 1), (2**62, 1), (-(2**63), 1)]
    found = resampling.rank_by_score(spark, spark.createDataFrame(rows, "doc_id bigint, score bigint").repartition(3),
                                     new_work_dir(spark, "test"))
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))
    assert [tuple(r)[:2] for r in found.orderBy("rank").collect()] == order
    assert sorted(r["rank"] for r in found.collect()) == list(range(1, len(rows) + 1))


def test_equal_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, 4)] * 3, "doc_id bigint, score bigint")
    assert sorted(r["rank"] for r in resampling.rank_by_score(spark, one, new_work_dir(spark, "test")).collect()) == [1, 2, 3]
    docs = make_docs(spark, ["word " * 30] * 8)
    nobody = resampling.resample(spark, docs.limit(0), docs, new_work_dir(spark, "test"))
    assert nobody.collect() == []
    untargeted = resampling.resample(spark, docs, docs.limit(0), new_work_dir(spark, "test"))
    assert sorted(r["rank"] for r in untargeted.collect() if r["rank"]) == [1, 2]
