"""Operators that compare texts with each other, against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from meterbook.llm import decontaminate, jaccard, language_model, repeats
from meterbook.llm.components import components
from meterbook.llm.hash_filter import hash_filter, may_hold
from meterbook.llm.suffixes import common_prefixes, suffix_array
from meterbook.llm.text_arrays import Texts
from tests.llm.corpus import LOWER, make_docs, make_texts, words

TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark, TEXTS).cache()


@pytest.mark.parametrize("size,letters", [(1, 2), (2, 2), (60, 2), (3000, 4)])
def test_suffix_array_is_sorted(size, letters):
    text = np.random.default_rng(size).integers(0, letters, size)
    order = suffix_array(text, size + 1)
    plain = text.tolist()
    assert order.tolist() == sorted(range(size), key=lambda i: plain[i:])
    common = common_prefixes(text, order, 5)
    for a, b, n in zip(order[:-1], order[1:], common[1:]):
        assert plain[a : a + n] == plain[b : b + n]
        assert n == 5 or plain[a + n : a + n + 1] != plain[b + n : b + n + 1]


def _repeats(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = True
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))[: len(d)]).sum())
        yield len(d), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone[:-1]].tobytes()).hexdigest()


@pytest.mark.parametrize("chunk_bytes,length", [(repeats.CHUNK_BYTES, 400), (20_000, 400), (20_000, 250), (20_000, 61)])
def test_repeated_passages(docs, monkeypatch, chunk_bytes, length):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeats, "RANGE_BYTES", chunk_bytes)
    texts = [t if t is None or len(t) < 9000 else t[:9000] for t in TEXTS]
    short = docs.withColumn("text", F.substring("text", 1, 9000))
    got = {r[0]: tuple(r)[1:] for r in repeats.measure_repeats(short, length=length).collect()}
    assert got == dict(enumerate(_repeats(texts, length)))


def test_removing_repeats_keeps_columns(docs):
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert len(rows) == len(TEXTS) and rows[0]["text"] == TEXTS[0] and rows[0]["key"] == "k"
    assert rows[TEXTS.index(None)]["text"] is None and rows[TEXTS.index("x" * 3000)]["text"] == ""


def test_similar_documents(docs, tmp_path):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = sorted(tuple(r) for r in jaccard.group_similar(docs, str(tmp_path / "a")).collect())
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_short_documents_link_to_those_with_a_word_more(spark, tmp_path):
    """Made-up words; 3 shingles of 4 in common are just enough."""
    pairs = [[f"w{i}x{k}" for k in range(8)] for i in range(200)]
    texts = [" ".join(w) for i, own in enumerate(pairs) for w in (own, own[i % 2 : i % 2 + 7])]
    got = jaccard.group_similar(make_docs(spark, texts), str(tmp_path / "a")).collect()
    assert sorted(map(tuple, got)) == [(i, 4 - i % 2, i - i % 2) for i in range(len(texts))]


def test_copies_are_grouped_without_being_compared(spark, tmp_path):
    """Made-up words; also rows without a key, which link to nothing, and a key with two texts."""
    texts = [" ".join(f"w{i % 40}x{k}" for k in range(30)) for i in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, None), (399, texts[0]), (500, None), (501, " ")]
    got = jaccard.group_similar(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "a")).collect()
    want = [(i, 26, i % 40) for i in range(399)] + [(399, 26, 0), (399, 26, 0), (500, 0, 500), (501, 0, 501)]
    assert sorted(tuple(r) for r in got if r[0] is not None) == want
    assert sorted(tuple(r)[1:] for r in got if r[0] is None) == [(0, None), (26, None)]
    assert spark.read.parquet(str(tmp_path / "a" / "sets")).count() < 40


def test_hash_filter(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 60_000)
    bits = hash_filter(spark.createDataFrame([(int(h),) for h in hashes[:30_000]], "hash bigint")).value
    passes = may_hold(bits, hashes)
    assert passes[:30_000].all() and passes[30_000:].mean() < 0.03


def test_families_larger_than_a_slice(docs, tmp_path, monkeypatch):
    whole = sorted(map(tuple, jaccard.group_similar(docs, str(tmp_path / "a")).collect()))
    monkeypatch.setattr(jaccard, "SLICE_SETS", 4)
    assert sorted(map(tuple, jaccard.group_similar(docs, str(tmp_path / "b")).collect())) == whole


def test_similar_sets_are_compared_once():
    """Made-up sets with 78 of 100 shingles in common: near enough to be compared, too far apart to link."""

    class Counted(list):
        opened = 0

        def __getitem__(self, at):
            self.opened += 1
            return super().__getitem__(at)

    sets = Counted(np.r_[:78, 100 + 22 * i : 122 + 22 * i].astype(np.uint64) for i in range(12))
    groups, sets.opened = jaccard.TokenGroups(sets, 75), 0
    assert groups.links().tolist() == list(range(12))
    assert sets.opened == 12 * 11 // 2


def test_components_of_a_long_path_and_a_star(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 1)]
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    got = dict(map(tuple, components(frame, str(tmp_path / "c")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200}


def test_benchmark_matches(spark, docs):
    items = [(1, " ".join(words(TEXTS[0])[:25])), (2, "one"), (3, None), (4, "!?"), (5, TEXTS[5].upper()), (5, TEXTS[6])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = cut(text)
        for i in range(max(0, len(w) - 9) or bool(w)):
            windows[tuple(w[i : i + 10])].add(str(item))
    want = {}
    for i, text in enumerate(TEXTS):
        w, hit, found = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        want[i] = (len(w), len(hit), sorted(found))
    got = decontaminate.find_matches(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == want
    longest = next(r for r in got if r["doc_id"] == 0)["matches"]
    assert [(m["item_id"], m["doc_word"], m["n_words"]) for m in longest if m["item_id"] == "1"] == [
        ("1", 0, min(25, len(words(TEXTS[0]))))]
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_language_model_scores(docs):
    held = lambda i: i % 4 == 1
    scored = language_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    tokens = [words(t) + ["</s>"] for t in TEXTS]
    single, pairs = collections.Counter(), collections.Counter()
    for i, w in enumerate(tokens):
        if not held(i):
            single.update(w)
            pairs.update(zip(["<s>", *w], w))
    total, distinct, weight = sum(single.values()), len(single), language_model.SMOOTHING
    single["<s>"] = single["</s>"]
    chance = lambda w: (single[w] + 1) / (total + distinct + 1)
    assert len(scored) == len(TEXTS)
    for r in scored:
        w = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"], r["learned"]) == (len(w), total, not held(r["doc_id"]))
        assert math.isclose(r["base_score"], sum(math.log10(chance(x)) for x in w), rel_tol=1e-9)
        want = sum(math.log10((pairs[a, b] + weight * chance(b)) / (single[a] + weight)) for a, b in zip(["<s>", *w], w))
        assert math.isclose(r["score"], want, rel_tol=1e-9)


def test_tables_without_rows(spark, docs, tmp_path):
    none = docs.limit(0)
    assert repeats.measure_repeats(none).count() == 0
    assert jaccard.group_similar(none, str(tmp_path / "a")).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert decontaminate.find_matches(docs, spark.createDataFrame([], "item_id bigint, text string")).where(
        "n_hit > 0").count() == 0


def test_code_of_tasks_stays_small_after_use_in_this_process():
    texts = Texts.of(pa.array(["a few words"]))
    texts.running_hash()
    sent = cloudpickle.dumps(Texts)
    assert len(sent) < 100_000
    assert (cloudpickle.loads(sent)(texts.data, texts.offsets).running_hash() == texts.running_hash()).all()
