"""Runs of periodic words against a search of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from meterbook.llm import jobs, periodic_runs
from tests.llm.corpus import make_docs


def _runs(words, min_words=24, min_repeats=3):
    """All (start, length, period), by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    kept = [(a, n, p) for (a, n), p in found.items() if n >= max(min_words, min_repeats * p)]
    return sorted(kept, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_runs_of_random_sequences(letters):
    rng = random.Random(letters)
    for k in range(300):
        word = [rng.randrange(letters) for _ in range(rng.randint(1, 50))]
        word += word[: rng.randint(1, 6)] * rng.randint(0, 9)
        limits = (2, 2) if k % 2 else (5, 3)
        assert list(map(tuple, periodic_runs.runs_of(np.array(word), *limits).tolist())) == _runs(word, *limits)


def _texts():
    rng = random.Random(3)
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += rng.choices("abcdefghijklmnop", k=rng.randint(0, 30))
            root = rng.choices(["x", "y", "é"], k=rng.randint(1, 12))
            words += (root * rng.randint(1, 12))[rng.randrange(len(root)) :]
        yield rng.choice([" ", "\n", " \t "]).join(words)
    yield from (None, "", "  ", "one", "ab " * 60_000, "ab " * 23, "ab " * 24, "ab cd " * 12 + "ab")


@pytest.mark.parametrize("tree_words", [periodic_runs.TREE_WORDS, 50])
def test_summaries_equal_brute_force(spark, monkeypatch, tree_words):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", tree_words)
    texts = list(_texts())
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.summarize_runs(make_docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words) if len(words) < 50_000 else [(0, len(words), 1)]
        dropped = {k for a, n, p in runs for k in range(a + p, a + n)}
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else (None, None, None)
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        milli = 1000 * most[1] // most[2] if runs else None
        assert found[i] == (len(runs), *most, milli, hashlib.sha256(lines.encode()).hexdigest(),
                            hashlib.sha256(kept.encode()).hexdigest())


def test_empty_table_and_repeated_rows(spark):
    docs = make_docs(spark, ["a b " * 20, "a b " * 20])
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []
    twice = periodic_runs.find_runs(docs.selectExpr("1 AS doc_id", "text")).collect()
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in twice] == [
        (1, 40, [(0, 40, 2)], "a b")] * 2
