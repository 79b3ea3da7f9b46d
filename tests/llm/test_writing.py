"""Operators that write, pack or judge texts one by one: round trips and brute force."""

from __future__ import annotations

import collections
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterbook.llm import language_id, packing, quality, shards, text_arrays, token_files, warc
from meterbook.llm.tokens import Encoder, tokenizer_json
from tests.llm.corpus import make_docs, make_texts

TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark, TEXTS).cache()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_json())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "a  b", "a\n\nb", "\n a\tb c ", "don't we'll x.", "a\x00c\x01", "é è, ü. 漢字 12 3a", "a\x1cb \x1c c",
    "<|endoftext|> x", "a b<|endoftext|>c <|endoftext|>", "<|endoftext| > x", "word!!! re### 'x'", "x\r\ny z",
    "ªb ǅ ²3", " lead", "\nline. Next\nA"])
def test_ids_equal_those_of_the_whole_text(encoder, tokenizer, text):
    assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain_ids(tokenizer, text)


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer_json(), end_id=0, shard_bytes=100_000)
    start = 0
    for i, row in enumerate(sorted(token_files.checksums(spark, path).collect(), key=lambda r: r["key"])):
        ids = np.array([*plain_ids(tokenizer, TEXTS[i]), 0], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    files = token_files.read_shard_list(spark, path).collect()
    assert len(files) > 1
    found = collections.Counter()
    for file in files:
        shard = token_files.TokenShard(f"{path}/{file['file']}")
        for key in range(-5, len(TEXTS)):
            if (ids := shard.get(key)) is not None:
                assert ids.tolist() == [*plain_ids(tokenizer, TEXTS[key]), 0]
                found[key] += 1
    assert found == {k: 1 for k in range(len(TEXTS))}


def test_checksums_follow_the_index(spark, tmp_path):
    """Made-up documents with repeated and null keys; then the index is altered on purpose."""
    keys = [None, None, *range(9), 3]
    frame = spark.createDataFrame([(k, "a " * i) for i, k in enumerate(keys)], "doc_id bigint, text string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(frame, path, tokenizer_json(), end_id=0)
    before = token_files.checksums(spark, path).collect()
    assert len({r["start"] for r in before}) == len(keys)
    file = tmp_path / "tokens" / token_files.read_shard_list(spark, path).first()["file"]
    places = token_files.TokenShard(str(file))._places
    file.write_bytes(file.read_bytes().replace(places.tobytes(), places[::-1].tobytes()))
    shard, after = token_files.TokenShard(str(file)), token_files.checksums(spark, path).collect()
    assert sorted(map(str, after)) != sorted(map(str, before))
    for row in (r for r in after if r["key"] not in (None, 3)):
        assert row["ids_crc32"] == zlib.crc32(shard.get(row["key"]).astype("<u4").tobytes())


def test_packing(spark, docs, tokenizer, tmp_path):
    pieces = packing.cut(docs, tokenizer_json(), end_id=2, capacity=256)
    rows = packing.pack(pieces, str(tmp_path / "packing"), capacity=256).collect()
    filled, seen = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = np.array([*plain_ids(tokenizer, TEXTS[r["key"]]), 2], "<u4")[r["start"] : r["start"] + r["length"]]
        assert (len(ids), zlib.crc32(ids.tobytes())) == (r["length"], r["ids_crc32"])
        assert r["length"] == 256 or r["piece"] == 0
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        seen[r["key"]].append(r["length"])
    assert all(sum(n) == len(plain_ids(tokenizer, TEXTS[k])) + 1 for k, n in seen.items()) and len(seen) == len(TEXTS)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    regions = spark.read.parquet(str(tmp_path / "packing" / "regions"))
    assert regions.where("exists(rows, r -> r.length = 256)").count() == 0  # full pieces are never dealt
    bins: list[int] = []  # first-fit by falling length, as a mark to reach
    for length in sorted((r["length"] for r in rows), reverse=True):
        free = next((k for k, used in enumerate(bins) if used + length <= 256), None)
        if free is None:
            bins.append(length)
        else:
            bins[free] += length
    assert len(filled) <= len(bins)


def test_shards_are_even_and_whole(spark, docs, tmp_path):
    for name, rows in (("all", docs), ("few", docs.limit(3)), ("none", docs.limit(0))):
        path = str(tmp_path / name)
        shards.write_shards(rows, path, 7, bucket_bytes=20_000)
        got = shards.read_shards(spark, path, rows).collect() if name != "none" else []
        assert sorted(r["record"]["doc_id"] for r in got) == sorted(r["doc_id"] for r in rows.collect()) or name == "few"
        slots = collections.defaultdict(list)
        for r in got:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        counts = [len(slots[k]) for k in range(7)]
        assert max(counts) - min(counts) <= 1


def test_archives_round_trip(spark, tmp_path):
    """Made-up pages: copies, short and empty payloads, odd addresses."""
    html = ["<p>" + "é" * 60, "short", "", None, "<b>" + "x" * 200]
    urls = ["https://www.Example.com/a?b=c", "http://example.com", "no address", None, "http://a.b/\nq"]
    pages = [(i, urls[i % 5], html[(i * 7) % 5]) for i in range(40)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(4)
    path = str(tmp_path / "archives")
    warc.write_archives(frame, path)
    first: dict[bytes, int] = {}
    want = []
    for page, _, text in pages:
        payload = (text or "").encode()
        known = first.setdefault(payload, page) if len(payload) >= 100 else page
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(),
                     "response" if known == page else "revisit", None if known == page else str(known)))
    got = warc.read_captures(spark, path).collect()
    assert sorted((int(r["page"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                  for r in got) == want
    index = warc.CaptureIndex(path)
    assert len(index.find("http://example.com")) == 8 and index.find("http://example.org") == []


def test_quality_rules(docs):
    ordered = quality.order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality.RULES)
    one = {r["doc_id"]: r for r in quality.apply_rules(docs, ordered, ("n_words", "n_repeat_words")).collect()}
    other = {r["doc_id"]: r for r in quality.apply_rules(docs, ordered[::-1]).collect()}
    assert all((one[i]["rejected_by"] is None) == (other[i]["rejected_by"] is None) for i in range(len(TEXTS)))
    repeated = one[TEXTS.index("ab " * 2000)]
    assert (repeated["n_words"], repeated["n_repeat_words"]) == (2000, 2000) and repeated["rejected_by"]
    assert one[TEXTS.index(None)]["rejected_by"] and one[len(TEXTS) - 1]["rejected_by"] is None


def test_languages(spark):
    """Made-up languages, told apart by their letters."""
    rng = np.random.default_rng(3)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "éüßab"}
    speak = lambda lang: " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(40))
    rows = [(i, speak(lang := "aabbcc"[i % 3 * 2 :][:2]), lang) for i in range(240)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)],
                                  "doc_id bigint, text string, lang string")
    model = language_id.train(frame.where("doc_id % 4 <> 0"))
    got = {r["doc_id"]: r for r in language_id.identify(frame, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    foreign = [(1000, "мноп рсту " * 20, None), (1001, "vwxyz zyxwv " * 20, "aa"), (1002, "c c c " + speak("aa"), None)]
    mixed = frame.union(spark.createDataFrame(foreign, frame.schema))
    kept = language_id.keep_identified(mixed, model).collect()
    assert sorted(r["doc_id"] for r in kept) == [*(i for i, *_ in rows), 1002]


def test_language_stage_without_labels(spark):
    frame = spark.createDataFrame([(1, "some text", None), (2, "12", None)], "doc_id bigint, text string, lang string")
    for docs in (frame, frame.limit(0)):
        assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == docs.collect()


def test_a_block_without_texts_has_hashes(monkeypatch):
    monkeypatch.setattr(text_arrays, "_POWERS", {})
    assert text_arrays.Texts.of(pa.array([], pa.string())).running_hash().tolist() == [0]
