"""What tasks receive, and answers where there is nothing to learn from."""

from __future__ import annotations

import subprocess
import sys
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from meterbook.llm import decontaminate, jobs, language_id, tokens
from meterbook.llm.text_arrays import Texts


@pytest.mark.parametrize("value", [
    decontaminate.Queries(["a"], pa.array(["one two three"]), 2),
    language_id.fit(("de", "en"), np.ones((2, language_id.FEATURES))),
])
def test_shared_objects_load_without_the_library(tmp_path, value):
    (tmp_path / "value").write_bytes(cloudpickle.dumps(value))
    code = "import pickle, sys; pickle.load(open('value', 'rb')); sys.exit('meterbook' in sys.modules)"
    subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, check=True)


@pytest.mark.parametrize("texts", [[], ["some text", None, "12"]])
def test_languages_without_labels(spark, tmp_path, texts):
    rows = [(i, text, None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.identify_languages(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["lang_pred"], r["score"]) for r in found) == [(i, "und", 0.0) for i in range(len(texts))]


def test_an_encoder_is_freed_when_its_process_turns_to_other_texts():
    with tokens.shared_encoder(tokens.tokenizer_json()) as encoder:
        encoder.encode("some words")
        kept = weakref.ref(encoder)
    del encoder
    with tokens.shared_encoder(tokens.tokenizer_json()) as again:
        assert again is kept()
    del again
    Texts.of(pa.array(["other words"]))
    assert kept() is None
