"""Small made-up corpora with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

#: Columns beside the texts whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, key string, n_words int, chunk int, row string"


def make_texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéüß", k=rng.randint(2, 7))) for _ in range(300)]
    draw = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = draw(90)
    texts: list[str | None] = [draw(rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[3]]
    for k in range(12):  # near copies, some of which link only through others
        words = draw(120).split() if k == 0 else words[:]
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{draw(30)} {passage} {draw(40)}.\n{passage}", f"{passage}! {draw(10)}", passage]
    texts += [None, "", " ", "\n\n", "one", "One", "two words", "x" * 3000, "ab " * 2000, "!? 12", draw(30_000)]
    return texts


def make_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(i, t, "en", "k", 1, 2, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
