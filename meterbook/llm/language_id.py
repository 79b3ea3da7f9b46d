"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed byte trigrams learns which side a text is on; a text's language is the
one whose codeword is nearest to the predicted bits, each bit weighted by the
classifier's confidence. A text that fits two codewords about equally well is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.storage import Shared
from meterbook.llm.text_arrays import LOWER, Texts, blocks, byte_table, sums_per_text

#: The answer for a text without any letter.
UNDETERMINED = "und"
#: Hashed trigrams that the classifiers weigh.
FEATURES = 1 << 16
#: Most texts per language that training reads; a fixed share of the texts, chosen by a hash, keeps to it.
TEXTS_PER_LANGUAGE = 5000
#: A best codeword less probable than this is ambiguous.
CLEAR = 0.6

#: Lower-cased letters as they are, all other ASCII bytes as a space.
_FOLDED = np.where(byte_table((ord("a"), ord("z")), (0x80, 0xFF)), np.arange(256), 0x20).astype(np.uint32)[LOWER]


def trigrams(texts: Texts) -> np.ndarray:
    """The feature number of the byte trigram that starts at each byte of a block."""
    folded = np.concatenate((_FOLDED[texts.data], np.full(2, 0x20, dtype=np.uint32)))
    joined = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per language: every useful split for up to 7 languages, else random ones."""
    if languages <= 7:
        splits = [[1 if k == 0 or (s >> (k - 1)) & 1 else -1 for s in range(2 ** (languages - 1) - 1)]
                  for k in range(languages)]
        return np.array(splits, dtype=np.int8).reshape(languages, -1)
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(15 * np.log2(languages)))
    words = rng.choice(np.array([-1, 1], dtype=np.int8), size=(languages, bits))
    words[0, np.abs(words.sum(axis=0)) == languages] *= -1
    return words


class NothingToLearn(ValueError):
    """No text has a known language."""


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the trigram weights of each bit and how likely each language makes a trigram.

    The last are logarithms; 0 is the chance that a trigram has if all are equally likely.
    """

    languages: tuple[str, ...]
    words: np.ndarray
    weights: np.ndarray
    likely: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword of each text of a block and how probable it is among all."""
        features = trigrams(texts)
        size = np.sqrt(np.maximum(texts.lengths(), 1))
        distance = np.zeros((len(texts), len(self.languages)))
        for bit, weights in enumerate(self.weights):
            margin = sums_per_text(weights[features], texts.offsets) / size
            distance += np.logaddexp(0, -margin[:, None] * self.words[None, :, bit])
        nearness = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return distance.argmin(axis=1), 1 / nearness.sum(axis=1)

    def fits(self, texts: Texts, best: np.ndarray) -> np.ndarray:
        """Whether the language of its nearest codeword explains a text better than trigrams drawn at random."""
        own = np.repeat(best, np.diff(texts.offsets))
        return sums_per_text(self.likely[own, trigrams(texts)], texts.offsets) > 0


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from texts with a known language; rows with a null text or language are left out.

    Executors count trigrams per language; the driver gets those counts, of
    fixed size per language and task, and no text.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not rows:
        raise NothingToLearn("no text with a known language to learn from")
    share = F.lit(0)
    for name, n in rows.items():
        share = F.when(F.col("lang") == name, int(1e6 * min(1.0, texts_per_language / n)) + 1).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share).repartition(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in blocks(batches, "text"):
            for name in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), name))
                seen = np.bincount(trigrams(Texts.of(own.column("text"))), minlength=FEATURES)
                counts[name] = counts.get(name, 0) + seen
        names = list(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(names, pa.string()),
            "counts": pa.array([counts[n].astype(np.int64).tobytes() for n in names], pa.binary()),
        })

    languages = tuple(sorted(rows))
    totals = np.zeros((len(languages), FEATURES))
    for row in sample.select("text", "lang").mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[languages.index(row["lang"])] += np.frombuffer(row["counts"], dtype=np.int64)
    return fit(languages, totals)


def fit(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    """Weights from trigram counts per language: for each bit, the log-odds between its two sides."""
    words = codewords(len(languages))
    smoothed = counts + 0.5
    shares = smoothed / smoothed.sum(axis=1, keepdims=True)
    weights = [np.log(shares[side > 0].mean(axis=0) / shares[side < 0].mean(axis=0)) for side in words.T]
    return LanguageModel(languages, words, np.array(weights, dtype=np.float32).reshape(-1, FEATURES),
                         np.log(shares * FEATURES).astype(np.float32))


def _lettered(column: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)


def _answers(model: LanguageModel | None, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    if model is None:
        return pa.array([UNDETERMINED] * len(column), pa.string()), np.zeros(len(column))
    best, score = model.predict(Texts.of(column))
    lettered = _lettered(column)
    names = pa.array(model.languages, pa.string()).take(pa.array(best))
    return pc.if_else(lettered, names, UNDETERMINED), np.where(lettered.to_numpy(zero_copy_only=False), score, 0.0)


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: key, ``lang_pred``, ``score`` from 0 to 1 and ``ambiguous``.

    A null text and a text without a letter get ``und`` and score 0; every
    other text gets a language that the model learned. Without a model, as nothing
    could be learned, all texts get ``und``. No other column is read.
    """
    shared = Shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.load()
        for batch in blocks(batches, "text"):
            names, score = _answers(model, batch.column("text"))
            yield pa.RecordBatch.from_pydict(
                {"key": batch.column("key"), "lang_pred": names, "score": score, "ambiguous": score < CLEAR})

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    found = chosen.mapInArrow(run, f"key {kind}, lang_pred string, score double, ambiguous boolean")
    return found.withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a letter and fits the language it is nearest to, unchanged."""
    shared = Shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.load()
        for batch in blocks(batches, text):
            texts = Texts.of(batch.column(text))
            best, _ = model.predict(texts)
            yield batch.filter(pc.and_(_lettered(batch.column(text)), pa.array(model.fits(texts, best))))

    return docs.mapInArrow(run, docs.schema)
