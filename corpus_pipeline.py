"""A corpus pipeline: from raw documents to packed training sequences.

``run(spark, folder)`` applies the stages in order to the folder's ``documents``
table. Each stage gets what the one before it kept, reread from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import decontaminate, jaccard, language_id, packing, repeats
from meterbook.llm.tokens import tokenizer_json
from meterbook.sources.tables import new_work_dir, read_table

SEQUENCE_TOKENS, END_ID = 1024, 2
#: Bytes of a passage that may stand only once; fifty words of English have about 300.
PASSAGE_BYTES = 250


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fit no language of the labelled ones; without labels, keep all."""
    try:
        model = language_id.train(docs)
    except language_id.NothingToLearn:
        return docs
    return language_id.keep_identified(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of `PASSAGE_BYTES` or more that occur more than once; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs, length=PASSAGE_BYTES)
    cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.length(F.trim("text")) > 0)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    pieces = packing.cut(docs, tokenizer_json(), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, new_work_dir(spark, "packing"), SEQUENCE_TOKENS).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; every result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
