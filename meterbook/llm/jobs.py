"""Jobs over a folder of tables: each takes (spark, folder) and returns one row per record.

Tables read: ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import (
    decontaminate, html_text, jaccard, language_id, language_model, packing, periodic_runs, quality, repeats, resampling,
    shards, token_files, warc)
from meterbook.llm.tokens import tokenizer_json
from meterbook.sources.tables import new_work_dir, read_table

SHARDS = 24


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark, and of which items."""
    found = decontaminate.find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts behind the basic quality rules and the verdict of the whole cascade."""
    docs = read_table(spark, folder, "documents")
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality.apply_rules(docs, quality.order_rules(docs), measured)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *measured, failed.alias("base_failed"),
                        (~failed & F.col("rejected_by").isNull()).alias("kept"))


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as evenly filled shards in random order; give each one's place as read back."""
    docs = read_table(spark, folder, "documents")
    path = new_work_dir(spark, "shards")
    shards.write_shards(docs, path, SHARDS)
    text = F.col("record.text")
    return shards.read_shards(spark, path, docs).select(
        "record.doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _checksum_of_id(n: int, rest: int) -> Column:
    """Whether the checksum of doc_id, written as text, leaves ``rest`` when divided by n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == rest


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    try:
        model = language_id.train(docs.where(~_checksum_of_id(4, 2)))
    except language_id.NothingToLearn:
        model = None
    return language_id.identify(docs, model).select(
        "doc_id", _checksum_of_id(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents into token files; give each one's place and checksum as read back."""
    path = new_work_dir(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_tokens(docs, path, tokenizer_json(), end_id=0)
    return token_files.checksums(spark, path).withColumnRenamed("key", "doc_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the encoded documents into as few sequences of 1024 tokens as possible."""
    pieces = packing.cut(read_table(spark, folder, "documents"), tokenizer_json(), end_id=2)
    return packing.pack(pieces, new_work_dir(spark, "packing")).withColumnRenamed("key", "doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives; give each one's record as read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_captures(spark, path).select(
        F.col("page").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word shingles are at least 75 percent the same."""
    return jaccard.group_similar(read_table(spark, folder, "documents"), new_work_dir(spark, "jaccard"))


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out of training."""
    held_out = _checksum_of_id(7, 2)
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its bytes stand in 400-byte strings that occur elsewhere, and what stays."""
    return repeats.measure_repeats(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark's texts more often; give everyone's score and rank."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(spark, docs, target, new_work_dir(spark, "resampling"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document, its passages that repeat at once: their number, the one repeated most often, and what stays."""
    found = periodic_runs.find_runs(docs)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.aggregate(  # of equal ones the first stays
        "runs", F.get("runs", 0), lambda best, r: F.when(
            r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda text: F.concat(text, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
