"""Landed export files and how each is routed, by name alone.

A landing listing has the columns of Spark's ``binaryFile`` source, renamed to
snake case: ``path``, ``modification_time``, ``length`` and ``content``. Only
the base name (text after the last ``/``) decides what a file is; matching
ignores case:

* ``cost``      -- ``cost-<at least one character>.csv``
* ``amount``    -- ``amount-<at least one character>.csv``
* ``unmatched`` -- any other ``.csv`` (``cost-.csv``, ``notes.csv``)
* ``archive``   -- ``.zip``
* ``skipped``   -- everything else, including partial downloads
  (``.zip.part``, ``.crdownload``, ``.tmp``) and notes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COST_FILE = r"(?is)^cost-.+\.csv\z"
AMOUNT_FILE = r"(?is)^amount-.+\.csv\z"
CSV_FILE = r"(?i)\.csv\z"
ZIP_FILE = r"(?i)\.zip\z"
PARTIAL_DOWNLOAD = r"(?i)\.(crdownload|tmp|part)\z"

# DuckDB (RE2) twins of the name patterns, for reference queries.
COST_FILE_RE2 = r"(?is)^cost-.+\.csv$"
AMOUNT_FILE_RE2 = r"(?is)^amount-.+\.csv$"


def base_name(path) -> Column:
    """Text after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"[^/]*\z", 0)


def file_kind(name: Column) -> Column:
    """Route a base name to cost, amount, unmatched, archive or skipped."""
    return (
        F.when(name.rlike(COST_FILE), F.lit("cost"))
        .when(name.rlike(AMOUNT_FILE), F.lit("amount"))
        .when(name.rlike(CSV_FILE), F.lit("unmatched"))
        .when(name.rlike(ZIP_FILE), F.lit("archive"))
        .otherwise(F.lit("skipped"))
    )


def from_binary_listing(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's ``binaryFile`` source to a landing listing."""
    renames = {"modificationTime": "modification_time"}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def route_export_files(files: DataFrame) -> DataFrame:
    """One row per landed file: ``path`` and ``kind``."""
    return files.select("path", file_kind(base_name("path")).alias("kind"))


def is_partial_download(path) -> Column:
    return base_name(path).rlike(PARTIAL_DOWNLOAD)


def utc_time(column) -> Column:
    """A point in time as its UTC clock time, whatever the session's time zone."""
    return F.to_utc_timestamp(column, F.current_timezone()).cast("timestamp_ntz")


def read_landing(spark, path: str) -> DataFrame:
    """Every file under a landing folder (recursively) as a landing listing."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return from_binary_listing(files).withColumn(
        "modification_time", utc_time("modification_time")
    )
