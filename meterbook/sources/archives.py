"""ZIP export archives, read in memory on the executors.

Each landed archive becomes one row carrying an array of its entries (name,
directory flag, entry time and size), followed by one row for each piece of a
``.csv`` entry's text, which carries that array too. Nothing is unpacked to disk.
Deciding whether an archive is safe and which of its folders holds the export is
then plain Spark array functions on each row, so an archive is never shuffled or
joined back to its bytes, and an entry may be of any size.

Entry names are read with ``\\`` as ``/`` and leading ``/`` dropped:

* an archive is unsafe when any non-directory entry contains ``..`` anywhere;
* the export root is the folder named like the archive (base name minus its
  extension) if a cost CSV lies directly in it, else the top level if one
  does, else the direct subfolder holding one whose newest entry is newest
  (ties: the smaller name), else none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.sources import zipread
from meterbook.sources.csv_files import PIECE_COLUMNS, PIECE_FIELDS, document_records
from meterbook.sources.landing import AMOUNT_FILE, COST_FILE, ZIP_FILE, base_name

ENTRY_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("entry_time", T.TimestampNTZType()),
        T.StructField("size", T.LongType()),
    ]
)

#: A piece of an entry's text: the entry's place in the directory, and what ``csv_files`` needs of the rest.
PIECE_TYPE = T.StructType(
    [
        T.StructField("place", T.IntegerType()),
        T.StructField("text", T.StringType()),
        *PIECE_FIELDS,
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("read_error", T.StringType()),
        T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
        T.StructField("piece", PIECE_TYPE),
    ]
)


def read_archives(files: DataFrame, with_text: bool = True) -> DataFrame:
    """Landed ``.zip`` files as one row each: archive, modification_time,
    read_error and the array of entries; ``piece`` is NULL. With ``with_text``
    the pieces of their CSV entries follow, a row each; without it only the
    archives' directories are read and no entry is decoded."""
    zips = files.where(base_name("path").rlike(ZIP_FILE)).select(
        "path", "modification_time", "content"
    )
    return zips.mapInArrow(zipread.archive_batches if with_text else zipread.archive_listings, ARCHIVE_SCHEMA)


# --- per-entry facts -----------------------------------------------------


def normalized_name(name: Column) -> Column:
    """Entry name with ``\\`` read as ``/`` and leading ``/`` dropped."""
    return F.regexp_replace(F.translate(name, "\\", "/"), "^/+", "")


def _folder(norm: Column) -> Column:
    return F.regexp_extract(norm, r"^([\s\S]*)/", 1)


def _leaf(norm: Column) -> Column:
    return F.regexp_extract(norm, r"[^/]*\z", 0)


def entry_facts(entries: Column) -> Column:
    """Add normalised name, folder, leaf and cost/amount flags to each entry."""

    def facts(e):
        norm = normalized_name(e["name"])
        leaf = _leaf(norm)
        return F.struct(
            e["name"].alias("name"),
            e["is_dir"].alias("is_dir"),
            e["entry_time"].alias("entry_time"),
            norm.alias("norm"),
            _folder(norm).alias("folder"),
            (~e["is_dir"] & leaf.rlike(COST_FILE)).alias("is_cost"),
            (~e["is_dir"] & leaf.rlike(AMOUNT_FILE)).alias("is_amount"),
            (~e["is_dir"] & F.instr(norm, "..").cast("boolean")).alias("unsafe"),
        )

    return F.transform(entries, facts)


def archive_stem(path) -> Column:
    """Base name of the archive without its extension (as ``path.extname``)."""
    return F.regexp_replace(base_name(path), r"(?<=.)\.[^./]*\z", "")


def _file_count(facts: Column) -> Column:
    return F.size(F.filter(facts, lambda e: ~e["is_dir"]))


def _unsafe_count(facts: Column) -> Column:
    return F.size(F.filter(facts, lambda e: e["unsafe"]))


def export_root(facts: Column, stem: Column) -> Column:
    """The folder whose CSV files are imported, or NULL when none qualifies."""
    cost_folders = F.array_distinct(
        F.transform(F.filter(facts, lambda e: e["is_cost"]), lambda e: e["folder"])
    )
    subfolders = F.filter(cost_folders, lambda f: (f != "") & ~f.contains("/"))

    def newest(f):
        inside = F.filter(facts, lambda e: e["norm"].startswith(F.concat(f, F.lit("/"))))
        return F.struct(
            F.array_max(F.transform(inside, lambda e: e["entry_time"])).alias("newest"),
            f.alias("folder"),
        )

    def newest_first(a, b):
        return (
            F.when(a["newest"] > b["newest"], -1)
            .when(a["newest"] < b["newest"], 1)
            .when(a["newest"].isNull() & b["newest"].isNotNull(), 1)
            .when(a["newest"].isNotNull() & b["newest"].isNull(), -1)
            .when(a["folder"] < b["folder"], -1)
            .when(a["folder"] > b["folder"], 1)
            .otherwise(0)
        )

    ranked = F.array_sort(F.transform(subfolders, newest), newest_first)
    return (
        F.when(F.array_contains(cost_folders, stem), stem)
        .when(F.array_contains(cost_folders, F.lit("")), F.lit(""))
        .otherwise(F.get(ranked, 0)["folder"])
    )


def with_archive_verdict(archives: DataFrame) -> DataFrame:
    """Add entry facts, counts, the safety verdict and the chosen root."""
    facts = archives.select(
        "archive",
        "modification_time",
        "read_error",
        "piece",
        entry_facts(F.col("entries")).alias("facts"),
        archive_stem("archive").alias("_stem"),
    )
    return facts.select(
        "archive",
        "modification_time",
        "read_error",
        "piece",
        "facts",
        _file_count(F.col("facts")).cast("long").alias("file_entries"),
        _unsafe_count(F.col("facts")).cast("long").alias("unsafe_entries"),
        F.when(F.col("read_error").isNull(), export_root(F.col("facts"), F.col("_stem"))).alias(
            "root"
        ),
    ).withColumn("safe", F.col("unsafe_entries") == 0)


def audit_archives(files: DataFrame) -> DataFrame:
    """Per landed archive: file_entries, unsafe_entries and safe."""
    return with_archive_verdict(read_archives(files, with_text=False)).select(
        "archive", "file_entries", "unsafe_entries", "safe"
    )


def select_export_root(files: DataFrame) -> DataFrame:
    """Per safe landed archive: the chosen root and its cost and amount file counts."""
    verdict = with_archive_verdict(read_archives(files, with_text=False)).where("safe")
    in_root = F.filter(F.col("facts"), lambda e: e["folder"] == F.col("root"))
    return verdict.select(
        "archive",
        "root",
        F.coalesce(F.size(F.filter(in_root, lambda e: e["is_cost"])), F.lit(0)).cast("int").alias(
            "cost_files"
        ),
        F.coalesce(F.size(F.filter(in_root, lambda e: e["is_amount"])), F.lit(0)).cast("int").alias(
            "amount_files"
        ),
    )


def archive_csv_entries(files: DataFrame) -> DataFrame:
    """Every ``.csv`` file entry of every landed archive, safe or not:
    (archive, entry, text), in pieces."""
    pieces = read_archives(files).where(F.col("piece").isNotNull())
    return pieces.select(
        "archive",
        F.get("entries", F.col("piece.place"))["name"].alias("entry"),
        "piece.text",
        *[f"piece.{c}" for c in PIECE_COLUMNS],
    )


def read_archive_records(files: DataFrame) -> DataFrame:
    """Records of every CSV entry of every landed archive, tagged with archive,
    entry and position."""
    return document_records(archive_csv_entries(files), ["archive", "entry"])


def read_usage_archives(spark, path: str) -> DataFrame:
    """Records of every CSV entry of every ``.zip`` under a landing folder."""
    from meterbook.sources.landing import read_landing

    return read_archive_records(read_landing(spark, path))
