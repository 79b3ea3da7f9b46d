"""Landed exports as CSV documents ready to import.

A bare ``cost-*.csv`` or ``amount-*.csv`` file is one document. A safe archive
with an export root contributes the cost and amount CSVs lying directly in
that root; entries elsewhere (an older export folder, a stray CSV) are
ignored. Every document carries its arrival order: the file's modification
time, its path, the entry name (``''`` for a bare file), then record position.

``parsed_landed_files`` also carries the per-archive verdict so the import can
report unsafe and rootless archives without reading them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sources.archives import read_archives, with_archive_verdict
from meterbook.sources.csv_files import (
    PIECE_COLUMNS,
    missing_key_records,
    parse_documents,
    record_count,
    utf8_text,
    whole_document,
)
from meterbook.sources.landing import base_name, file_kind

DOCUMENT_COLUMNS = ("path", "entry", "modification_time", "kind", "text", *PIECE_COLUMNS)


def bare_documents(files: DataFrame) -> DataFrame:
    """Bare cost and amount CSV files as documents."""
    routed = files.select(
        "path", "modification_time", "content", file_kind(base_name("path")).alias("kind")
    )
    return routed.where(F.col("kind").isin("cost", "amount")).select(
        "path",
        F.lit("").alias("entry"),
        "modification_time",
        "kind",
        utf8_text("content").alias("text"),
        *whole_document(),
    )


def archive_documents_and_verdicts(files: DataFrame) -> DataFrame:
    """One row per archive entry to import, or piece of one, each with its archive's verdict.

    Columns: path, entry, modification_time, kind, text, the piece columns and the archive
    verdict (read_error, unsafe_entries, root). Documents are the chosen
    root's cost and amount files of safe archives; an archive with none gets
    one row with NULL ``entry`` and ``kind``.
    """
    verdict = with_archive_verdict(read_archives(files))
    importable = F.coalesce(F.col("safe") & F.col("root").isNotNull(), F.lit(False))

    def chosen(e):
        return importable & (e["folder"] == F.col("root")) & (e["is_cost"] | e["is_amount"])

    # The directory's own row stays for an archive that imports nothing, so its
    # status needs no second read.
    entry = F.get("facts", F.col("piece.place"))
    rows = verdict.where(
        F.when(F.col("piece").isNull(), ~F.exists("facts", chosen)).otherwise(chosen(entry))
    ).select(
        F.col("archive").alias("path"),
        "modification_time",
        "read_error",
        "unsafe_entries",
        "root",
        "piece",
        entry.alias("e"),
    )
    return rows.select(
        "path",
        F.col("e.name").alias("entry"),
        "modification_time",
        F.when(F.col("e.is_cost"), F.lit("cost"))
        .when(F.col("e.is_amount"), F.lit("amount"))
        .alias("kind"),
        "piece.text",
        *[f"piece.{c}" for c in PIECE_COLUMNS],
        "read_error",
        "unsafe_entries",
        "root",
    )


def parsed_landed_files(files: DataFrame, bare: bool = True, archives: bool = True) -> DataFrame:
    """Every landed document parsed and validated, one row per document or piece
    of one, plus one row (``entry`` NULL) for each archive that imports nothing.
    A document's first or only piece has no ``header``; the verdict is the whole document's.

    Columns: path, entry, modification_time, kind, header, before, names, lines, field_counts, records,
    missing_key_records, accepted, read_error, unsafe_entries, root.
    """
    parts = []
    if bare:
        parts.append(
            bare_documents(files).select(
                *DOCUMENT_COLUMNS,
                F.lit(None).cast("string").alias("read_error"),
                F.lit(None).cast("long").alias("unsafe_entries"),
                F.lit(None).cast("string").alias("root"),
            )
        )
    if archives:
        parts.append(archive_documents_and_verdicts(files))
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    keep = ["path", "entry", "modification_time", "kind", "read_error", "unsafe_entries", "root"]
    parsed = parse_documents(docs, keep)
    missing = missing_key_records(F.col("kind"))
    return parsed.select(
        *keep,
        "header",
        "before",
        "names",
        "lines",
        "field_counts",
        F.when(F.col("kind").isNotNull(), record_count()).alias("records"),
        F.when(F.col("kind").isNotNull(), missing).alias("missing_key_records"),
    ).withColumn("accepted", F.col("missing_key_records") == 0)
