"""Importing landed export files into the ledger store.

The plan, for any number of landed files (a batch listing or one streaming
micro-batch):

1. Route every file by name; parse bare cost/amount CSVs and the root CSVs of
   safe archives, and validate each file whole (every record must carry its
   key fields). This stage reads each file once, runs per file with no
   shuffle, and writes the records (with their file's verdict) to a staging
   table in the shared work folder, which cuts the lineage: later stages,
   and any retry after a lost executor, start from it.
2. Per ledger, explode the accepted documents into records, normalise them,
   and merge them last-write-wins over the stored rows of the month and
   account-bucket folders they touch only (the names of touched folders are
   read on the driver, and only those folders are listed and scanned).
3. Replace exactly those month-bucket folders in the ledger; an export holds
   one account, so an import touches one bucket of each of its months.
   The merged rows are complete beside the ledger before any folder is
   replaced, so the ledger can be read while the import merges, and an import
   that follows a failure first ends the replacement. Other months are
   not rewritten. Merges are idempotent, so re-running an import converges
   to the same ledger.
4. Report one row per landed file: its status and record counts.

Statuses: ``skipped`` (not .csv or .zip, including partial downloads),
``unmatched`` (a .csv named neither cost-* nor amount-*), ``rejected`` (a bare
CSV failing validation), ``unsafe`` (an archive entry name contains ``..``),
``no_root`` (no folder of the archive holds a cost CSV, or it is unreadable),
``empty`` (an archive whose accepted files hold no records) and ``imported``.
``cost_rows`` and ``amount_rows`` count records of accepted files before
merging; ``rejected_files`` counts failed files.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators.merge import merge_parts
from meterbook.operators.normalize import normalize
from meterbook.sources.csv_files import explode_records
from meterbook.sources.exports import parsed_landed_files
from meterbook.sources.landing import CSV_FILE, ZIP_FILE, base_name, file_kind, is_partial_download
from meterbook.sources.store import (
    ensure_ledgers,
    for_ledgers,
    prepare_write,
    publish_writes,
    read_touched,
    touched_folders,
)
from meterbook.sources.tables import new_work_dir

REPORT_COLUMNS = ("path", "status", "cost_rows", "amount_rows", "rejected_files")

# Archives are whole rows in the Arrow batches of the ZIP reader; keep batches
# small so a task never holds thousands of archives at once.
ARROW_RECORDS_PER_BATCH = "64"


@contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Temporarily set session configuration around the actions of a job."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Landed bytes one parse task should take. Archives hold many times their size in
# text, so this is a few seconds of work.
SPREAD_BYTES_PER_TASK = 2 << 20


def spread_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Spread landed files evenly over parse tasks.

    The partitions of a listing don't tell how its files lie in them: a Parquet
    row group is read by one task, however many tasks there are. Files are
    therefore hashed by path into as many tasks as the landed bytes call for;
    the shuffle moves compressed bytes once. Small listings stay as
    they are: starting more Python workers would cost more than it saves.
    """
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    wanted = -(-total // SPREAD_BYTES_PER_TASK)
    return files.repartition(int(wanted), "path") if wanted > 1 else files


# Per-file columns repeated on every staged record row.
FILE_COLUMNS = (
    "path",
    "entry",
    "modification_time",
    "kind",
    "read_error",
    "unsafe_entries",
    "root",
    "records",
    "missing_key_records",
    "accepted",
)


def stage_landed_files(
    spark: SparkSession, files: DataFrame, work: str, bare: bool = True, archives: bool = True
) -> DataFrame:
    """Parse and validate landed files once and keep the records in ``work``.

    One row per record, carrying its file's verdict; a file without records
    (or an archive importing nothing) keeps one row with a NULL ``record_no``.
    Later steps are plain filtered scans of this table.
    """
    path = f"{work}/records"
    spread = spread_files(spark, files)
    parsed = parsed_landed_files(spread, bare=bare, archives=archives)
    staged = explode_records(parsed, FILE_COLUMNS, keep_empty=True)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": ARROW_RECORDS_PER_BATCH}):
        staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def accepted_records(staged: DataFrame, kind: str) -> DataFrame:
    """Normalised records of the accepted files of one kind, with arrival."""
    records = staged.where(
        (F.col("kind") == kind) & F.col("accepted") & F.col("record_no").isNotNull()
    )
    return normalize(records, kind, keep=["path", "entry", "modification_time", "record_no"])


def prepare_merge(
    spark: SparkSession, batch: DataFrame, warehouse: str, kind: str, base: DataFrame | None = None
) -> None:
    """Merge records over the stored ledger, beside it; ``publish_writes`` then replaces the touched folders.

    With ``base`` (a ledger table not yet in the store, such as an existing
    ledger being brought under management) the merge runs over all of its
    rows instead and the whole merged ledger is written once.
    """
    if base is not None:
        settled, merged = merge_parts(base, batch, kind)
        prepare_write(settled.unionByName(merged), warehouse, kind)
        return
    touched = touched_folders(batch)
    if touched:
        settled, merged = merge_parts(read_touched(spark, warehouse, kind, touched), batch, kind)
        prepare_write(merged, warehouse, kind, settled=settled)


def merge_into_ledger(
    spark: SparkSession, batch: DataFrame, warehouse: str, kind: str, base: DataFrame | None = None
) -> None:
    """Merge records into the stored ledger; rewrite only the touched month-bucket folders."""
    prepare_merge(spark, batch, warehouse, kind, base)
    publish_writes(spark, warehouse, kind)


def file_report(files: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per landed file: path, status, counts and a reason."""
    is_record = F.col("record_no").isNotNull()
    per_file = staged.groupBy("path").agg(
        F.max("read_error").alias("read_error"),
        F.max("unsafe_entries").alias("unsafe_entries"),
        F.max(F.col("root").isNotNull()).alias("has_root"),
        F.count_if(is_record & F.col("accepted") & (F.col("kind") == "cost")).alias("cost_rows"),
        F.count_if(is_record & F.col("accepted") & (F.col("kind") == "amount")).alias("amount_rows"),
        F.count_distinct(F.when(F.col("kind").isNotNull() & ~F.col("accepted"), F.col("entry"))).alias(
            "rejected_files"
        ),
    )
    listing = files.select("path", file_kind(base_name("path")).alias("kind"))
    joined = listing.join(per_file, "path", "left")
    cost_rows = F.coalesce(F.col("cost_rows"), F.lit(0)).cast("long")
    amount_rows = F.coalesce(F.col("amount_rows"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected_files"), F.lit(0)).cast("long")
    kind = F.col("kind")
    status = (
        F.when(kind.isin("skipped", "unmatched"), kind)
        .when(kind.isin("cost", "amount"), F.when(rejected > 0, "rejected").otherwise("imported"))
        .when(F.col("read_error").isNotNull(), "no_root")
        .when(F.col("unsafe_entries") > 0, "unsafe")
        .when(~F.coalesce(F.col("has_root"), F.lit(False)), "no_root")
        .when(cost_rows + amount_rows > 0, "imported")
        .otherwise("empty")
    )
    reason = (
        F.when(kind == "skipped", "not a .csv or .zip file")
        .when(kind == "unmatched", "CSV name is neither cost-*.csv nor amount-*.csv")
        .when(rejected > 0, "a record lacks a key field")
        .when(F.col("read_error").isNotNull(), F.col("read_error"))
        .when(F.col("unsafe_entries") > 0, "entry name contains '..'")
        .when((kind == "archive") & ~F.coalesce(F.col("has_root"), F.lit(False)), "no folder holds a cost CSV")
    )
    counted = kind.isin("cost", "amount", "archive")
    return joined.select(
        "path",
        status.alias("status"),
        F.when(counted, cost_rows).otherwise(0).cast("long").alias("cost_rows"),
        F.when(counted, amount_rows).otherwise(0).cast("long").alias("amount_rows"),
        F.when(counted, rejected).otherwise(0).cast("long").alias("rejected_files"),
        reason.alias("reason"),
    )


def import_exports(
    spark: SparkSession,
    files: DataFrame,
    warehouse: str,
    *,
    include: str = "all",
    work: str | None = None,
    base: dict | None = None,
) -> DataFrame:
    """Import landed files into the warehouse; returns the per-file report.

    ``include`` chooses the files taking part: ``'all'``, ``'csv'`` (bare CSV
    files only) or ``'zip'`` (archives only); the report covers exactly
    those. It is computed from the staged documents and safe to reread.

    ``base`` optionally maps 'cost' and/or 'amount' to a stored ledger given
    as a table (not yet in the warehouse); those ledgers are merged whole
    and written once, instead of being copied into the store first.
    """
    work = work or new_work_dir(spark, "import")
    base = base or {}
    ensure_ledgers(spark, warehouse, skip=tuple(base))
    participating = select_files(files, include)
    staged = stage_landed_files(
        spark, participating, work, bare=include in ("all", "csv"), archives=include in ("all", "zip")
    )
    for_ledgers(
        spark, lambda kind: merge_into_ledger(spark, accepted_records(staged, kind), warehouse, kind, base.get(kind))
    )
    report_path = f"{work}/report"
    file_report(participating, staged).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def select_files(files: DataFrame, include: str = "all") -> DataFrame:
    """Landed files taking part in an import: all, bare CSVs or archives."""
    if include == "all":
        return files
    if include == "csv":
        return files.where(base_name("path").rlike(CSV_FILE))
    if include == "zip":
        return files.where(base_name("path").rlike(ZIP_FILE))
    raise ValueError(f"include must be 'all', 'csv' or 'zip', not {include!r}")


def files_since(files: DataFrame, since) -> DataFrame:
    """Files a watcher restarted at ``since`` would take: landed at or after
    ``since`` minus 2 seconds, and never a partial download."""
    start = F.lit(since).cast("timestamp_ntz") - F.expr("INTERVAL 2 SECONDS")
    return files.where((F.col("modification_time") >= start) & ~is_partial_download("path"))
