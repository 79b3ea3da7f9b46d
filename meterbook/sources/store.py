"""The ledger store: Parquet partitioned by month, with monthly summaries.

A warehouse folder holds ``usage_cost/`` and ``usage_amount/``, each
partitioned by ``utc_month`` (the first 7 characters of ``utc_date``, whatever
their shape) and, inside a month, by ``user_bucket`` (a hash bucket of
``user_id``). Reads use an explicit schema, so partition folders are never
type-inferred.

A write has three steps, each finished before the next begins:

1. New folders are written below ``writes/<ledger>/<write>/new``.
2. An empty folder ``ready-...`` beside them marks them as complete. It is the
   store's own mark and doesn't depend on any setting of the cluster.
3. The folders are moved into the ledger, and those that they replace to ``old``.

No row is written twice. If a job stops before step 3 has ended, the next write
ends it; a write without the mark never happened. Replaced folders stay in
``old``, so the ledger as it was before a write can be read without a copy until
you delete the write's folder. The store itself deletes nothing.

``usage_cost_summaries/`` and ``usage_amount_summaries/`` hold row counts, totals
and date ranges per month, bucket and currency or metric. A write renews them for
its months from the rows that it brings, and moves them with its rows.

Rows that came from landed files also keep when they arrived (the landed
columns of ``meterbook.operators.merge``), so later merges resolve by arrival
order whatever order imports run in.

An empty ``utc_date`` has an empty month, which Spark stores as its NULL
partition; ``with_month_text`` restores the text for display, while filters
keep using the raw column so month pruning still applies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from meterbook.functions.buckets import user_bucket
from meterbook.functions.dates import month_of
from meterbook.operators.merge import LANDED_COLUMNS
from meterbook.operators.summaries import SUMMARY_SCHEMA, summarize
from meterbook.schema import (
    BUCKET_COLUMN,
    MONTH_COLUMN,
    ledger_columns,
    ledger_name,
    string_struct,
)
from meterbook.sources.folders import Folders

# Folders moved at the same time; moving one is a few calls to the file system.
MOVES_AT_ONCE = 16
# The mark of a complete write says whether it replaces whole months or single buckets.
READY_MONTHS, READY_BUCKETS, DONE = "ready-months", "ready-buckets", "done"


def ledger_path(warehouse: str, kind: str) -> str:
    return f"{warehouse.rstrip('/')}/{ledger_name(kind)}"


def summaries_path(warehouse: str, kind: str) -> str:
    return f"{ledger_path(warehouse, kind)}_summaries"


def writes_path(warehouse: str, kind: str) -> str:
    return f"{warehouse.rstrip('/')}/writes/{ledger_name(kind)}"


def ledger_schema(kind: str, with_arrival: bool = False) -> T.StructType:
    schema = string_struct(ledger_columns(kind))
    if with_arrival:
        schema = (
            schema.add("landed_at", T.TimestampNTZType())
            .add("landed_path", T.StringType())
            .add("landed_entry", T.StringType())
            .add("landed_record", T.LongType())
        )
    return schema.add(MONTH_COLUMN, T.StringType()).add(BUCKET_COLUMN, T.IntegerType())


def for_ledgers(spark: SparkSession, task: Callable[[str], None], kinds: Iterable[str] = ("cost", "amount")) -> None:
    """Run a task for several ledgers at the same time; they share no folders."""
    with ThreadPoolExecutor(2, "ledgers") as pool:
        list(pool.map(inheritable_thread_target(spark)(task), kinds))


def write_ledger(df: DataFrame, warehouse: str, kind: str) -> None:
    """Write ledger rows, replacing all rows of the months they cover."""
    prepare_write(df, warehouse, kind, whole_months=True)
    publish_writes(df.sparkSession, warehouse, kind)


def prepare_write(
    df: DataFrame, warehouse: str, kind: str, whole_months: bool = False, settled: DataFrame | None = None
) -> None:
    """Write ledger rows beside the ledger, complete and marked, for ``publish_writes`` to move in.

    They replace the month-bucket folders that they cover, or whole months.
    Rows are rebalanced by partition first: adaptive execution gives each
    month-bucket folder its own tasks, splitting a large one into chunks of
    the advisory size and packing small ones together, so a folder gets a few
    large files rather than one small file per upstream task, and no task
    holds a whole big month. ``settled`` are further rows of the same folders
    that come straight from the store; they lie together already and are
    written without a shuffle.
    """
    spark = df.sparkSession
    ensure_ledger(spark, warehouse, kind)
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    write = f"{writes_path(warehouse, kind)}/{started}-{uuid.uuid4().hex[:8]}"
    rows = _placed(df, kind).hint("rebalance", MONTH_COLUMN, BUCKET_COLUMN)
    if settled is not None:
        rows = rows.unionByName(_placed(settled, kind), allowMissingColumns=True)
    (
        # Sorted by date inside a folder, so files carry useful statistics for date filters.
        rows.sortWithinPartitions(MONTH_COLUMN, BUCKET_COLUMN, "utc_date")
        .write.partitionBy(MONTH_COLUMN, BUCKET_COLUMN)
        .parquet(f"{write}/new/rows")
    )
    _renew_summaries(spark, warehouse, kind, write, whole_months)
    Folders(spark).make(f"{write}/{READY_MONTHS if whole_months else READY_BUCKETS}")


def _placed(df: DataFrame, kind: str) -> DataFrame:
    """Ledger rows with the folders that they belong to."""
    columns = list(ledger_columns(kind)) + [c for c in LANDED_COLUMNS if c in df.columns]
    return df.select(
        *columns, month_of("utc_date").alias(MONTH_COLUMN), user_bucket("user_id").alias(BUCKET_COLUMN)
    )


def _renew_summaries(spark: SparkSession, warehouse: str, kind: str, write: str, whole_months: bool) -> None:
    """Summarise the written rows; buckets that the write leaves alone keep their summaries."""
    rows = spark.read.schema(ledger_schema(kind, with_arrival=True)).parquet(f"{write}/new/rows")
    renewed = summarize(rows, kind)
    if not whole_months:
        months = Folders(spark).names(f"{write}/new/rows")
        stored = _read_folders(spark, summaries_path(warehouse, kind), months, SUMMARY_SCHEMA)
        covered = rows.select(F.col(MONTH_COLUMN).alias("_month"), F.col(BUCKET_COLUMN).alias("_bucket")).distinct()
        same_folder = F.col(MONTH_COLUMN).eqNullSafe(F.col("_month")) & (F.col(BUCKET_COLUMN) == F.col("_bucket"))
        renewed = renewed.unionByName(stored.join(covered, same_folder, "left_anti"))
    renewed.repartition(MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(f"{write}/new/summaries")


def publish_writes(spark: SparkSession, warehouse: str, kind: str) -> None:
    """Move the folders of complete writes into the ledger, oldest write first.

    Also ends what an earlier job left half done; a folder is either still in
    ``new`` or already in its place.
    """
    folders = Folders(spark)
    for name in folders.names(writes_path(warehouse, kind)):
        write = f"{writes_path(warehouse, kind)}/{name}"
        for mark in (READY_MONTHS, READY_BUCKETS):
            if folders.exists(f"{write}/{mark}"):
                months = folders.names(f"{write}/new/rows")
                moved = [("rows", month) for month in months]
                if mark == READY_BUCKETS:
                    moved = [("rows", f"{m}/{b}") for m in months for b in folders.names(f"{write}/new/rows/{m}")]
                moved += [("summaries", month) for month in folders.names(f"{write}/new/summaries")]
                places = {"rows": ledger_path(warehouse, kind), "summaries": summaries_path(warehouse, kind)}
                with ThreadPoolExecutor(MOVES_AT_ONCE, "ledger-folders") as pool:
                    list(pool.map(lambda m: _exchange(folders, write, places[m[0]], *m), moved))
                folders.move(f"{write}/{mark}", f"{write}/{DONE}")


def _exchange(folders: Folders, write: str, place: str, part: str, name: str) -> None:
    """Put one new folder in its place and keep the one that stood there."""
    target, old = f"{place}/{name}", f"{write}/old/{part}/{name}"
    if folders.exists(target):
        folders.move(target, old)
    else:
        folders.make(old)  # nothing stood there
    folders.move(f"{write}/new/{part}/{name}", target)


def _read_folders(spark: SparkSession, place: str, names: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows of some partition folders below ``place``; those that don't exist hold none."""
    folders = Folders(spark)
    stored: dict[str, set[str]] = {"": set(folders.names(place))}
    found = []
    for name in names:
        month, _, bucket = name.partition("/")
        if month in stored[""] and bucket and month not in stored:
            stored[month] = set(folders.names(f"{place}/{month}"))
        if month in stored[""] and (not bucket or bucket in stored[month]):
            found.append(f"{place}/{name}")
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", place).parquet(*found)


def touched_folders(batch: DataFrame) -> list[str]:
    """The month-bucket folders that ledger rows belong to; a store has no more than its files' folders."""
    spark = batch.sparkSession
    name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    months = batch.groupBy(month_of("utc_date").alias("month")).agg(F.collect_set(user_bucket("user_id")).alias("buckets"))
    return sorted(
        f"{name(MONTH_COLUMN, month)}/{BUCKET_COLUMN}={bucket}" for month, buckets in months.collect() for bucket in buckets)


def read_touched(spark: SparkSession, warehouse: str, kind: str, names: Iterable[str]) -> DataFrame:
    """The stored rows of some month-bucket folders, with the landed columns."""
    return _read_folders(spark, ledger_path(warehouse, kind), names, ledger_schema(kind, with_arrival=True))


def read_ledger(
    spark: SparkSession, warehouse: str, kind: str, with_arrival: bool = False
) -> DataFrame:
    """Scan a stored ledger: its columns plus ``utc_month`` (and, for merges,
    the landed columns recording when each row arrived).

    A missing store is an error, never an empty result.
    """
    schema = ledger_schema(kind, with_arrival)
    return spark.read.schema(schema).parquet(ledger_path(warehouse, kind))


def ledger_before_write(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """The ledger as it was before its last write.

    Reads the folders that the write replaced from where they were moved, and
    all others in place.
    """
    folders, writes = Folders(spark), writes_path(warehouse, kind)
    done = [name for name in folders.names(writes) if folders.exists(f"{writes}/{name}/{DONE}")]
    if not done:
        return read_ledger(spark, warehouse, kind)
    old, place, schema = f"{writes}/{done[-1]}/old/rows", ledger_path(warehouse, kind), ledger_schema(kind)
    kept = []
    for month in folders.names(place):
        replaced = set(folders.names(f"{old}/{month}"))
        if not folders.exists(f"{old}/{month}"):
            kept.append(month)
        elif folders.exists(f"{writes}/{done[-1]}/new/rows/{month}"):  # the write moved single buckets
            kept += [f"{month}/{b}" for b in folders.names(f"{place}/{month}") if b not in replaced]
    replaced = spark.read.schema(schema).parquet(old) if folders.exists(old) else spark.createDataFrame([], schema)
    return _read_folders(spark, place, kept, schema).unionByName(replaced)


def read_summaries(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """The stored summaries of a ledger (``meterbook.operators.summaries``)."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summaries_path(warehouse, kind))


def ensure_ledger(spark: SparkSession, warehouse: str, kind: str) -> None:
    """End a write that was cut short, and create the ledger, empty, where it does not exist yet."""
    publish_writes(spark, warehouse, kind)
    for path in (ledger_path(warehouse, kind), summaries_path(warehouse, kind)):
        Folders(spark).make(path)


def ensure_ledgers(spark: SparkSession, warehouse: str, skip=()) -> None:
    """``ensure_ledger`` for both ledgers but those in ``skip``."""
    for kind in ("cost", "amount"):
        if kind not in skip:
            ensure_ledger(spark, warehouse, kind)


def with_month_text(df: DataFrame) -> DataFrame:
    """The stored rows with their month as text ('' for an empty date, not
    NULL) and without the bucket column."""
    return df.withColumn(
        MONTH_COLUMN, F.coalesce(F.col(MONTH_COLUMN), month_of("utc_date"))
    ).drop(BUCKET_COLUMN)


def month_inventory(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """Per stored month: ledger, utc_month, rows, files, and ``rewritten``, whether it holds rows of landed files."""
    stored = read_ledger(spark, warehouse, kind, with_arrival=True).select(
        F.coalesce(MONTH_COLUMN, month_of("utc_date")).alias(MONTH_COLUMN),
        F.col("_metadata.file_path").alias("file"),
        F.col("landed_path").isNotNull().alias("landed"),
    )
    per_file = stored.groupBy(MONTH_COLUMN, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("landed").alias("landed"))
    return per_file.groupBy(F.lit(kind).alias("ledger"), MONTH_COLUMN).agg(
        F.sum("rows").alias("rows"), F.count("file").alias("files"), F.max("landed").alias("rewritten")
    )
