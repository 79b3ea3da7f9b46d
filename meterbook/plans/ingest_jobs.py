"""Import jobs over a folder of tables.

``export_files`` is a landing listing (one row per landed file, with its
bytes); ``cost_ledger`` and ``amount_ledger`` are the stored ledgers before
the import. Jobs that import merge the stored ledgers and the landed files
into a fresh month-partitioned warehouse under the cluster's shared folder
(one write of each merged ledger) and read the result back from the store.

Inspection jobs (routing, parsing, auditing, validation, batch dedupe) run the
same operators as the import without writing anything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators import listings, reports
from meterbook.operators.merge import dedupe_batch
from meterbook.operators.normalize import normalize
from meterbook.operators.summaries import month_summaries
from meterbook.plans.importer import (
    REPORT_COLUMNS,
    accepted_records,
    files_since,
    import_exports,
    prepare_merge,
    spread_files,
    stage_landed_files,
)
from meterbook.schema import COST_KEY, ledger_columns
from meterbook.sources import archives, csv_files, landing
from meterbook.sources.csv_files import explode_records
from meterbook.sources.exports import parsed_landed_files
from meterbook.sources.store import (
    ensure_ledgers,
    for_ledgers,
    month_inventory,
    publish_writes,
    read_ledger,
    read_summaries,
    write_ledger,
)
from meterbook.sources.tables import new_work_dir, read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


# --- inspection ------------------------------------------------------------


def route_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's kind by name: cost, amount, unmatched, archive, skipped."""
    return landing.route_export_files(_files(spark, folder))


def parse_usage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every bare landed CSV file, bound by header name."""
    return csv_files.parse_usage_csv(_files(spark, folder))


def read_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every CSV entry of every landed archive."""
    return archives.read_archive_records(_files(spark, folder))


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed archive's entry names are safe to unpack."""
    return archives.audit_archives(_files(spark, folder))


def select_export_root(spark: SparkSession, folder: str) -> DataFrame:
    """The folder of each safe landed archive whose CSV files get imported."""
    return archives.select_export_root(_files(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files parsed per document, spread over tasks like an import."""
    return parsed_landed_files(spread_files(spark, _files(spark, folder)))


def _records(spark: SparkSession, folder: str, kind: str, accepted_only: bool) -> DataFrame:
    docs = _parsed(spark, folder).where(F.col("kind") == kind)
    return explode_records(
        docs, ["path", "entry", "modification_time"], only_accepted=accepted_only
    )


def normalize_cost_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed cost record projected to the six cost columns."""
    records = _records(spark, folder, "cost", accepted_only=False)
    return normalize(records, "cost", keep=["path", "entry", "record_no"])


def normalize_amount_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed amount record projected to the eight amount columns."""
    records = _records(spark, folder, "amount", accepted_only=False)
    return normalize(records, "amount", keep=["path", "entry", "record_no"])


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed cost or amount file: records, records lacking a key field,
    and whether the file is accepted whole."""
    docs = _parsed(spark, folder).where(F.col("kind").isNotNull() & F.col("header").isNull())
    return docs.select(
        "path", "entry", "kind", "records", "missing_key_records", "accepted"
    )


def dedupe_cost_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted landed cost records collapsed to the last arrival per key."""
    records = normalize(
        _records(spark, folder, "cost", accepted_only=True),
        "cost",
        keep=["path", "entry", "modification_time", "record_no"],
    )
    return dedupe_batch(records, "cost")


def dedupe_amount_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted landed amount records collapsed to the last arrival per key."""
    records = normalize(
        _records(spark, folder, "amount", accepted_only=True),
        "amount",
        keep=["path", "entry", "modification_time", "record_no"],
    )
    return dedupe_batch(records, "amount")


# --- imports ---------------------------------------------------------------


def seeded_warehouse(spark: SparkSession, folder: str, kinds=("cost", "amount")) -> str:
    """A fresh warehouse holding the folder's stored ledgers of ``kinds``."""
    warehouse = new_work_dir(spark, "warehouse")
    for_ledgers(
        spark, lambda kind: write_ledger(read_table(spark, folder, f"{kind}_ledger"), warehouse, kind), kinds
    )
    return warehouse


def _import(spark: SparkSession, folder: str, files: DataFrame, kinds, include: str = "all"):
    """Import ``files`` over the folder's stored ledgers of ``kinds`` into a
    fresh warehouse (the stored ledgers are merged in, not copied first)."""
    warehouse = new_work_dir(spark, "warehouse")
    base = {k: read_table(spark, folder, f"{k}_ledger") for k in kinds}
    report = import_exports(spark, files, warehouse, include=include, base=base)
    return warehouse, report


def _ledger(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    return read_ledger(spark, warehouse, kind).select(*ledger_columns(kind))


def import_exports_report(spark: SparkSession, folder: str) -> DataFrame:
    """Import every landed file into both stored ledgers; one report row per file.

    Only the parts of the ledgers that received rows are written again.
    """
    report = import_exports(spark, _files(spark, folder), seeded_warehouse(spark, folder))
    return report.select(*REPORT_COLUMNS)


def merged_cost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The cost ledger after importing every landed file over the stored one."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("cost",))
    return _ledger(spark, warehouse, "cost")


def merged_amount_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The amount ledger after importing every landed file over the stored one."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("amount",))
    return _ledger(spark, warehouse, "amount")


def import_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The amount ledger after importing only the bare landed CSV files."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("amount",), include="csv")
    return _ledger(spark, warehouse, "amount")


def import_zip_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The cost ledger after importing only the landed ZIP archives."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("cost",), include="zip")
    return _ledger(spark, warehouse, "cost")


def import_since(spark: SparkSession, folder: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """The amount ledger after importing only files landed since ``since``
    (less 2 seconds), never partial downloads; the cost ledger is updated too."""
    files = files_since(_files(spark, folder), since)
    warehouse, _ = _import(spark, folder, files, ("cost", "amount"))
    return _ledger(spark, warehouse, "amount")


def import_then_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Import all landed exports, then the dashboard of the merged ledgers from their stored summaries."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("cost", "amount"))
    return reports.dashboard_from_summaries(
        read_summaries(spark, warehouse, "cost"), read_summaries(spark, warehouse, "amount")
    )


def import_then_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Import all landed exports, then spend per month and currency."""
    warehouse, _ = _import(spark, folder, _files(spark, folder), ("cost",))
    return reports.cost_summary(_ledger(spark, warehouse, "cost"), group_by="month")


def import_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """What importing every landed file changes in the stored cost ledger.

    One row per key that was added or whose cost or currency was replaced, with the
    old and new values. Only rows that came from landed files can differ, so only
    these are compared with the ledger as it was.
    """
    warehouse = seeded_warehouse(spark, folder)
    import_exports(spark, _files(spark, folder), warehouse)
    landed = read_ledger(spark, warehouse, "cost", with_arrival=True).where(F.col("landed_path").isNotNull())
    new = landed.select(*COST_KEY, F.col("cost").alias("new_cost"), F.col("currency").alias("new_currency"))
    old = read_table(spark, folder, "cost_ledger").select(
        *COST_KEY, F.col("cost").alias("old_cost"), F.col("currency").alias("old_currency"), F.lit(True).alias("stored")
    )
    same = F.col("old_cost").eqNullSafe(F.col("new_cost")) & F.col("old_currency").eqNullSafe(F.col("new_currency"))
    compared = new.join(old, list(COST_KEY), "left").where(F.col("stored").isNull() | ~same)
    change = F.when(F.col("stored").isNull(), "added").otherwise("replaced").alias("change")
    return compared.select(*COST_KEY, change, "old_cost", "old_currency", "new_cost", "new_currency")


def ledger_month_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files of every stored month once all landed files are imported, and whether the import rewrote it."""
    warehouse = seeded_warehouse(spark, folder)
    import_exports(spark, _files(spark, folder), warehouse)
    return month_inventory(spark, warehouse, "cost").unionByName(month_inventory(spark, warehouse, "amount"))


def month_summaries_after_import(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly summaries of both ledgers once all landed files are imported.

    The import renews only the summaries of months that received records.
    """
    warehouse = seeded_warehouse(spark, folder)
    import_exports(spark, _files(spark, folder), warehouse)
    cost, amount = (month_summaries(read_summaries(spark, warehouse, kind), kind) for kind in ("cost", "amount"))
    return cost.unionByName(amount)


def _answers_during_import(spark: SparkSession, folder: str, kinds, answer) -> DataFrame:
    """What ``answer`` gives while an import merges into the ledgers, and after it.

    The stored ledgers of ``kinds`` are put in a fresh warehouse and the landed
    files are staged. The import then merges in a background thread, beside the
    ledgers, while ``answer`` reads them in place. Merged folders are moved in only
    when both are done, so the first answers are given before the import ends. The
    answers are labelled ``before_import`` and ``after_import`` in
    ``ledger_state``: each describes one consistent ledger state, never a mix.
    """
    warehouse = seeded_warehouse(spark, folder, kinds)
    ensure_ledgers(spark, warehouse)
    work = new_work_dir(spark, "import")
    staged = stage_landed_files(spark, _files(spark, folder), work)

    def merge():
        for k in ("cost", "amount"):
            prepare_merge(spark, accepted_records(staged, k), warehouse, k)

    with ThreadPoolExecutor(1, "ledger-import") as background:
        merging = background.submit(merge)
        stored = {k: _ledger(spark, warehouse, k) for k in kinds}
        answer(stored).write.parquet(f"{work}/answers/ledger_state=before_import")
        merging.result()
    for k in ("cost", "amount"):
        publish_writes(spark, warehouse, k)
    stored = {k: _ledger(spark, warehouse, k) for k in kinds}
    answer(stored).write.parquet(f"{work}/answers/ledger_state=after_import")
    answers = spark.read.parquet(f"{work}/answers")
    return answers.select("ledger_state", *[c for c in answers.columns if c != "ledger_state"])


def reports_during_import(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard as answered while an import rewrites the ledgers, and after it."""
    return _answers_during_import(
        spark, folder, ("cost", "amount"), lambda ledgers: reports.dashboard(ledgers["cost"], ledgers["amount"])
    )


def listing_during_import(spark: SparkSession, folder: str) -> DataFrame:
    """Two pages of the cost listing as answered while an import rewrites the ledger, and after it.

    One page is the first, the other starts where the ledger ended before the
    import; it is empty then, and still has its total.
    """
    end = read_table(spark, folder, "cost_ledger").count()
    return _answers_during_import(
        spark,
        folder,
        ("cost",),
        lambda ledgers: listings.answer_cost(ledgers["cost"]).unionByName(
            listings.answer_cost(ledgers["cost"], offset=end)
        ),
    )
