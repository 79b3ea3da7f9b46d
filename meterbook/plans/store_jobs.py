"""Store and migration jobs over a folder of tables.

Each job writes into a fresh warehouse under the cluster's shared folder and
returns what it reads back from there, so the result is what the store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.migrate import migrate_amount, migrate_cost
from meterbook.schema import ledger_columns
from meterbook.sources.store import read_ledger, with_month_text, write_ledger
from meterbook.sources.tables import new_work_dir, read_table


def _store_round_trip(spark: SparkSession, ledger: DataFrame, kind: str) -> DataFrame:
    warehouse = new_work_dir(spark, "warehouse")
    write_ledger(ledger, warehouse, kind)
    return with_month_text(read_ledger(spark, warehouse, kind))


def write_cost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cost ledger partitioned by month and read it back."""
    return _store_round_trip(spark, read_table(spark, folder, "cost_ledger"), "cost")


def write_amount_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store the amount ledger partitioned by month and read it back."""
    return _store_round_trip(spark, read_table(spark, folder, "amount_ledger"), "amount")


def migrate_legacy_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate ``legacy_cost`` to the current layout, store it, read it back."""
    ledger = migrate_cost(read_table(spark, folder, "legacy_cost"))
    return _store_round_trip(spark, ledger, "cost").select(*ledger_columns("cost"))


def migrate_legacy_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate ``legacy_amount`` to the current layout, store it, read it back."""
    ledger = migrate_amount(read_table(spark, folder, "legacy_amount"))
    return _store_round_trip(spark, ledger, "amount").select(*ledger_columns("amount"))


WRITE_COST_LEDGER_SQL = """
SELECT user_id, utc_date, model, wallet_type, cost, currency, substr(utc_date, 1, 7) AS utc_month
FROM cost_ledger
"""

WRITE_AMOUNT_LEDGER_SQL = """
SELECT user_id, utc_date, model, api_key_name, api_key, type, price, amount,
       substr(utc_date, 1, 7) AS utc_month
FROM amount_ledger
"""

MIGRATE_LEGACY_COST_SQL = """
SELECT user_id, utc_date, model, wallet_type, cost, currency FROM legacy_cost
"""

MIGRATE_LEGACY_AMOUNT_SQL = """
SELECT user_id, utc_date, model, coalesce(api_key_name, '') AS api_key_name,
       coalesce(api_key, api_key_masked) AS api_key, type, price, amount
FROM legacy_amount
"""
