"""Bringing ledgers of an older layout into the current one.

Cost: the six ledger columns are taken by name, in any order; extra columns
are dropped. A layout lacking any of the six migrates to an empty ledger.

Amount: ``user_id``, ``utc_date``, ``model``, ``type``, ``price`` and
``amount`` are copied; ``api_key_name`` becomes ``''`` where NULL;
``api_key`` is the first non-NULL of ``api_key`` and the older
``api_key_masked`` (whichever exist), so an empty ``api_key`` wins over a
masked value. A layout lacking any of ``user_id``, ``utc_date``, ``model`` or
``type`` migrates to an empty ledger; a lacking ``api_key_name``, ``price`` or
``amount`` is filled with ``''``, NULL and NULL.

A migration fails, before anything is written, when a required column is NULL
in some row or a key repeats. Both checks run as one partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.schema import AMOUNT_COLUMNS, AMOUNT_KEY, COST_COLUMNS, COST_KEY, string_struct

AMOUNT_REQUIRED = ("user_id", "utc_date", "model", "type")


class MigrationError(ValueError):
    """The old ledger cannot be migrated: NULL keys or repeated keys."""


def _empty(df: DataFrame, columns) -> DataFrame:
    return df.sparkSession.createDataFrame([], string_struct(columns))


def conform_cost(old: DataFrame) -> DataFrame:
    """The old cost ledger in the current six-column layout (lazy, unchecked)."""
    if not set(COST_COLUMNS) <= set(old.columns):
        return _empty(old, COST_COLUMNS)
    return old.select(*[F.col(c).cast("string").alias(c) for c in COST_COLUMNS])


def conform_amount(old: DataFrame) -> DataFrame:
    """The old amount ledger in the current eight-column layout (lazy, unchecked)."""
    present = set(old.columns)
    if not set(AMOUNT_REQUIRED) <= present:
        return _empty(old, AMOUNT_COLUMNS)
    key_sources = [F.col(c) for c in ("api_key", "api_key_masked") if c in present]
    projection = {
        "user_id": F.col("user_id"),
        "utc_date": F.col("utc_date"),
        "model": F.col("model"),
        "api_key_name": F.coalesce(F.col("api_key_name"), F.lit(""))
        if "api_key_name" in present
        else F.lit(""),
        "api_key": F.coalesce(*key_sources) if key_sources else F.lit(None),
        "type": F.col("type"),
        "price": F.col("price") if "price" in present else F.lit(None),
        "amount": F.col("amount") if "amount" in present else F.lit(None),
    }
    return old.select(*[projection[c].cast("string").alias(c) for c in AMOUNT_COLUMNS])


def check_migration(ledger: DataFrame, key, required) -> None:
    """Raise ``MigrationError`` when a required column is NULL or a key repeats."""
    null_required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    per_key = ledger.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.max(null_required.cast("int")).alias("nulls")
    )
    verdict = per_key.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("most"),
        F.coalesce(F.max("nulls"), F.lit(0)).alias("nulls"),
    ).first()
    if verdict["nulls"]:
        raise MigrationError(f"a required column ({', '.join(required)}) is NULL in some row")
    if verdict["most"] > 1:
        raise MigrationError(f"a key ({', '.join(key)}) appears more than once")


def migrate_cost(old: DataFrame) -> DataFrame:
    """Conform and check an old cost ledger."""
    ledger = conform_cost(old)
    check_migration(ledger, COST_KEY, COST_COLUMNS)
    return ledger


def migrate_amount(old: DataFrame) -> DataFrame:
    """Conform and check an old amount ledger."""
    ledger = conform_amount(old)
    check_migration(ledger, AMOUNT_KEY, AMOUNT_REQUIRED)
    return ledger
