"""Projecting landed records to the ledger layouts.

Cost: a lacking ``cost`` or ``currency`` becomes ``''``; key columns pass as
they are (a lacking one stays NULL and fails validation).

Amount: a lacking ``api_key_name`` or ``type`` becomes ``''``; a lacking
``api_key`` is NULL while an empty one stays ``''``; ``price`` and ``amount``
are NULL when lacking or empty, otherwise unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.schema import AMOUNT_COLUMNS, COST_COLUMNS


def _blank_is_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _cost_projection() -> dict:
    return {
        "user_id": F.col("user_id"),
        "utc_date": F.col("utc_date"),
        "model": F.col("model"),
        "wallet_type": F.col("wallet_type"),
        "cost": F.coalesce(F.col("cost"), F.lit("")),
        "currency": F.coalesce(F.col("currency"), F.lit("")),
    }


def _amount_projection() -> dict:
    return {
        "user_id": F.col("user_id"),
        "utc_date": F.col("utc_date"),
        "model": F.col("model"),
        "api_key_name": F.coalesce(F.col("api_key_name"), F.lit("")),
        "api_key": F.col("api_key"),
        "type": F.coalesce(F.col("type"), F.lit("")),
        "price": _blank_is_null("price"),
        "amount": _blank_is_null("amount"),
    }


def normalize_cost(records: DataFrame, keep=()) -> DataFrame:
    """``keep`` columns followed by the six cost ledger columns."""
    projection = _cost_projection()
    return records.select(*keep, *[projection[c].alias(c) for c in COST_COLUMNS])


def normalize_amount(records: DataFrame, keep=()) -> DataFrame:
    """``keep`` columns followed by the eight amount ledger columns."""
    projection = _amount_projection()
    return records.select(*keep, *[projection[c].alias(c) for c in AMOUNT_COLUMNS])


def normalize(records: DataFrame, kind: str, keep=()) -> DataFrame:
    return normalize_cost(records, keep) if kind == "cost" else normalize_amount(records, keep)
