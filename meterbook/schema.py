"""Ledger columns, keys and Spark schemas.

Every ledger value is text, exactly as exported; numbers are only derived at
report time (see ``meterbook.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The cost ledger: money spent per account, day, model and wallet.
COST_COLUMNS = ("user_id", "utc_date", "model", "wallet_type", "cost", "currency")
COST_KEY = ("user_id", "utc_date", "model", "wallet_type")

# The amount ledger: quantity used per account, day, model, key name and metric.
AMOUNT_COLUMNS = (
    "user_id",
    "utc_date",
    "model",
    "api_key_name",
    "api_key",
    "type",
    "price",
    "amount",
)
AMOUNT_KEY = ("user_id", "utc_date", "model", "api_key_name", "type")

# Every column a landed CSV record may carry, in one fixed order.
RECORD_COLUMNS = (
    "user_id",
    "utc_date",
    "model",
    "wallet_type",
    "cost",
    "currency",
    "api_key_name",
    "api_key",
    "type",
    "price",
    "amount",
)

# The two metrics the cache-token reports keep.
CACHE_TYPES = ("input_cache_hit_tokens", "input_cache_miss_tokens")

# Ledger names as reported (table names of the stored ledgers).
COST_LEDGER = "usage_cost"
AMOUNT_LEDGER = "usage_amount"

# Partition column of stored ledgers: the first 7 characters of utc_date.
MONTH_COLUMN = "utc_month"

# Second partition level under each month: a hash bucket of the account, so
# an import (one account per export) rewrites only its accounts' folders and
# per-account reports read one bucket. The count is fixed for a store:
# changing it means rewriting the store. More buckets make each import's
# rewrite smaller but add folders and files; a store of many terabytes per
# month wants a few hundred, a small store a handful.
BUCKET_COLUMN = "user_bucket"
USER_BUCKETS = 8

LEDGERS = {
    "cost": (COST_COLUMNS, COST_KEY, COST_LEDGER),
    "amount": (AMOUNT_COLUMNS, AMOUNT_KEY, AMOUNT_LEDGER),
}


def string_struct(columns) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


COST_SCHEMA = string_struct(COST_COLUMNS)
AMOUNT_SCHEMA = string_struct(AMOUNT_COLUMNS)


def ledger_columns(kind: str) -> tuple[str, ...]:
    return LEDGERS[kind][0]


def ledger_key(kind: str) -> tuple[str, ...]:
    return LEDGERS[kind][1]


def ledger_name(kind: str) -> str:
    return LEDGERS[kind][2]
