"""Report filters over the ledgers.

All filters are optional and combine with AND. An empty or missing argument
means "no filter", so rows with an empty ``api_key_name`` cannot be singled
out. Date bounds compare the date text byte by byte and are inclusive; a bound
that does not have the date shape is silently dropped, while a shaped but
impossible date (``2026-02-31``) still applies.

When the ledger is read from the month-partitioned store (it has a
``utc_month`` column), the date bounds are repeated on ``utc_month`` so Spark
prunes whole month folders: for any texts, ``d >= b`` implies
``d[:7] >= b[:7]`` and ``d <= b`` implies ``d[:7] <= b[:7]``. Empty dates live
in the NULL month partition, which is kept where the bound allows it. An
account filter likewise selects the account's ``user_bucket`` folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import is_date_shaped
from meterbook.functions.buckets import user_bucket
from meterbook.schema import BUCKET_COLUMN, CACHE_TYPES, MONTH_COLUMN


def _all(conditions) -> Column | None:
    conditions = [c for c in conditions if c is not None]
    return reduce(lambda a, b: a & b, conditions) if conditions else None


def date_range(date_from=None, date_to=None, column: str = "utc_date") -> Column | None:
    """Inclusive text bounds on a date column; unshaped bounds are dropped."""
    c = F.col(column)
    return _all(
        [
            (c >= F.lit(date_from)) if is_date_shaped(date_from) else None,
            (c <= F.lit(date_to)) if is_date_shaped(date_to) else None,
        ]
    )


def month_range(date_from=None, date_to=None) -> Column | None:
    """The partition predicate implied by ``date_range``."""
    m = F.col(MONTH_COLUMN)
    return _all(
        [
            (m >= F.lit(date_from[:7])) if is_date_shaped(date_from) else None,
            (m.isNull() | (m <= F.lit(date_to[:7]))) if is_date_shaped(date_to) else None,
        ]
    )


def _equal(column: str, value) -> Column | None:
    return (F.col(column) == F.lit(str(value))) if value not in (None, "") else None


def _apply(df: DataFrame, date_from, date_to, equalities) -> DataFrame:
    conditions = [date_range(date_from, date_to)]
    if MONTH_COLUMN in df.columns:
        conditions.append(month_range(date_from, date_to))
    user_id = dict(equalities).get("user_id")
    if BUCKET_COLUMN in df.columns and user_id not in (None, ""):
        conditions.append(F.col(BUCKET_COLUMN) == user_bucket(F.lit(str(user_id))))
    conditions += [_equal(c, v) for c, v in equalities]
    condition = _all(conditions)
    return df if condition is None else df.where(condition)


def filter_cost(
    cost: DataFrame, date_from=None, date_to=None, model=None, user_id=None, currency=None
) -> DataFrame:
    """Cost rows by date range, model, account and currency (no wallet filter)."""
    return _apply(
        cost, date_from, date_to, [("model", model), ("user_id", user_id), ("currency", currency)]
    )


def filter_amount(
    amount: DataFrame,
    date_from=None,
    date_to=None,
    model=None,
    user_id=None,
    api_key_name=None,
    type=None,
) -> DataFrame:
    """Amount rows by date range, model, account, key name and metric."""
    return _apply(
        amount,
        date_from,
        date_to,
        [("model", model), ("user_id", user_id), ("api_key_name", api_key_name), ("type", type)],
    )


def is_cache_type() -> Column:
    """Keeps the cache-hit and cache-miss metrics."""
    return F.col("type").isin(*CACHE_TYPES)
