"""Reports over the cost and amount ledgers.

Every total is an exact decimal sum of the lenient number of each row
(``meterbook.functions.numeric``), cast to double at the end; a group of blanks
sums to 0. Groups are exact text: ``''``, ``'usd'`` and ``'USD'`` are three
currencies, ``'prod'`` and ``'prod '`` two key names. Periods are the date text
(per day) or its first 7 characters (per month), so malformed dates form their
own periods. Days or months without rows are absent.

Aggregations run partial-then-final, so a hot account or a currency holding
most rows is reduced on the map side before the shuffle. Results are sorted as
documented on each function (ties cannot occur: the sort covers the group key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import month_of
from meterbook.functions.numeric import lenient_number, total, with_number
from meterbook.operators.filters import filter_amount, filter_cost, is_cache_type
from meterbook.schema import AMOUNT_KEY, CACHE_TYPES, COST_KEY

_GROUPINGS = ("day", "month")


def _period(group_by: str) -> Column:
    """``utc_date`` itself, or its month when ``group_by`` is exactly 'month'."""
    return month_of("utc_date") if group_by == "month" else F.col("utc_date")


def _ordered(df: DataFrame, ascending_first, descending, ascending_last) -> DataFrame:
    order = [F.col(c).asc() for c in ascending_first]
    order += [F.col(c).desc() for c in descending]
    order += [F.col(c).asc() for c in ascending_last]
    return df.orderBy(*order)


# --- cost ------------------------------------------------------------------


def table_counts(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """One row: usage_cost and usage_amount row counts (0 when empty)."""
    counts = cost.select(F.lit(1).alias("c"), F.lit(0).alias("a")).unionByName(
        amount.select(F.lit(0).alias("c"), F.lit(1).alias("a"))
    )
    return counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("usage_cost"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("usage_amount"),
    )


def cost_range(cost: DataFrame) -> DataFrame:
    """One row: first and last utc_date, as text; NULLs when empty."""
    return cost.agg(F.min("utc_date").alias("min_date"), F.max("utc_date").alias("max_date"))


def usage_range(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """One row: first and last utc_date over both ledgers."""
    dates = cost.select("utc_date").unionByName(amount.select("utc_date"))
    return dates.agg(F.min("utc_date").alias("min_date"), F.max("utc_date").alias("max_date"))


def cost_models(cost: DataFrame) -> DataFrame:
    """Distinct model names of the cost ledger, ascending."""
    return cost.select("model").distinct().orderBy("model")


def cost_by_currency(cost: DataFrame) -> DataFrame:
    """currency, total: spend per currency, ascending by currency."""
    return with_number(cost, "cost").groupBy("currency").agg(total().alias("total")).orderBy("currency")


def cost_summary(cost: DataFrame, group_by: str = "day", by=(), **filters) -> DataFrame:
    """Spend per period and currency: ``period``, ``currency``, ``total_cost``.

    ``group_by`` is 'day' unless it is exactly 'month'. ``by`` adds leading
    grouping columns (such as ``user_id`` or ``model``) so the summary runs
    for every account or model at once. Filters apply to rows first, so a
    month can be partial. Order: ``by`` ascending, period descending,
    currency ascending.
    """
    by = list(by)
    rows = with_number(filter_cost(cost, **filters), "cost")
    summary = rows.groupBy(*by, _period(group_by).alias("period"), "currency").agg(
        total().alias("total_cost")
    )
    return _ordered(summary, by, ["period"], ["currency"])


def cost_numeric_values(cost: DataFrame) -> DataFrame:
    """Each cost row with the number its cost text stands for, as double."""
    return cost.select(*COST_KEY, "cost", lenient_number("cost").alias("cost_value"))


# --- amount ----------------------------------------------------------------


def amount_types(amount: DataFrame) -> DataFrame:
    """Distinct metric names of the amount ledger, ascending."""
    return amount.select("type").distinct().orderBy("type")


def amount_by_type(amount: DataFrame, by=(), group_by: str | None = None, **filters) -> DataFrame:
    """Quantity per metric: ``type``, ``total_amount``.

    ``by`` adds leading grouping columns; ``group_by='month'`` or ``'day'``
    adds a ``period`` after them. Order: ``by`` ascending, period descending,
    type ascending.
    """
    by = list(by)
    rows = with_number(filter_amount(amount, **filters), "amount")
    period = [] if group_by not in _GROUPINGS else [_period(group_by).alias("period")]
    totals = rows.groupBy(*by, *period, "type").agg(total().alias("total_amount"))
    return _ordered(totals, by, ["period"] if period else [], ["type"])


def cache_tokens(amount: DataFrame, group_by: str = "none", by=(), **filters) -> DataFrame:
    """Cache-hit and cache-miss tokens: at most one row per metric and group.

    ``group_by`` exactly 'day' adds ``utc_date`` (order: date descending,
    then type); anything else gives totals per type. A type filter other than
    the two cache metrics gives no rows; absent metrics get no zero row.
    """
    by = list(by)
    rows = with_number(filter_amount(amount, **filters).where(is_cache_type()), "amount")
    if group_by == "day":
        totals = rows.groupBy(*by, "utc_date", "type").agg(
            total().alias("total_amount")
        )
        return _ordered(totals, by, ["utc_date"], ["type"])
    totals = rows.groupBy(*by, "type").agg(total().alias("total_amount"))
    return _ordered(totals, by, [], ["type"])


def amount_numeric_values(amount: DataFrame) -> DataFrame:
    """Each amount row with the quantity its amount text stands for, as double."""
    return amount.select(
        *AMOUNT_KEY, "amount", lenient_number("amount").alias("amount_value")
    )


# --- both ------------------------------------------------------------------


def date_shape_check(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """Per ledger: rows whose utc_date has the date shape, and the others."""
    from meterbook.functions.dates import has_date_shape
    from meterbook.schema import AMOUNT_LEDGER, COST_LEDGER

    def counts(df: DataFrame, name: str) -> DataFrame:
        shaped = F.coalesce(has_date_shape("utc_date"), F.lit(False))
        return df.agg(
            F.lit(name).alias("ledger"),
            F.count_if(shaped).alias("shaped_rows"),
            F.count_if(~shaped).alias("malformed_rows"),
        )

    return counts(cost, COST_LEDGER).unionByName(counts(amount, AMOUNT_LEDGER)).orderBy("ledger")


def dashboard(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """One row: date_range, total_cost_by_currency, amount_by_type,
    cache_tokens and row_counts.

    Each ledger is scanned once: a per-currency and a per-type aggregate carry
    the sum, count and date range, and every part is derived from those two
    small results, so all parts describe the same ledger state. Empty
    ledgers give NULL dates, empty lists and zero counts.
    """
    def part(rows: DataFrame, item: str, value: str) -> DataFrame:
        return with_number(rows, value).groupBy(F.col(item).alias("grp")).agg(
            total().alias("total"),
            F.count(F.lit(1)).alias("n"),
            F.min("utc_date").alias("lo"),
            F.max("utc_date").alias("hi"),
        )

    return _overview(part(cost, "currency", "cost"), part(amount, "type", "amount"))


def dashboard_from_summaries(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """``dashboard`` answered from the stored summaries of both ledgers."""
    def part(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(F.col("item").alias("grp")).agg(
            total().alias("total"),
            F.sum("rows").alias("n"),
            F.min("min_date").alias("lo"),
            F.max("max_date").alias("hi"),
        )

    return _overview(part(cost), part(amount))


def _overview(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """One row from the totals, row counts and date ranges per currency and per metric."""
    parts = cost.withColumn("ledger", F.lit("cost")).unionByName(amount.withColumn("ledger", F.lit("amount")))
    is_cost = F.col("ledger") == "cost"
    one = parts.agg(
        F.struct(F.min("lo").alias("min_date"), F.max("hi").alias("max_date")).alias("date_range"),
        F.sort_array(
            F.collect_list(F.when(is_cost, F.struct(F.col("grp").alias("currency"), F.col("total"))))
        ).alias("total_cost_by_currency"),
        F.sort_array(
            F.collect_list(
                F.when(~is_cost, F.struct(F.col("grp").alias("type"), F.col("total").alias("total_amount")))
            )
        ).alias("amount_by_type"),
        F.struct(
            F.coalesce(F.sum(F.when(is_cost, F.col("n"))), F.lit(0)).cast("long").alias("usage_cost"),
            F.coalesce(F.sum(F.when(~is_cost, F.col("n"))), F.lit(0)).cast("long").alias(
                "usage_amount"
            ),
        ).alias("row_counts"),
    )
    return one.select(
        "date_range",
        "total_cost_by_currency",
        "amount_by_type",
        F.filter("amount_by_type", lambda e: e["type"].isin(*CACHE_TYPES)).alias("cache_tokens"),
        "row_counts",
    )
