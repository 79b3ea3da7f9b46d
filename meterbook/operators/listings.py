"""Sorted, paged listings of ledger rows.

A page is the rows ``offset .. offset + limit - 1`` of the filtered listing in
a total order, plus ``total``, the number of filtered rows before paging, on
every row. An empty page has no row to carry it; ``answer_cost`` and
``answer_amount`` give a page and its total as one row in every case.
Consecutive pages concatenate to the whole sorted listing because the order
ends in the full ledger key.

Listings are never sorted whole. Rows are counted per day, then per value of the
next column in the day that holds the offset, and so on through the key, so
everything before the page is left out by a filter. This ends when no more than
``SORTED_SKIP`` rows remain to be skipped; only those and the page are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterbook.functions.dates import is_date_shaped
from meterbook.functions.paging import MAX_LIMIT, page_bounds
from meterbook.operators.filters import filter_amount, filter_cost
from meterbook.schema import AMOUNT_COLUMNS, COST_COLUMNS, MONTH_COLUMN

# Listing orders: newest day first, then the rest of the key, byte order.
COST_ORDER = ("utc_date", "model", "user_id", "wallet_type")
AMOUNT_ORDER = ("utc_date", "type", "user_id", "model", "api_key_name")


# Rows that a page may skip by sorting.
SORTED_SKIP = 10_000


def newest_first(columns) -> list:
    """Sort expressions: the first column descending, the others ascending."""
    first, *rest = columns
    return [F.col(first).desc(), *[F.col(c).asc() for c in rest]]


def _count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def paginate(rows: DataFrame, columns, limit=None, offset=None) -> DataFrame:
    """One page of ``rows`` with a ``total`` column, newest first by ``columns``."""
    n, o = page_bounds(limit, offset)
    total = _count(rows).cast("long").alias("total")
    kept, skip = _from_offset(rows, columns, o)
    page = kept.orderBy(*newest_first(columns))
    return (page.offset(skip) if skip else page).limit(n).select(*rows.columns, total)


def _from_offset(rows: DataFrame, columns, offset: int) -> tuple[DataFrame, int]:
    """The rows without those of groups that end before ``offset``, and how many to skip in the rest."""
    group = kept = rows
    inside = F.lit(True)
    for column, order in zip(columns, newest_first(columns)):
        if offset <= SORTED_SKIP:
            break
        counts = group.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
        ends = counts.withColumn("_end", F.sum("_rows").over(Window.orderBy(order)))
        holding = ends.where(F.col("_end") > offset).orderBy("_end").first()
        if holding is None:
            return rows.where(F.lit(False)), 0
        value = holding[column]
        not_before = _not_before(column, value, descending=column == columns[0])
        kept = kept.where(~inside | not_before)
        same = F.col(column).eqNullSafe(F.lit(value))
        inside, group = inside & same, group.where(same)
        offset -= holding["_end"] - holding["_rows"]
    return kept, offset


def _not_before(column: str, value: str | None, descending: bool) -> Column:
    """Whether a row stands at or after ``value``; NULL is the smallest value."""
    here = F.col(column)
    if descending:
        return here.isNull() if value is None else here.isNull() | (here <= F.lit(value))
    return F.lit(True) if value is None else here.isNotNull() & (here >= F.lit(value))


def answer(rows: DataFrame, columns, limit=None, offset=None) -> DataFrame:
    """A page as one row: ``offset``, ``limit``, ``total`` and the array ``rows``, empty past the end."""
    n, o = page_bounds(limit, offset)
    page = paginate(rows, columns, n, o).select(
        F.monotonically_increasing_id().alias("at"), F.struct(*rows.columns).alias("row")
    )
    in_order = F.sort_array(F.collect_list(F.struct("at", "row")))
    return page.agg(F.transform(in_order, lambda r: r["row"]).alias("rows")).select(
        F.lit(o).cast("long").alias("offset"),
        F.lit(n).cast("long").alias("limit"),
        _count(rows).cast("long").alias("total"),
        "rows",
    )


def list_cost(cost: DataFrame, limit=None, offset=None, **filters) -> DataFrame:
    """A page of cost rows as stored, newest day first, with ``total``."""
    rows = filter_cost(cost, **filters).select(*COST_COLUMNS)
    return paginate(rows, COST_ORDER, limit, offset)


def list_amount(amount: DataFrame, limit=None, offset=None, **filters) -> DataFrame:
    """A page of amount rows as stored, newest day first, with ``total``."""
    rows = filter_amount(amount, **filters).select(*AMOUNT_COLUMNS)
    return paginate(rows, AMOUNT_ORDER, limit, offset)


def answer_cost(cost: DataFrame, limit=None, offset=None, **filters) -> DataFrame:
    """A page of cost rows and its total as one row, also for an empty page."""
    return answer(filter_cost(cost, **filters).select(*COST_COLUMNS), COST_ORDER, limit, offset)


def answer_amount(amount: DataFrame, limit=None, offset=None, **filters) -> DataFrame:
    """A page of amount rows and its total as one row, also for an empty page."""
    return answer(filter_amount(amount, **filters).select(*AMOUNT_COLUMNS), AMOUNT_ORDER, limit, offset)


def cost_day(cost: DataFrame, utc_date: str) -> DataFrame:
    """All cost rows of one day as stored, by model, user_id, wallet_type.

    A day argument without the date shape is an error, not an empty result.
    The row count of the result is the day's total.
    """
    if not is_date_shaped(utc_date):
        raise ValueError(f"invalid date {utc_date!r}: expected YYYY-MM-DD")
    rows = cost.where(F.col("utc_date") == F.lit(utc_date))
    if MONTH_COLUMN in cost.columns:
        rows = rows.where(F.col(MONTH_COLUMN) == F.lit(utc_date[:7]))
    return rows.select(*COST_COLUMNS).orderBy("model", "user_id", "wallet_type")


def page_index(amount: DataFrame, path: str, page_rows: int = MAX_LIMIT) -> DataFrame:
    """Where every page of the whole amount listing begins: offset, rows and the key of the page's first row.

    The keys are sorted into ranges, each in a task of its own, and written to
    ``path``. Rows counted per range tell where each range begins, so a row's
    place follows from its place in its range.
    """
    order = [F.col("utc_date").desc(), *(F.col(c) for c in AMOUNT_ORDER[1:])]
    ranged = amount.select(*AMOUNT_ORDER).repartitionByRange(*order)
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = amount.sparkSession.read.parquet(path)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))  # a row per task
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_start"),
        F.sum("_size").over(everything).alias("_total"),
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_within", within).join(starts, "_range")
    offset = F.col("_start") + F.col("_within") - 1
    firsts = numbered.withColumn("offset", offset).where(F.col("offset") % page_rows == 0)
    return firsts.select(
        "offset", F.least(F.lit(page_rows), F.col("_total") - F.col("offset")).cast("bigint").alias("rows"), *AMOUNT_ORDER
    )
