"""Monthly summaries of a ledger, and reports answered from them alone.

A summary row covers one month, account bucket and item: a currency of the cost
ledger or a metric of the amount ledger. Totals are kept in the two parts that
``meterbook.functions.numeric`` adds up, so sums of summaries equal a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions.numeric import SUM_TYPE, SUM_TYPE_SQL, total, with_number
from meterbook.schema import BUCKET_COLUMN, MONTH_COLUMN

# What a ledger is summarised by, and the value that is added up.
ITEMS = {"cost": ("currency", "cost"), "amount": ("type", "amount")}

SUMMARY_SCHEMA = (
    T.StructType()
    .add("item", T.StringType())
    .add("rows", T.LongType())
    .add("exact", SUM_TYPE)
    .add("inexact", T.DoubleType())
    .add("min_date", T.StringType())
    .add("max_date", T.StringType())
    .add("landed", T.BooleanType())
    .add(BUCKET_COLUMN, T.IntegerType())
    .add(MONTH_COLUMN, T.StringType())
)


def summarize(rows: DataFrame, kind: str) -> DataFrame:
    """Summaries of stored ledger rows; ``landed`` tells whether any came from a landed file.

    Rows are added up per day first. Spark sorts all rows of a grouping that takes
    the smallest or largest text, so that is left to the few days of a month.
    """
    item, value = ITEMS[kind]
    folder = (MONTH_COLUMN, BUCKET_COLUMN)
    days = with_number(rows, value).groupBy(*folder, F.col(item).alias("item"), "utc_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("exact").alias("exact"),
        F.sum("inexact").alias("inexact"),
        F.max(F.col("landed_path").isNotNull()).alias("landed"),
    )
    return days.groupBy(*folder, "item").agg(
        F.sum("rows").alias("rows"),
        F.sum("exact").cast(SUM_TYPE_SQL).alias("exact"),
        F.sum("inexact").alias("inexact"),
        F.min("utc_date").alias("min_date"),
        F.max("utc_date").alias("max_date"),
        F.max("landed").alias("landed"),
    )


def month_summaries(summaries: DataFrame, kind: str) -> DataFrame:
    """Per month and item: rows, total and date range, and ``renewed``, whether an import reached the month."""
    month = F.coalesce(MONTH_COLUMN, F.lit(""))
    per_item = summaries.groupBy(month.alias("month"), "item").agg(
        F.sum("rows").alias("rows"),
        total().alias("total"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("landed").alias("landed"),
    )
    return per_item.select(
        F.lit(kind).alias("ledger"),
        F.col("month").alias(MONTH_COLUMN),
        *("item", "rows", "total", "min_date", "max_date"),
        F.max("landed").over(Window.partitionBy("month")).alias("renewed"),
    )
