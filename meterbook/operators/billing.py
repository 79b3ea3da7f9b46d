"""Comparing what accounts pay with what they use and what they have left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import has_date_shape, month_of
from meterbook.functions.numeric import exact_product_total, lenient_number, total, with_number

# Days of spending that a balance is measured against.
RECENT_DAYS = 30


def billing_reconciliation(cost: DataFrame, amount: DataFrame) -> DataFrame:
    """What was billed and what the usage was worth, per account, month and model.

    ``billed`` lists the total of every currency, and is empty where nothing was
    billed. ``usage_value`` is price times amount, and NULL where nothing was used.
    """
    key = ["user_id", "period", "model"]
    billed = (
        with_number(cost, "cost").groupBy("user_id", month_of("utc_date").alias("period"), "model", "currency")
        .agg(total().alias("total"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("currency", "total"))).alias("billed"))
    )
    used = amount.groupBy("user_id", month_of("utc_date").alias("period"), "model").agg(
        exact_product_total("price", "amount").alias("usage_value")
    )
    nothing = F.array().cast("array<struct<currency:string,total:double>>")
    return billed.join(used, key, "full").select(
        *key, F.coalesce("billed", nothing).alias("billed"), "usage_value"
    )


def balance_runway(balances: DataFrame, cost: DataFrame) -> DataFrame:
    """How many days each account's balance lasts at its spending of the last 30 days.

    ``balances`` has one row per account. Only costs in the balance's currency
    count, on days up to that of the balance. Without spending there is no answer.
    """
    last_day = F.to_date("as_of")
    current = balances.select(
        "user_id", F.col("fetched_at").alias("as_of"), "currency",
        lenient_number("total_balance").alias("total_balance"),
    ).select("*", last_day.cast("string").alias("_to"), F.date_sub(last_day, RECENT_DAYS - 1).cast("string").alias("_from"))
    # One row per account, currency and day, so that a large account is no hot key of the join.
    spent = (
        with_number(cost.where(has_date_shape("utc_date")), "cost")
        .groupBy("user_id", F.col("currency").alias("_currency"), "utc_date")
        .agg(F.sum("exact").alias("exact"), F.sum("inexact").alias("inexact"))
    )
    recent = current.join(spent, "user_id").where(
        (F.col("_currency") == F.col("currency")) & F.col("utc_date").between(F.col("_from"), F.col("_to"))
    )
    totals = recent.groupBy("user_id").agg(total().alias("spend_30d"))
    joined = current.join(totals, "user_id", "left").withColumn("spend_30d", F.coalesce("spend_30d", F.lit(0.0)))
    days = F.col("total_balance") / (F.col("spend_30d") / RECENT_DAYS)
    return joined.select(
        "user_id", "as_of", "currency", "total_balance", "spend_30d",
        F.when(F.col("spend_30d") > 0, days).alias("days_left"),
    )
