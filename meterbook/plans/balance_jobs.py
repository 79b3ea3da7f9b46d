"""Balance jobs over the ``balance_responses`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators import billing
from meterbook.sources import balance
from meterbook.sources.tables import read_table


def balance_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved balance response as one flat row."""
    return balance.balance_snapshots(read_table(spark, folder, "balance_responses"))


def balance_latest_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The current balance of every account."""
    return balance.latest_balance_per_user(read_table(spark, folder, "balance_responses"))


def balance_runway(spark: SparkSession, folder: str) -> DataFrame:
    """How many days every account's balance lasts at its recent rate of spending."""
    balances = balance.latest_listed_balance(read_table(spark, folder, "balance_responses"))
    return billing.balance_runway(balances, read_table(spark, folder, "cost_ledger"))


def billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What every account was billed beside what its usage was worth, per month and model."""
    return billing.billing_reconciliation(
        read_table(spark, folder, "cost_ledger"), read_table(spark, folder, "amount_ledger")
    )


_FLAT_SQL = """
  coalesce(json_type(j) = 'OBJECT', false) AS valid,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.is_available') = 'BOOLEAN'
       THEN CAST(json_extract_string(j, '$.is_available') AS BOOLEAN) END AS is_available,
  coalesce(nullif(json_extract_string(o, '$.balance_infos[0].currency'), ''), 'CNY') AS currency,
  coalesce(nullif(json_extract_string(o, '$.balance_infos[0].total_balance'), ''), '0.00')
    AS total_balance,
  coalesce(nullif(json_extract_string(o, '$.balance_infos[0].topped_up_balance'), ''), '0.00')
    AS topped_up_balance
"""

# Bodies that are not valid JSON become NULL before any JSON function sees
# them; ``o`` is the body only when it is a JSON object.
_PARSED_SQL = """
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM balance_responses)
"""

BALANCE_SNAPSHOTS_SQL = f"""
SELECT response_id, user_id, fetched_at, {_FLAT_SQL}
FROM ({_PARSED_SQL})
"""

BALANCE_LATEST_PER_USER_SQL = f"""
SELECT user_id, response_id, fetched_at, {_FLAT_SQL}
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({_PARSED_SQL})
) WHERE rn = 1
"""
