"""Report jobs over the stored ledgers of a folder of tables.

Each job takes a Spark session and a folder holding ``cost_ledger`` and/or
``amount_ledger`` Parquet tables and returns a DataFrame. Parameterised jobs
take their arguments as keywords with example defaults.

Beside each job is its reference query (``*_SQL``): the same result stated in
DuckDB SQL over views named like the tables, used by the tests as an
independent check. Both sides sum exact decimals and cast to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.dates import DATE_SHAPE_RE2
from meterbook.functions.numeric import exact_total_sql, lenient_number_sql
from meterbook.operators import listings, reports
from meterbook.schema import CACHE_TYPES
from meterbook.sources.tables import read_table

_CACHE_IN = "('" + "', '".join(CACHE_TYPES) + "')"
_COST_TOTAL = exact_total_sql("cost")
_AMOUNT_TOTAL = exact_total_sql("amount")


def _cost(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cost_ledger")


def _amount(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "amount_ledger")


# --- metadata --------------------------------------------------------------


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both ledgers in one row."""
    return reports.table_counts(_cost(spark, folder), _amount(spark, folder))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM cost_ledger)::BIGINT AS usage_cost,
       (SELECT count(*) FROM amount_ledger)::BIGINT AS usage_amount
"""


def cost_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day present in the cost ledger, compared as text."""
    return reports.cost_range(_cost(spark, folder))


COST_RANGE_SQL = "SELECT min(utc_date) AS min_date, max(utc_date) AS max_date FROM cost_ledger"


def usage_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day present in either ledger."""
    return reports.usage_range(_cost(spark, folder), _amount(spark, folder))


USAGE_RANGE_SQL = """
SELECT min(utc_date) AS min_date, max(utc_date) AS max_date
FROM (SELECT utc_date FROM cost_ledger UNION ALL SELECT utc_date FROM amount_ledger)
"""


def cost_models(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct model names of the cost ledger, sorted."""
    return reports.cost_models(_cost(spark, folder))


COST_MODELS_SQL = "SELECT DISTINCT model FROM cost_ledger ORDER BY model NULLS FIRST"


def amount_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct metric names of the amount ledger, sorted."""
    return reports.amount_types(_amount(spark, folder))


AMOUNT_TYPES_SQL = "SELECT DISTINCT type FROM amount_ledger ORDER BY type NULLS FIRST"


def date_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger, rows whose date has the YYYY-MM-DD shape and the others."""
    return reports.date_shape_check(_cost(spark, folder), _amount(spark, folder))


DATE_SHAPE_CHECK_SQL = f"""
SELECT ledger,
       count(*) FILTER (WHERE shaped)::BIGINT AS shaped_rows,
       count(*) FILTER (WHERE NOT shaped)::BIGINT AS malformed_rows
FROM (
  SELECT 'usage_cost' AS ledger,
         coalesce(regexp_matches(utc_date, '{DATE_SHAPE_RE2}'), false) AS shaped FROM cost_ledger
  UNION ALL
  SELECT 'usage_amount', coalesce(regexp_matches(utc_date, '{DATE_SHAPE_RE2}'), false)
  FROM amount_ledger
)
GROUP BY ledger ORDER BY ledger
"""


# --- cost reports ----------------------------------------------------------


def cost_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per exact currency text, never converted or mixed."""
    return reports.cost_by_currency(_cost(spark, folder))


COST_BY_CURRENCY_SQL = f"""
SELECT currency, {_COST_TOTAL} AS total FROM cost_ledger
GROUP BY currency ORDER BY currency NULLS FIRST
"""


def cost_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per day and currency."""
    return reports.cost_summary(_cost(spark, folder), group_by="day")


COST_DAILY_SUMMARY_SQL = f"""
SELECT utc_date AS period, currency, {_COST_TOTAL} AS total_cost FROM cost_ledger
GROUP BY utc_date, currency ORDER BY period DESC NULLS LAST, currency NULLS FIRST
"""


def cost_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per month (first 7 characters of the date) and currency."""
    return reports.cost_summary(_cost(spark, folder), group_by="month")


COST_MONTHLY_SUMMARY_SQL = f"""
SELECT substr(utc_date, 1, 7) AS period, currency, {_COST_TOTAL} AS total_cost FROM cost_ledger
GROUP BY period, currency ORDER BY period DESC NULLS LAST, currency NULLS FIRST
"""


def cost_daily_summary_filtered(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-05-01",
    date_to: str = "2026-05-31",
    currency: str = "USD",
) -> DataFrame:
    """Spend per day in one currency over a date range."""
    return reports.cost_summary(
        _cost(spark, folder), group_by="day", date_from=date_from, date_to=date_to, currency=currency
    )


COST_DAILY_SUMMARY_FILTERED_SQL = f"""
SELECT utc_date AS period, currency, {_COST_TOTAL} AS total_cost FROM cost_ledger
WHERE utc_date >= '2026-05-01' AND utc_date <= '2026-05-31' AND currency = 'USD'
GROUP BY utc_date, currency ORDER BY period DESC, currency
"""


def cost_summary_lenient_bounds(
    spark: SparkSession, folder: str, date_from: str = "2026-5-1", date_to: str = "2026-02-31"
) -> DataFrame:
    """Monthly spend where an unshaped bound is dropped and a shaped but
    impossible one still applies."""
    return reports.cost_summary(
        _cost(spark, folder), group_by="month", date_from=date_from, date_to=date_to
    )


COST_SUMMARY_LENIENT_BOUNDS_SQL = f"""
SELECT substr(utc_date, 1, 7) AS period, currency, {_COST_TOTAL} AS total_cost FROM cost_ledger
WHERE utc_date <= '2026-02-31'
GROUP BY period, currency ORDER BY period DESC NULLS LAST, currency NULLS FIRST
"""


def monthly_statement_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per account, month and currency for every account at once."""
    return reports.cost_summary(_cost(spark, folder), group_by="month", by=["user_id"])


MONTHLY_STATEMENT_PER_USER_SQL = f"""
SELECT user_id, substr(utc_date, 1, 7) AS period, currency, {_COST_TOTAL} AS total_cost
FROM cost_ledger GROUP BY user_id, period, currency
ORDER BY user_id NULLS FIRST, period DESC NULLS LAST, currency NULLS FIRST
"""


def cost_monthly_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per model, month and currency for every model at once."""
    return reports.cost_summary(_cost(spark, folder), group_by="month", by=["model"])


COST_MONTHLY_PER_MODEL_SQL = f"""
SELECT model, substr(utc_date, 1, 7) AS period, currency, {_COST_TOTAL} AS total_cost
FROM cost_ledger GROUP BY model, period, currency
ORDER BY model NULLS FIRST, period DESC NULLS LAST, currency NULLS FIRST
"""


def cost_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each cost row with the number its cost text stands for."""
    return reports.cost_numeric_values(_cost(spark, folder))


COST_NUMERIC_VALUES_SQL = f"""
SELECT user_id, utc_date, model, wallet_type, cost,
       CAST({lenient_number_sql('cost')} AS DOUBLE) AS cost_value
FROM cost_ledger
"""


# --- amount reports --------------------------------------------------------


def amount_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per metric; blanks count 0."""
    return reports.amount_by_type(_amount(spark, folder))


AMOUNT_BY_TYPE_SQL = f"""
SELECT type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
GROUP BY type ORDER BY type NULLS FIRST
"""


def amount_by_type_filtered(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-01-01",
    date_to: str = "2026-03-31",
    api_key_name: str = "prod",
) -> DataFrame:
    """Total quantity per metric for one API key name over a date range."""
    return reports.amount_by_type(
        _amount(spark, folder), date_from=date_from, date_to=date_to, api_key_name=api_key_name
    )


AMOUNT_BY_TYPE_FILTERED_SQL = f"""
SELECT type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE utc_date >= '2026-01-01' AND utc_date <= '2026-03-31' AND api_key_name = 'prod'
GROUP BY type ORDER BY type NULLS FIRST
"""


def amount_by_type_per_user_month(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per account, month and metric for every account at once."""
    return reports.amount_by_type(_amount(spark, folder), by=["user_id"], group_by="month")


AMOUNT_BY_TYPE_PER_USER_MONTH_SQL = f"""
SELECT user_id, substr(utc_date, 1, 7) AS period, type, {_AMOUNT_TOTAL} AS total_amount
FROM amount_ledger GROUP BY user_id, period, type
ORDER BY user_id NULLS FIRST, period DESC NULLS LAST, type NULLS FIRST
"""


def amount_by_key_name_type(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per exact API key name and metric."""
    return reports.amount_by_type(_amount(spark, folder), by=["api_key_name"])


AMOUNT_BY_KEY_NAME_TYPE_SQL = f"""
SELECT api_key_name, type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
GROUP BY api_key_name, type ORDER BY api_key_name NULLS FIRST, type NULLS FIRST
"""


def amount_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount row with the quantity its amount text stands for."""
    return reports.amount_numeric_values(_amount(spark, folder))


AMOUNT_NUMERIC_VALUES_SQL = f"""
SELECT user_id, utc_date, model, api_key_name, type, amount,
       CAST({lenient_number_sql('amount')} AS DOUBLE) AS amount_value
FROM amount_ledger
"""


def cache_tokens_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cache-hit and cache-miss input tokens over the whole ledger."""
    return reports.cache_tokens(_amount(spark, folder))


CACHE_TOKENS_TOTAL_SQL = f"""
SELECT type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE type IN {_CACHE_IN} GROUP BY type ORDER BY type
"""


def cache_tokens_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cache-hit and cache-miss input tokens per day."""
    return reports.cache_tokens(_amount(spark, folder), group_by="day")


CACHE_TOKENS_DAILY_SQL = f"""
SELECT utc_date, type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE type IN {_CACHE_IN} GROUP BY utc_date, type ORDER BY utc_date DESC NULLS LAST, type
"""


def cache_tokens_for_user(spark: SparkSession, folder: str, user_id: str = "u000004204577") -> DataFrame:
    """Cache token totals of one account."""
    return reports.cache_tokens(_amount(spark, folder), user_id=user_id)


CACHE_TOKENS_FOR_USER_SQL = f"""
SELECT type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE type IN {_CACHE_IN} AND user_id = 'u000004204577' GROUP BY type ORDER BY type
"""


def cache_tokens_daily_filtered(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-06-01",
    date_to: str = "2026-06-30",
    model: str = "chat",
) -> DataFrame:
    """Cache tokens per day for one model over a date range."""
    return reports.cache_tokens(
        _amount(spark, folder), group_by="day", date_from=date_from, date_to=date_to, model=model
    )


CACHE_TOKENS_DAILY_FILTERED_SQL = f"""
SELECT utc_date, type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE type IN {_CACHE_IN} AND utc_date >= '2026-06-01' AND utc_date <= '2026-06-30'
  AND model = 'chat'
GROUP BY utc_date, type ORDER BY utc_date DESC, type
"""


def cache_tokens_per_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cache tokens per account and day for every account at once."""
    return reports.cache_tokens(_amount(spark, folder), group_by="day", by=["user_id"])


CACHE_TOKENS_PER_USER_DAY_SQL = f"""
SELECT user_id, utc_date, type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger
WHERE type IN {_CACHE_IN} GROUP BY user_id, utc_date, type
ORDER BY user_id NULLS FIRST, utc_date DESC NULLS LAST, type
"""


# --- dashboard ---------------------------------------------------------------


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of both ledgers."""
    return reports.dashboard(_cost(spark, folder), _amount(spark, folder))


DASHBOARD_SQL = f"""
WITH c AS (
  SELECT currency, {_COST_TOTAL} AS total FROM cost_ledger GROUP BY currency
), a AS (
  SELECT type, {_AMOUNT_TOTAL} AS total_amount FROM amount_ledger GROUP BY type
), d AS (
  SELECT min(utc_date) AS min_date, max(utc_date) AS max_date
  FROM (SELECT utc_date FROM cost_ledger UNION ALL SELECT utc_date FROM amount_ledger)
)
SELECT
  struct_pack(min_date := d.min_date, max_date := d.max_date) AS date_range,
  coalesce((SELECT list(struct_pack(currency := currency, total := total) ORDER BY currency)
            FROM c), []) AS total_cost_by_currency,
  coalesce((SELECT list(struct_pack(type := type, total_amount := total_amount) ORDER BY type)
            FROM a), []) AS amount_by_type,
  coalesce((SELECT list(struct_pack(type := type, total_amount := total_amount) ORDER BY type)
            FROM a WHERE type IN {_CACHE_IN}), []) AS cache_tokens,
  struct_pack(usage_cost := (SELECT count(*) FROM cost_ledger)::BIGINT,
              usage_amount := (SELECT count(*) FROM amount_ledger)::BIGINT) AS row_counts
FROM d
"""


# --- row filters and listings ------------------------------------------------


def filter_cost_rows(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-01-01",
    model: str = "reasoner",
    currency: str = "USD",
) -> DataFrame:
    """Cost rows of one model in one currency from a date on."""
    from meterbook.operators.filters import filter_cost
    from meterbook.schema import COST_COLUMNS

    rows = filter_cost(_cost(spark, folder), date_from=date_from, model=model, currency=currency)
    return rows.select(*COST_COLUMNS)


FILTER_COST_ROWS_SQL = """
SELECT user_id, utc_date, model, wallet_type, cost, currency FROM cost_ledger
WHERE utc_date >= '2026-01-01' AND model = 'reasoner' AND currency = 'USD'
"""


def filter_amount_rows(
    spark: SparkSession,
    folder: str,
    date_to: str = "2025-06-30",
    api_key_name: str = "prod",
    type: str = "output_tokens",
) -> DataFrame:
    """Amount rows of one key name and metric up to a date."""
    from meterbook.operators.filters import filter_amount
    from meterbook.schema import AMOUNT_COLUMNS

    rows = filter_amount(_amount(spark, folder), date_to=date_to, api_key_name=api_key_name, type=type)
    return rows.select(*AMOUNT_COLUMNS)


FILTER_AMOUNT_ROWS_SQL = """
SELECT user_id, utc_date, model, api_key_name, api_key, type, price, amount FROM amount_ledger
WHERE utc_date <= '2025-06-30' AND api_key_name = 'prod' AND type = 'output_tokens'
"""


def cost_day(spark: SparkSession, folder: str, day: str = "2026-05-06") -> DataFrame:
    """All cost rows of one day, sorted by model."""
    return listings.cost_day(_cost(spark, folder), day)


COST_DAY_SQL = """
SELECT user_id, utc_date, model, wallet_type, cost, currency FROM cost_ledger
WHERE utc_date = '2026-05-06' ORDER BY model, user_id, wallet_type
"""


def list_cost_page(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-05-01",
    date_to: str = "2026-05-31",
    limit=10,
    offset=0,
) -> DataFrame:
    """One page of cost rows over a date range, with the filtered total."""
    return listings.list_cost(
        _cost(spark, folder), limit=limit, offset=offset, date_from=date_from, date_to=date_to
    )


LIST_COST_PAGE_SQL = """
WITH f AS (
  SELECT user_id, utc_date, model, wallet_type, cost, currency FROM cost_ledger
  WHERE utc_date >= '2026-05-01' AND utc_date <= '2026-05-31'
)
SELECT *, (SELECT count(*) FROM f)::BIGINT AS total FROM f
ORDER BY utc_date DESC, model, user_id, wallet_type LIMIT 10 OFFSET 0
"""


def list_amount_page(
    spark: SparkSession,
    folder: str,
    date_from: str = "2026-05-01",
    date_to: str = "2026-05-31",
    limit=10,
    offset=0,
) -> DataFrame:
    """One page of amount rows over a date range, with the filtered total."""
    return listings.list_amount(
        _amount(spark, folder), limit=limit, offset=offset, date_from=date_from, date_to=date_to
    )


LIST_AMOUNT_PAGE_SQL = """
WITH f AS (
  SELECT user_id, utc_date, model, api_key_name, api_key, type, price, amount FROM amount_ledger
  WHERE utc_date >= '2026-05-01' AND utc_date <= '2026-05-31'
)
SELECT *, (SELECT count(*) FROM f)::BIGINT AS total FROM f
ORDER BY utc_date DESC, type, user_id, model, api_key_name LIMIT 10 OFFSET 0
"""


def list_cost_deep_page(spark: SparkSession, folder: str, limit=500) -> DataFrame:
    """A full page from the middle of the unfiltered cost listing: the offset
    is half the ledger's row count, rounded down."""
    cost = _cost(spark, folder)
    offset = cost.count() // 2
    return listings.list_cost(cost, limit=limit, offset=offset)


LIST_COST_DEEP_PAGE_SQL = """
WITH r AS (
  SELECT user_id, utc_date, model, wallet_type, cost, currency,
         row_number() OVER (ORDER BY utc_date DESC, model, user_id, wallet_type) - 1 AS pos,
         count(*) OVER () AS total
  FROM cost_ledger
)
SELECT user_id, utc_date, model, wallet_type, cost, currency, total::BIGINT AS total FROM r
WHERE pos >= total // 2 AND pos < total // 2 + 500 ORDER BY pos
"""


def list_amount_filtered_page(
    spark: SparkSession,
    folder: str,
    user_id: str = "u000004204577",
    type: str = "request_count",
    limit="10abc",
    offset="-1",
) -> DataFrame:
    """A page of one account's rows of one metric, with loosely given paging."""
    return listings.list_amount(
        _amount(spark, folder), limit=limit, offset=offset, user_id=user_id, type=type
    )


LIST_AMOUNT_FILTERED_PAGE_SQL = """
WITH f AS (
  SELECT user_id, utc_date, model, api_key_name, api_key, type, price, amount FROM amount_ledger
  WHERE user_id = 'u000004204577' AND type = 'request_count'
)
SELECT *, (SELECT count(*) FROM f)::BIGINT AS total FROM f
ORDER BY utc_date DESC, type, user_id, model, api_key_name LIMIT 10 OFFSET 0
"""
