"""Saved account-balance responses, flattened.

A response body is JSON text with ``is_available`` (boolean) and
``balance_infos``, a list of objects with ``currency``, ``total_balance`` and
``topped_up_balance`` (and ``granted_balance``, ignored). Only the first list
element counts. A field that is absent, null or ``''`` takes its default:
``'CNY'`` for the currency and ``'0.00'`` for the balances; so does every field
when the list is absent or empty or the body is not valid JSON. A JSON number
is given as its text (``0`` gives ``'0'``). ``valid`` says whether the body
parses as a JSON object.

Parsing is Spark's ``from_json`` (one parse per row, in the JVM). It would
rewrite a bare number such as ``10.50``, so those of the balance fields are put
in quotes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults for missing balance fields.
DEFAULT_CURRENCY = "CNY"
DEFAULT_BALANCE = "0.00"

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("is_available", T.BooleanType()),
        T.StructField(
            "balance_infos",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("currency", T.StringType()),
                        T.StructField("total_balance", T.StringType()),
                        T.StructField("topped_up_balance", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

FLAT_COLUMNS = ("valid", "is_available", "currency", "total_balance", "topped_up_balance")


# A bare number as the value of a field that is returned as text.
_BARE_NUMBER = r'("(?:currency|total_balance|topped_up_balance)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _document(body: Column) -> Column:
    return F.from_json(F.regexp_replace(body, _BARE_NUMBER, '$1"$2"'), BALANCE_SCHEMA)


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    return F.json_object_keys(body).isNotNull() & alone


def _or_default(c: Column, default: str) -> Column:
    return F.coalesce(F.when(c != "", c), F.lit(default))


def flatten_balance(body) -> list[Column]:
    """Columns valid, is_available, currency, total_balance, topped_up_balance."""
    body = F.col(body) if isinstance(body, str) else body
    valid = is_json_object(body)
    doc = _document(body)
    first = F.get(doc["balance_infos"], 0)
    return [
        valid.alias("valid"),
        F.when(valid, doc["is_available"]).alias("is_available"),
        _or_default(F.when(valid, first["currency"]), DEFAULT_CURRENCY).alias("currency"),
        _or_default(F.when(valid, first["total_balance"]), DEFAULT_BALANCE).alias("total_balance"),
        _or_default(F.when(valid, first["topped_up_balance"]), DEFAULT_BALANCE).alias(
            "topped_up_balance"
        ),
    ]


def balance_snapshots(responses: DataFrame) -> DataFrame:
    """One flat row per saved response."""
    return responses.select("response_id", "user_id", "fetched_at", *flatten_balance("body"))


def latest_balance_per_user(responses: DataFrame) -> DataFrame:
    """Each account's most recently saved response (ties: larger response_id),
    flattened. The choice is a partial aggregation, so an account with many
    responses is reduced before the shuffle, and only winners are parsed."""
    latest = responses.groupBy("user_id").agg(
        F.max_by(
            F.struct("response_id", "fetched_at", "body"), F.struct("fetched_at", "response_id")
        ).alias("r")
    )
    return latest.select(
        "user_id",
        F.col("r.response_id").alias("response_id"),
        F.col("r.fetched_at").alias("fetched_at"),
        *flatten_balance(F.col("r.body")),
    )


def listing_responses(responses: DataFrame) -> DataFrame:
    """The responses that list a balance."""
    body = F.col("body")
    return responses.where(is_json_object(body) & (F.size(_document(body)["balance_infos"]) > 0))


def latest_listed_balance(responses: DataFrame) -> DataFrame:
    """Each account's most recently saved response that lists a balance, flattened."""
    return latest_balance_per_user(listing_responses(responses))
