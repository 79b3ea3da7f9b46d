"""Lenient numbers from ledger text.

Ledger values are exported text such as ``'12.5'``, ``''``, ``'NaN'``,
``'3abc'``, ``'1,234.50'`` or ``'2.5e-3'``. Reports read the longest leading
number after leading white space: optional sign, ASCII digits with an optional
point and fraction (or a point and digits), and an optional exponent. Anything
after it is ignored and text with no such prefix (including NULL, blank text,
``'NaN'`` and full-width digits) counts as 0.

Sums add ``DECIMAL(38, 12)`` values, so they are exact and do not depend on how
rows are partitioned. Values that this type does not hold exactly, such as
``1e30`` or ``1e-13``, are added up as doubles beside it, so none is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading white space, then the number itself in group 1. Written with explicit
# ASCII classes so the same pattern means the same in Java regex and RE2.
NUMBER_PREFIX = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# Exact type used for every sum of ledger numbers.
SUM_TYPE = T.DecimalType(38, 12)
SUM_TYPE_SQL = "DECIMAL(38, 12)"
# Larger values are added as doubles: a sum of many could leave the exact type.
LARGEST_EXACT = 1e15


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c) -> Column:
    """The number at the start of a ledger text, ``'0'`` where there is none."""
    digits = F.regexp_extract(F.coalesce(_as_column(c), F.lit("")), NUMBER_PREFIX, 1)
    return F.when(digits == "", "0").otherwise(digits)


def decimal_number(c, kind: str) -> Column:
    """``lenient_number`` as a decimal of the given type; NULL where it has too many digits before the point."""
    return _digits(c).try_cast(kind)


def lenient_number(c) -> Column:
    """The double a ledger text stands for; NULL, blank or non-numeric is 0."""
    return _digits(c).cast("double")


def _is_held(exact: Column, value: Column) -> Column:
    """Whether a decimal is the same number as the double, and small enough to add up many."""
    return exact.isNotNull() & (exact.cast("double") == value) & (F.abs(value) < LARGEST_EXACT)


def _total(exact: Column, value: Column) -> Column:
    """Sum of ``value``: where ``exact`` is the same number, by that decimal."""
    held = _is_held(exact, value)
    rest = F.coalesce(F.sum(F.when(~held, value)), F.lit(0.0))
    return F.coalesce(F.sum(F.when(held, exact)).cast("double"), F.lit(0.0)) + rest


def with_number(df: DataFrame, column: str) -> DataFrame:
    """The rows with ``lenient_number`` of a column in two parts for ``total``.

    ``exact`` is the number as a decimal, ``inexact`` as a double where the
    decimal type does not hold it; the other part is NULL. Each text is read
    once, before any grouping.
    """
    digits = df.withColumn("_digits", _digits(column))
    both = digits.withColumns({"_exact": F.col("_digits").try_cast(SUM_TYPE), "_value": F.col("_digits").cast("double")})
    held = _is_held(F.col("_exact"), F.col("_value"))
    return both.withColumns({"exact": F.when(held, F.col("_exact")), "inexact": F.when(~held, F.col("_value"))}).drop(
        "_digits", "_exact", "_value")


def total(where: Column | None = None) -> Column:
    """Exact sum of the numbers from ``with_number`` over a group, returned as double.

    ``where`` leaves the other rows out. An empty or all-blank group sums to 0,
    never NULL.
    """
    exact, inexact = (F.col(part) if where is None else F.when(where, F.col(part)) for part in ("exact", "inexact"))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(inexact), F.lit(0.0))


def exact_product_total(a, b) -> Column:
    """Exact sum of the products of two ledger numbers, returned as double."""
    exact = _digits(a).try_cast(T.DecimalType(19, 12)) * _digits(b).try_cast(T.DecimalType(18, 6))
    inexact = (_digits(a).try_cast(T.DecimalType(19, 12)).cast("double") != lenient_number(a)) | (
        _digits(b).try_cast(T.DecimalType(18, 6)).cast("double") != lenient_number(b))
    value = F.when(inexact | exact.isNull(), lenient_number(a) * lenient_number(b)).otherwise(exact.cast("double"))
    return _total(F.when(~inexact, exact), value)


def lenient_number_sql(column: str) -> str:
    """The same rule as a DuckDB expression, for reference queries."""
    return (
        f"CAST(COALESCE(NULLIF(regexp_extract(COALESCE({column}, ''), "
        f"'{NUMBER_PREFIX}', 1), ''), '0') AS {SUM_TYPE_SQL})"
    )


def exact_total_sql(column: str) -> str:
    """DuckDB twin of ``total``."""
    return f"CAST(COALESCE(SUM({lenient_number_sql(column)}), 0) AS DOUBLE)"
