"""Dates as text.

Ledger dates are kept as the exported text and compared byte by byte. A date
"has the shape" when it is four ASCII digits, '-', two digits, '-', two
digits with nothing around it; there is no calendar check, so ``2026-02-31``
has the shape. A month is simply the first 7 characters of the date.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` and not ``$``: in Java regex ``$`` also accepts a trailing newline.
DATE_SHAPE_JAVA = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# RE2 (DuckDB) ``$`` without multi-line mode is the end of the text.
DATE_SHAPE_RE2 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_DATE_SHAPE_PY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_date_shaped(value) -> bool:
    """Whether an argument such as a date bound has the date shape."""
    return isinstance(value, str) and _DATE_SHAPE_PY.fullmatch(value) is not None


def has_date_shape(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(DATE_SHAPE_JAVA)


def month_of(c) -> Column:
    """First 7 characters of a date text, with no date parsing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, 7)
