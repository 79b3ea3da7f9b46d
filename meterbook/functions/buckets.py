"""The account bucket of the ledger store.

Stored ledgers are partitioned by month and, inside a month, by a bucket of
the account: ``pmod(xxhash64(user_id), USER_BUCKETS)``. Spark's ``xxhash64``
is stable across runs and versions, so writers and readers agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.schema import USER_BUCKETS


def user_bucket(user_id) -> Column:
    """The store bucket of an account column or literal."""
    user_id = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.pmod(F.xxhash64(user_id), F.lit(USER_BUCKETS)).cast("int")
