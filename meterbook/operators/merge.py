"""Last-write-wins merges on the ledger keys.

Rows carry an arrival order; per key the last arriving row replaces the whole
row (values are never added, a later NULL overwrites a value, rows differing
only in non-key columns collapse). Keys compare as exact text.

The merge is ``max_by(values, arrival)`` per key, over landed records and stored
rows in one aggregation: many copies of one hot key are reduced inside each map
task, and every record is shuffled once. Of the stored rows,
only those whose key may be in the batch are merged with it: a table of bits says
which hashes of keys and of account months the batch holds. Its size is fixed, so it is broadcast whatever
the batch's size, and all other stored rows pass through without a shuffle.
Arrival ties are broken by the values themselves, so the result is deterministic.
Merging is commutative and idempotent, so re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import month_of
from meterbook.schema import ledger_columns, ledger_key

# Arrival of a landed record: file modification time, path, archive entry
# ('' for a bare file) and record position. Stored rows arrive before all.
ARRIVAL_FIELDS = ("modification_time", "path", "entry", "record_no")

# Columns the store keeps with every row that came from a landed file, so a
# later merge still knows when that row arrived. They make merges independent
# of the order in which batches are applied: a file landing late with an older
# modification time, or files with equal times split across stream
# micro-batches, still resolve by arrival order. Rows of a ledger that existed
# before any import have them NULL and arrive first.
LANDED_COLUMNS = ("landed_at", "landed_path", "landed_entry", "landed_record")


# Hashes of keys, and of account months, told apart when a batch is compared with stored rows.
# The bits of all of them are 4 MB; when a batch holds many keys, some more stored rows are merged.
HASH_BITS = 23


def _arrival(source, modification_time, path, entry, record_no) -> Column:
    return F.struct(
        source.alias("source"),
        modification_time.cast("timestamp_ntz").alias("modification_time"),
        path.cast("string").alias("path"),
        entry.cast("string").alias("entry"),
        record_no.cast("long").alias("record_no"),
    )


def stored_arrival(current: DataFrame) -> Column:
    """Arrival of stored rows: their landed columns, or before everything."""
    if set(LANDED_COLUMNS) <= set(current.columns):
        return _arrival(
            F.when(F.col("landed_path").isNull(), 0).otherwise(1),
            F.col("landed_at"),
            F.col("landed_path"),
            F.col("landed_entry"),
            F.col("landed_record"),
        )
    return _arrival(F.lit(0), F.lit(None), F.lit(None), F.lit(None), F.lit(None))


def landed_arrival() -> Column:
    """Arrival of a landed record, from its file and position columns."""
    return _arrival(
        F.lit(1),
        F.col("modification_time"),
        F.col("path"),
        F.coalesce(F.col("entry"), F.lit("")),
        F.col("record_no"),
    )


def latest_per_key(rows: DataFrame, key, columns, arrival: str = "_arrival") -> DataFrame:
    """One row per ``key`` holding the ``columns`` of the last arrival.

    ``columns`` may include the arrival column itself to keep it.
    """
    key = list(key)
    values = [c for c in columns if c not in key]
    plain = [c for c in values if c != arrival]
    order = F.struct(F.col(arrival).alias("a"), F.struct(*plain).alias("v"))
    merged = rows.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_last"))
    return merged.select(*[F.col(c) if c in key else F.col("_last")[c].alias(c) for c in columns])


def _with_landed_columns(merged: DataFrame, columns) -> DataFrame:
    a = F.col("_arrival")
    return merged.select(
        *columns,
        a["modification_time"].alias("landed_at"),
        F.when(a["source"] == 1, a["path"]).alias("landed_path"),
        a["entry"].alias("landed_entry"),
        a["record_no"].alias("landed_record"),
    )


def _reached(stored: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Stored rows with ``_reached``: whether the batch may hold their key, and certainly if it does.

    A large batch sets nearly every bit for its keys. It has few account months, as a file
    holds one account's month, so these have bits of their own, after the others.
    """
    places = 1 << HASH_BITS
    numbers = {
        "_key": F.pmod(F.xxhash64(*key), F.lit(places)),
        "_account": F.pmod(F.xxhash64("user_id", month_of("utc_date")), F.lit(places)) + places,
    }
    bit = F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    words = batch.select(F.explode(F.array(*numbers.values())).alias("_hash")).groupBy(
        F.shiftright("_hash", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = stored.withColumns({**numbers, "_reached": F.lit(True)})
    for number in numbers:
        found = found.join(F.broadcast(words), F.shiftright(number, 6) == F.col("_word"), "left")
        held = F.coalesce(F.getbit("_bits", F.col(number).bitwiseAND(63).cast("int")) == 1, F.lit(False))
        found = found.withColumn("_reached", F.col("_reached") & held).drop(number, "_word", "_bits")
    return found


def merge_parts(current: DataFrame, batch: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """The merge of ``upsert`` as stored rows that pass through and merged rows, both with the landed columns."""
    columns = ledger_columns(kind)
    key = ledger_key(kind)
    stored = _reached(current.select(*columns, stored_arrival(current).alias("_arrival")), batch, key)
    landed = batch.select(*columns, landed_arrival().alias("_arrival"))
    both = stored.where("_reached").drop("_reached").unionByName(landed)
    merged = latest_per_key(both, key, columns + ("_arrival",))
    return _with_landed_columns(stored.where("NOT _reached"), columns), _with_landed_columns(merged, columns)


def upsert(current: DataFrame, batch: DataFrame, kind: str) -> DataFrame:
    """Merge landed records over a stored ledger, last write wins per key.

    ``current`` has the ledger columns (and possibly the landed columns) and one
    row per key; ``batch`` has the ledger columns plus modification_time, path,
    entry and record_no. Stored keys absent from the batch stay unchanged.
    """
    settled, merged = merge_parts(current, batch, kind)
    return settled.unionByName(merged).select(*ledger_columns(kind))


def dedupe_batch(batch: DataFrame, kind: str) -> DataFrame:
    """Landed records alone collapsed to one per key, the last arrival winning."""
    columns = ledger_columns(kind)
    landed = batch.select(*columns, landed_arrival().alias("_arrival"))
    return latest_per_key(landed, ledger_key(kind), columns)


def upsert_cost(current: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(current, batch, "cost")


def upsert_amount(current: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(current, batch, "amount")
