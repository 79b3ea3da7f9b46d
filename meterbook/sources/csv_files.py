"""Usage CSV documents to records bound by header name.

A document is one CSV text: a bare landed file or one archive entry. The first
non-blank record is the header (names trimmed); every later non-blank record
becomes one row with its 1-based ``record_no``, its ``field_count`` and the
eleven ledger columns. A column is NULL when the header lacks it or the record
is too short to reach it; an empty field is ``''``. Extra fields are ignored.

The whole parse is built-in Spark expressions. A document is one row until its
records are exploded, so per-file facts (the header binding, the record count,
how many records lack a key field) are computed on that row, in the task that
parsed it, with no shuffle or join back to the records. The row keeps the raw
record texts and a small array of field counts; fields are split only after
the explode, so no value much larger than the file itself is ever built.

A long document comes as several such rows. Each piece but the first has the
document's ``header`` beside its text, and every piece knows the data records
``before`` it and the ``widths`` of all: how many records have how many fields.
So the facts of the whole file are known in each piece, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions.csvtext import (
    bound_field,
    csv_field_count,
    csv_fields,
    csv_records,
    header_names,
)
from meterbook.schema import RECORD_COLUMNS
from meterbook.sources.landing import CSV_FILE, base_name

# Key fields a record must carry, per kind of file.
REQUIRED_FIELDS = {
    "cost": ("user_id", "utc_date", "model", "wallet_type"),
    "amount": ("user_id", "utc_date", "model"),
}


PIECE_FIELDS = [
    T.StructField("header", T.StringType()),
    T.StructField("before", T.LongType()),
    T.StructField(
        "widths",
        T.ArrayType(T.StructType([T.StructField("fields", T.IntegerType()), T.StructField("records", T.LongType())])),
    ),
]
PIECE_COLUMNS = [f.name for f in PIECE_FIELDS]


def whole_document() -> list[Column]:
    """The piece columns of a document in one row."""
    return [F.lit(0 if f.name == "before" else None).cast(f.dataType).alias(f.name) for f in PIECE_FIELDS]


def utf8_text(content) -> Column:
    """Bytes to text. Invalid UTF-8 sequences read as U+FFFD, as a lenient
    decoder would; a plain cast never fails on them."""
    content = F.col(content) if isinstance(content, str) else content
    return content.cast("string")


def parse_documents(docs: DataFrame, id_columns, text_column: str = "text") -> DataFrame:
    """One row per document or piece of one: ``id_columns``, ``names`` (header),
    ``lines`` (the text of each data record), ``field_counts`` (fields per
    record) and the piece columns."""
    ids = list(id_columns)
    records = docs.select(*ids, *PIECE_COLUMNS, csv_records(F.col(text_column)).alias("_records"))
    after_header = F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1)))
    split = records.select(
        *ids,
        *PIECE_COLUMNS,
        header_names(F.coalesce("header", F.get("_records", 0))).alias("names"),
        F.when(F.col("header").isNull(), after_header).otherwise(F.col("_records")).alias("lines"),
    )
    return split.select(
        *ids, *PIECE_COLUMNS, "names", "lines", F.transform("lines", csv_field_count).alias("field_counts")
    )


def _records_where(chosen) -> Column:
    """How many records of a whole document have a number of fields for which ``chosen`` holds."""
    cut = F.aggregate(F.filter("widths", lambda w: chosen(w["fields"])), F.lit(0).cast("long"),
                      lambda total, w: total + w["records"])
    return F.coalesce(cut, F.size(F.filter("field_counts", chosen)).cast("long"))


def record_count() -> Column:
    """Data records of a whole parsed document."""
    return F.coalesce(_records_where(lambda n: F.lit(True)), F.lit(0))


def _position(names: Column, column: str) -> Column:
    """1-based position of the last header name equal to ``column``; 0 if none."""
    from_end = F.array_position(F.reverse(names), F.lit(column))
    return F.when(from_end > 0, F.size(names) - from_end + 1).otherwise(F.lit(0))


def missing_key_records(kind: Column) -> Column:
    """Records of a parsed document lacking a required field for its kind.

    A record lacks a field when the header lacks the column or the record is
    too short to reach it; an empty value is not missing.
    """

    def count_for(required) -> Column:
        positions = [_position(F.col("names"), c) for c in required]
        header_lacks = F.lit(False)
        for p in positions:
            header_lacks = header_lacks | (p == 0)
        reach = F.greatest(*positions) if len(positions) > 1 else positions[0]
        return F.when(header_lacks, record_count()).otherwise(_records_where(lambda n: n < reach))

    return (
        F.when(kind == "cost", count_for(REQUIRED_FIELDS["cost"]))
        .when(kind == "amount", count_for(REQUIRED_FIELDS["amount"]))
        .otherwise(F.lit(0))
        .cast("long")
    )


def explode_records(
    parsed: DataFrame, keep_columns, only_accepted: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Parsed documents to one row per record: ``keep_columns``, record_no,
    field_count and the eleven ledger columns.

    With ``only_accepted`` the records of documents whose ``accepted`` flag is
    false are left out. That choice is made inside the generator, not as a
    filter on the documents: Catalyst would push such a filter below the parse
    and re-run the whole document split inside it. With ``keep_empty`` a
    document without records keeps one row whose ``record_no`` is NULL.
    """
    keep = list(keep_columns)
    lines = F.when(F.col("accepted"), F.col("lines")) if only_accepted else F.col("lines")
    # The outer form keeps Catalyst from inferring a non-empty filter that
    # would recompute the parse; the empty row is dropped right after.
    exploded = parsed.select(*keep, "before", "names", F.posexplode_outer(lines).alias("_pos", "_line"))
    if not keep_empty:
        exploded = exploded.where(F.col("_pos").isNotNull())
    split = exploded.select(*keep, "before", "names", "_pos", csv_fields(F.col("_line")).alias("_fields"))
    return split.select(
        *keep,
        (F.col("before") + F.col("_pos") + 1).alias("record_no"),
        F.size("_fields").alias("field_count"),
        *[bound_field(F.col("_fields"), F.col("names"), c).alias(c) for c in RECORD_COLUMNS],
    )


def document_records(docs: DataFrame, id_columns, text_column: str = "text") -> DataFrame:
    """Parse CSV documents: ``id_columns`` + record_no, field_count, 11 columns."""
    return explode_records(parse_documents(docs, id_columns, text_column), id_columns)


def bare_csv_documents(files: DataFrame) -> DataFrame:
    """Landed files whose base name ends in .csv, as (path, modification_time, text)."""
    return files.where(base_name("path").rlike(CSV_FILE)).select(
        "path", "modification_time", utf8_text("content").alias("text"), *whole_document()
    )


def parse_usage_csv(files: DataFrame) -> DataFrame:
    """Every bare landed CSV file as records with path and position."""
    return document_records(bare_csv_documents(files).drop("modification_time"), ["path"])


def read_usage_csv(spark, path: str) -> DataFrame:
    """Records of every ``.csv`` file under a landing folder, by header name."""
    from meterbook.sources.landing import read_landing

    return parse_usage_csv(read_landing(spark, path))
