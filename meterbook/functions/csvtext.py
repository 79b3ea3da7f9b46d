"""CSV text as Column expressions.

Export files are small-ish UTF-8 CSV documents held in a column. Splitting them
into records and fields with built-in regular-expression functions keeps the
whole parse inside the JVM (no Python worker, codegen-friendly):

* a record is a list of fields parted by commas. A quoted section (which may
  hold commas, doubled quotes and line breaks) opens only at the start of a
  field and must end with it, so a stray quote, as in ``5" model``, is plain
  text and never joins or splits records. CRLF, LF and lone CR end a record;
* blank records (empty or only spaces and tabs) are skipped;
* a field is everything up to the next comma outside quotes; a quoted field
  loses its quotes and turns doubled quotes into one, keeping inner spaces;
  an unquoted field is trimmed of spaces and tabs. A quote inside an unquoted
  field is kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a record inside a document: quoted up to a comma or line end, or
# else plain. Possessive, so long inputs never backtrack.
_RECORD_FIELD = r'(?:[ \t]*+"(?:[^"]++|"")*+"[ \t]*+(?=[,\r\n]|\z)|[^,\r\n]*+)'
RECORD_PATTERN = rf"(?=[^\r\n]){_RECORD_FIELD}(?:,{_RECORD_FIELD})*+"

# One field, including the comma in front of it (records are given a leading
# comma so every field has one). A quoted field must run to the next comma or
# the end of the record; otherwise the plain alternative takes the text as is.
FIELD_PATTERN = r',(?:[ \t]*+"(?:[^"]++|"")*+"[ \t]*+(?=,|\z)|[^,]*+)'

_EDGE_SPACE = r"^[ \t\f]+|[ \t\f]+$"
_QUOTED = r'^"[\s\S]*"\z'


def strip_bom(text) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^\ufeff", "")


def csv_records(text) -> Column:
    """array<string>: the non-blank records of a CSV document, in order."""
    records = F.regexp_extract_all(strip_bom(text), F.lit(RECORD_PATTERN), 0)
    return F.filter(records, lambda r: F.regexp_replace(r, r"[ \t\f]", "") != "")


def _unquote(trimmed: Column) -> Column:
    inner = F.regexp_replace(F.substring(trimmed, 2, F.length(trimmed) - 2), '""', '"')
    return F.when(trimmed.rlike(_QUOTED) & (F.length(trimmed) >= 2), inner).otherwise(trimmed)


def csv_fields(record) -> Column:
    """array<string>: the field values of one CSV record.

    Records without a quote take a plain ``split``; only quoted records pay
    for the field pattern.
    """
    record = F.col(record) if isinstance(record, str) else record
    plain = F.transform(F.split(record, ",", -1), lambda f: F.regexp_replace(f, _EDGE_SPACE, ""))
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 0)
    trimmed = F.transform(raw, lambda f: F.regexp_replace(F.substring(f, 2, 1 << 30), _EDGE_SPACE, ""))
    return F.when(F.instr(record, '"') == 0, plain).otherwise(F.transform(trimmed, _unquote))


def csv_field_count(record) -> Column:
    """Number of fields of one CSV record, without keeping their values."""
    record = F.col(record) if isinstance(record, str) else record
    plain = F.size(F.split(record, ",", -1))
    return F.when(F.instr(record, '"') == 0, plain).otherwise(F.size(csv_fields(record)))


def header_names(record) -> Column:
    """array<string>: header names, each trimmed of all edge white space."""
    return F.transform(
        csv_fields(record), lambda h: F.regexp_replace(h, r"^[\s\ufeff]+|[\s\ufeff]+$", "")
    )


def bound_field(fields: Column, names: Column, column: str) -> Column:
    """The value of ``column`` in a record, bound by header name.

    NULL when the header lacks the column or the record is too short to reach
    it. When a name repeats in the header the last occurrence wins.
    """
    from_end = F.array_position(F.reverse(names), F.lit(column))
    position = F.size(names) - from_end + 1
    return F.when((from_end > 0) & (position <= F.size(fields)), F.try_element_at(fields, position.cast("int")))
