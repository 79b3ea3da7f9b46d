"""Randomised round trip of the CSV splitter: records written with standard
quoting come back field for field, whatever commas, quotes, line breaks and
padding the values hold. The generated text is made up for the test."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterbook.functions.csvtext import csv_fields, csv_records

ALPHABET = st.sampled_from(list('ab1 ,"\n\r\t-.é'))
FIELD = st.text(ALPHABET, max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=6)
DOCUMENT = st.lists(RECORD, min_size=1, max_size=8)


def _needs_quotes(field: str) -> bool:
    return any(c in field for c in ',"\r\n') or field != field.strip(" \t") or field == ""


def _write(records, newline: str, blank_lines: bool) -> str:
    lines = []
    for record in records:
        cells = []
        for f in record:
            quote = _needs_quotes(f) and not (f == "" and len(record) > 1)
            cells.append('"' + f.replace('"', '""') + '"' if quote else f)
        lines.append(",".join(cells))
        if blank_lines:
            lines.append("")
    return newline.join(lines) + newline


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(DOCUMENT, min_size=1, max_size=5), newline=st.sampled_from(["\n", "\r\n"]),
       blank_lines=st.booleans())
def test_quoted_records_round_trip(spark, docs, newline, blank_lines):
    texts = [(i, _write(d, newline, blank_lines)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(texts, "doc int, text string")
    parsed = (
        df.select("doc", F.posexplode(csv_records("text")).alias("pos", "r"))
        .select("doc", "pos", csv_fields("r").alias("f"))
        .orderBy("doc", "pos")
        .collect()
    )
    got = {}
    for row in parsed:
        got.setdefault(row["doc"], []).append(list(row["f"]))
    assert got == {i: [list(r) for r in d] for i, d in enumerate(docs)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(st.sampled_from(list('ab ,"\t')), max_size=12), min_size=1, max_size=30))
def test_field_count_agrees_with_the_split(spark, lines):
    """Including malformed lines with stray quotes (made up for the test)."""
    from meterbook.functions.csvtext import csv_field_count

    df = spark.createDataFrame([(line,) for line in lines], "r string")
    rows = df.select(csv_field_count("r").alias("n"), F.size(csv_fields("r")).alias("m")).collect()
    assert all(r["n"] == r["m"] for r in rows)
