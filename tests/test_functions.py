"""Column functions: lenient numbers, date shape, months, paging, CSV text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterbook.functions.csvtext import csv_fields, csv_records, header_names
from meterbook.functions.dates import has_date_shape, is_date_shaped, month_of
from meterbook.functions.numeric import lenient_number, total, with_number
from meterbook.functions.paging import page_bounds

NUMBERS = [
    ("12abc", 12.0),
    ("1,234.50", 1.0),
    ("2.5e-3", 0.0025),
    ("1e3", 1000.0),
    ("", 0.0),
    ("NaN", 0.0),
    ("Infinity", 0.0),
    ("\uff11\uff12", 0.0),  # full-width digits are not ASCII digits
    ("-0.35", -0.35),
    ("  12 ", 12.0),
    ("+3", 3.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("1e", 1.0),
    ("e5", 0.0),
    ("   ", 0.0),
    (None, 0.0),
]


def test_lenient_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(lenient_number("t").cast("double")).collect()]
    for (text, want), value in zip(NUMBERS, got):
        assert math.isclose(value, want, abs_tol=1e-12), text


def test_total_of_blank_group_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", "  "), ("b", "0.1"), ("b", "0.2")], "g string, t string")
    got = dict(with_number(df, "t").groupBy("g").agg(total().alias("s")).collect())
    assert got == {"a": 0.0, "b": 0.3}  # exact decimals: 0.1 + 0.2 is 0.3


def test_tiny_and_huge_numbers_count(spark):
    df = spark.createDataFrame([("1e-13",), ("1e30",), ("0.10",)], "t string")
    assert [r[0] for r in df.select(lenient_number("t")).collect()] == [1e-13, 1e30, 0.1]
    assert with_number(df.where("t <> '1e30'"), "t").agg(total()).first()[0] == 0.1 + 1e-13
    assert with_number(df, "t").agg(total()).first()[0] == 1e30


@pytest.mark.parametrize(
    "text,shaped",
    [("2025-02-30", True), ("2026-05-06", True), ("2025-3-7", False), ("2025/03/07", False),
     ("2025-03-07\n", False), (" 2025-03-07", False), ("2025-03-07 ", False), ("", False),
     ("\uff12\uff10\uff12\uff15-03-07", False)],
)
def test_date_shape(spark, text, shaped):
    assert is_date_shaped(text) is shaped
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(has_date_shape("d")).first()[0] is shaped


def test_month_of_is_a_prefix(spark):
    df = spark.createDataFrame([("2025-3-7",), ("2025/03/07",), ("2025",), ("",)], "d string")
    assert [r[0] for r in df.select(month_of("d")).collect()] == ["2025-3-", "2025/03", "2025", ""]


@pytest.mark.parametrize(
    "limit,offset,want",
    [(None, None, (50, 0)), ("x", None, (50, 0)), (0, 0, (1, 0)), (9999, 0, (500, 0)),
     ("10abc", "-1", (10, 0)), ("1e3", "1e3", (1, 1)), (" 7", "+5", (7, 5)), ("", "", (50, 0))],
)
def test_page_bounds(limit, offset, want):
    assert page_bounds(limit, offset) == want


# Made-up CSV text for the parser tests.
CSV_TEXT = (
    "\ufeff user_id , model ,cost\r\n"
    'u1, chat ,"1,5"\r\n'
    "\r\n"
    "   \n"
    'u2,"multi\nline","say ""hi"" "\n'
    'u3,"  padded  "\n'
    "u4\r"
    "u5,m,c,extra\n"
)


def test_csv_records_and_fields(spark):
    df = spark.createDataFrame([(CSV_TEXT,)], "t string")
    records = df.select(csv_records("t").alias("r")).first()["r"]
    assert len(records) == 6  # header + 5 records; blank lines skipped
    names = df.select(header_names(F.get(csv_records("t"), 0))).first()[0]
    assert names == ["user_id", "model", "cost"]
    rows = (
        df.select(F.explode(F.slice(csv_records("t"), 2, 100)).alias("r"))
        .select(csv_fields("r").alias("f"))
        .collect()
    )
    assert [r["f"] for r in rows] == [
        ["u1", "chat", "1,5"],
        ["u2", "multi\nline", 'say "hi" '],
        ["u3", "  padded  "],
        ["u4"],
        ["u5", "m", "c", "extra"],
    ]


def test_stray_quote_is_kept_as_text(spark):
    df = spark.createDataFrame([('u1,ab"c,x',)], "r string")
    assert df.select(csv_fields("r")).first()[0] == ["u1", 'ab"c', "x"]


@pytest.mark.parametrize(
    "text",
    ['u1,5" model,1\nu2,plain,2\nu3,7" model,3\n', 'u1,5" or 6" model,1\nu2,b,2\nu3,c,3',
     'u1,"never closed,1\nu2,b,2\r\nu3,c,3\n', 'u1,a"b,1\nu2,b,2\nu3,c,3\n'],
)
def test_stray_quotes_keep_every_record(spark, text):
    """Made-up records with quotes that open or close nothing."""
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(csv_records("t")).first()[0] == text.replace("\r", "").strip("\n").split("\n")
