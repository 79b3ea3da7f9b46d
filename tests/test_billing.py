"""Reconciliation, balance runway, and damaged archives, on small made-up rows."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from meterbook.operators.billing import balance_runway, billing_reconciliation
from meterbook.sources.archives import read_archives
from meterbook.sources.balance import balance_snapshots, latest_listed_balance


def test_reconciliation(spark):
    cost = spark.createDataFrame(
        [("u1", "2025-03-01", "m", "1.10", "USD"), ("u1", "2025-03-09", "m", "2.20", "USD"),
         ("u1", "2025-03-09", "m", "x", "CNY")], "user_id string, utc_date string, model string, cost string, currency string")
    amount = spark.createDataFrame(
        [("u1", "2025-03-01", "m", "0.000001", "3000000"), ("u1", "2025-03-02", "m", None, "5"),
         ("u2", "2025-03-02", "m", "2", "1.5abc")], "user_id string, utc_date string, model string, price string, amount string")
    got = {r[0]: ([tuple(b) for b in r["billed"]], r["usage_value"]) for r in billing_reconciliation(cost, amount).collect()}
    assert got == {"u1": ([("CNY", 0.0), ("USD", 3.3)], 3.0), "u2": ([], 3.0)}


def test_runway_uses_the_latest_listed_balance(spark):
    bodies = [(1, "u1", datetime(2025, 3, 30, 12), '{"balance_infos": [{"currency": "USD", "total_balance": 10.50}]}'),
              (2, "u1", datetime(2025, 4, 1), '{"balance_infos": []}'),
              (3, "u1", datetime(2025, 4, 2), '{"balance_infos": [{}]} trailing')]
    responses = spark.createDataFrame(bodies, "response_id long, user_id string, fetched_at timestamp_ntz, body string")
    flat = {r["response_id"]: r for r in balance_snapshots(responses).collect()}
    assert flat[1]["total_balance"] == "10.50" and flat[2]["valid"] and not flat[3]["valid"]
    cost = spark.createDataFrame(
        [("u1", "2025-03-01", "1", "USD"), ("u1", "2025-03-30", "2", "USD"), ("u1", "2025-02-28", "9", "USD"),
         ("u1", "2025-03-31", "9", "USD"), ("u1", "2025-03-05", "9", "CNY")],
        "user_id string, utc_date string, cost string, currency string")
    row = balance_runway(latest_listed_balance(responses), cost).first()
    assert (row["total_balance"], row["spend_30d"], row["days_left"]) == (10.5, 3.0, 105.0)


def test_damaged_archive_entry_is_reported(spark):
    """An archive whose compressed bytes were overwritten for the test."""
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("cost-2025-01.csv", "user_id,utc_date\n" * 200)
    damaged = bytearray(target.getvalue())
    damaged[50:60] = b"\xff" * 10
    files = spark.createDataFrame([("/a.zip", datetime(2025, 1, 1), bytearray(damaged))],
                                  "path string, modification_time timestamp_ntz, content binary")
    assert "unreadable archive" in read_archives(files).first()["read_error"]
    assert read_archives(files, with_text=False).first()["read_error"] is None
