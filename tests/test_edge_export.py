"""A small made-up export with every awkward case, imported end to end.

All values below are invented for the test.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from meterbook.operators import listings, reports
from meterbook.plans.importer import import_exports
from meterbook.sources import archives
from meterbook.sources.store import read_ledger
from meterbook.sources.tables import new_work_dir

COST_APRIL = b"""utc_date,user_id,model,wallet_type,currency,cost
2026-04-30,u1,chat,Paid,CNY,1.50
2026-04-30,u2,chat,Paid,USD,0.25
"""

COST_MAY = b"""user_id,utc_date,model,wallet_type,cost,currency
u1,2026-05-06,chat,Paid,9.00,USD
u1,2026-05-06,chat,Paid,2.00,CNY
u1,2026-05-06,chat,Granted,0.50,CNY
u1,2026-05-06,reasoner,Paid,3abc,CNY
u2,2026-05-07,chat,Paid,,USD
u2,2026-05-31,coder,Paid
"""

AMOUNT_MAY = b"""user_id,utc_date,model,api_key_name,api_key,type,price,amount
u1,2026-05-06,chat,prod,key-a,input_cache_hit_tokens,0.0000002,100
u1,2026-05-06,chat,prod,key-b,input_cache_hit_tokens,0.0000001,400
u1,2026-05-06,chat,prod,key-b,input_cache_miss_tokens,0.000002,50
u1,2026-05-07,chat,,,input_cache_hit_tokens,0.0000002,1e3
u1,2026-05-07,chat,,,request_count,,
u2,2026-06-01,chat,dev,key-c,output_tokens,0.000003,"1,234"
"""

SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def landed(spark, files):
    rows = [(p, t, len(c), bytearray(c)) for p, t, c in files]
    return spark.createDataFrame(rows, SCHEMA)


def zip_bytes(entries):
    """entries: (name, bytes or None for a directory, (y, m, d, H, M, S))."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data, when in entries:
            info = zipfile.ZipInfo(name, date_time=when)
            zf.writestr(info, data or b"")
    return buf.getvalue()


@pytest.fixture(scope="module")
def edge(spark):
    files = landed(
        spark,
        [
            ("/in/cost-2026-04.csv", datetime(2026, 5, 1, 8), COST_APRIL),
            ("/in/cost-2026-05.csv", datetime(2026, 6, 1, 8), COST_MAY),
            ("/in/amount-2026-05.csv", datetime(2026, 6, 1, 9), AMOUNT_MAY),
            ("/in/notes.csv", datetime(2026, 6, 1, 9), b"a,b\n1,2\n"),
            ("/in/export.txt", datetime(2026, 6, 1, 9), b"hello"),
        ],
    )
    warehouse = new_work_dir(spark, "edge")
    report = {r["path"]: r for r in import_exports(spark, files, warehouse).collect()}
    cost = read_ledger(spark, warehouse, "cost")
    amount = read_ledger(spark, warehouse, "amount")
    return report, cost, amount


def test_report(edge):
    report, _, _ = edge
    assert report["/in/cost-2026-04.csv"]["cost_rows"] + report["/in/cost-2026-05.csv"]["cost_rows"] == 8
    assert report["/in/amount-2026-05.csv"]["amount_rows"] == 6
    assert report["/in/notes.csv"]["status"] == "unmatched"
    assert report["/in/export.txt"]["status"] == "skipped"
    assert {report[p]["status"] for p in report if "cost-" in p or "amount-" in p} == {"imported"}


def test_counts_and_ranges(edge):
    _, cost, amount = edge
    assert tuple(reports.table_counts(cost, amount).first()) == (7, 5)
    assert tuple(reports.cost_range(cost).first()) == ("2026-04-30", "2026-05-31")
    assert tuple(reports.usage_range(cost, amount).first()) == ("2026-04-30", "2026-06-01")
    assert [r[0] for r in reports.cost_models(cost).collect()] == ["chat", "coder", "reasoner"]


def test_totals(edge):
    _, cost, amount = edge
    assert [tuple(r) for r in reports.cost_by_currency(cost).collect()] == [("", 0.0), ("CNY", 7.0), ("USD", 0.25)]
    monthly = [tuple(r) for r in reports.cost_summary(cost, group_by="month").collect()]
    assert monthly == [("2026-05", "", 0.0), ("2026-05", "CNY", 5.5), ("2026-05", "USD", 0.0),
                       ("2026-04", "CNY", 1.5), ("2026-04", "USD", 0.25)]
    by_type = [tuple(r) for r in reports.amount_by_type(amount).collect()]
    assert by_type == [("input_cache_hit_tokens", 1400.0), ("input_cache_miss_tokens", 50.0),
                       ("output_tokens", 1.0), ("request_count", 0.0)]
    assert reports.cache_tokens(amount, type="output_tokens").count() == 0
    daily = [tuple(r) for r in reports.cache_tokens(amount, group_by="day").collect()]
    assert daily == [("2026-05-07", "input_cache_hit_tokens", 1000.0),
                     ("2026-05-06", "input_cache_hit_tokens", 400.0),
                     ("2026-05-06", "input_cache_miss_tokens", 50.0)]


def test_listing_page_and_day(edge):
    _, cost, _ = edge
    page = listings.list_cost(cost, limit=2, offset=2).collect()
    assert [(r["utc_date"], r["model"], r["wallet_type"], r["total"]) for r in page] == [
        ("2026-05-06", "chat", "Granted", 7), ("2026-05-06", "chat", "Paid", 7)]
    day = listings.cost_day(cost, "2026-05-06").collect()
    assert len(day) == 3 and [r["cost"] for r in day if r["model"] == "reasoner"] == ["3abc"]
    with pytest.raises(ValueError):
        listings.cost_day(cost, "2026-5-6")
    assert listings.cost_day(cost, "2026-13-45").count() == 0


def test_lenient_bounds(edge):
    _, cost, _ = edge
    kept = reports.cost_summary(cost, group_by="month", date_from="2026-5-1", date_to="2026-04-31").collect()
    assert {r["period"] for r in kept} == {"2026-04"}


def test_dashboard_parts_agree(edge):
    _, cost, amount = edge
    d = reports.dashboard(cost, amount).first()
    assert tuple(d["date_range"]) == ("2026-04-30", "2026-06-01")
    assert [tuple(x) for x in d["total_cost_by_currency"]] == [("", 0.0), ("CNY", 7.0), ("USD", 0.25)]
    assert [x["type"] for x in d["cache_tokens"]] == ["input_cache_hit_tokens", "input_cache_miss_tokens"]
    assert tuple(d["row_counts"]) == (7, 5)


def test_dashboard_of_empty_ledgers(spark):
    from meterbook.schema import AMOUNT_SCHEMA, COST_SCHEMA

    d = reports.dashboard(spark.createDataFrame([], COST_SCHEMA), spark.createDataFrame([], AMOUNT_SCHEMA)).collect()
    assert len(d) == 1
    assert tuple(d[0]["date_range"]) == (None, None)
    assert d[0]["total_cost_by_currency"] == [] and d[0]["amount_by_type"] == [] and d[0]["cache_tokens"] == []
    assert tuple(d[0]["row_counts"]) == (0, 0)


def test_reimport_changes_nothing(spark, edge):
    _, cost, amount = edge
    before = sorted(map(tuple, cost.collect())), sorted(map(tuple, amount.collect()), key=repr)
    files = landed(spark, [("/in/cost-2026-05.csv", datetime(2026, 6, 1, 8), COST_MAY)])
    warehouse = new_work_dir(spark, "edge-again")
    first = landed(spark, [("/in/cost-2026-04.csv", datetime(2026, 5, 1, 8), COST_APRIL),
                           ("/in/cost-2026-05.csv", datetime(2026, 6, 1, 8), COST_MAY)])
    import_exports(spark, first, warehouse)
    once = sorted(map(tuple, read_ledger(spark, warehouse, "cost").collect()))
    import_exports(spark, files, warehouse)
    assert sorted(map(tuple, read_ledger(spark, warehouse, "cost").collect())) == once == before[0]


def test_rejected_file_and_empty_keys(spark):
    bad = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-06\n"
    empty_keys = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-06,,\n"
    files = landed(spark, [("/a/cost-bad.csv", datetime(2026, 6, 1), bad),
                           ("/a/cost-empty.csv", datetime(2026, 6, 2), empty_keys)])
    warehouse = new_work_dir(spark, "edge-reject")
    report = {r["path"]: tuple(r)[1:] for r in import_exports(spark, files, warehouse).collect()}
    assert report["/a/cost-bad.csv"][0] == "rejected" and report["/a/cost-bad.csv"][3] == 1
    assert report["/a/cost-empty.csv"][0] == "imported"
    rows = [tuple(r)[:6] for r in read_ledger(spark, warehouse, "cost").collect()]
    assert rows == [("u1", "2026-05-06", "", "", "", "")]


def test_routing_by_name(spark):
    from meterbook.sources.landing import route_export_files

    names = {"/x/COST-x.CSV": "cost", "/x/cost-.csv": "unmatched", "/x/notes.csv": "unmatched",
             "/x/amount-2026.csv": "amount", "/x/e.ZIP": "archive", "/x/e.zip.part": "skipped",
             "/x/cost-1.csv.crdownload": "skipped", "/cost-a.csv/b.tmp": "skipped"}
    files = landed(spark, [(p, datetime(2026, 1, 1), b"") for p in names])
    assert dict(route_export_files(files).collect()) == names


T = (2026, 6, 1, 10, 0, 0)
T_LATER = (2026, 6, 1, 11, 0, 0)


def test_archive_audit_and_roots(spark):
    cost = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-01,chat,Paid,1,CNY\n"
    amount = b"user_id,utc_date,model,api_key_name,api_key,type,price,amount\nu1,2026-05-01,chat,,,output_tokens,,5\n"
    cases = {
        "/z/slip.zip": [("../cost-x.csv", cost, T)],
        "/z/dots.zip": [("a..b.csv", b"", T), ("cost-a.csv", cost, T)],
        "/z/lead.zip": [("/cost-x.csv", cost, T), ("\\amount-x.csv", amount, T)],
        "/z/may.zip": [("may/", None, T), ("may/cost-a.csv", cost, T), ("cost-b.csv", cost, T)],
        "/z/only-amount.zip": [("amount-x.csv", amount, T)],
        "/z/subs.zip": [("old/cost-1.csv", cost, T), ("new/cost-2.csv", cost, T_LATER),
                        ("new/amount-2.csv", amount, T_LATER)],
        "/z/tie.zip": [("b/cost-1.csv", cost, T), ("a/cost-2.csv", cost, T)],
        "/z/empty.zip": [("cost-h.csv", b"user_id,utc_date,model,wallet_type,cost,currency\n", T)],
    }
    files = landed(spark, [(p, datetime(2026, 6, 2), zip_bytes(e)) for p, e in cases.items()])
    audit = {r["archive"]: (r["unsafe_entries"], r["safe"]) for r in archives.audit_archives(files).collect()}
    assert audit["/z/slip.zip"] == (1, False) and audit["/z/dots.zip"] == (1, False)
    assert audit["/z/lead.zip"] == (0, True)
    roots = {r["archive"]: (r["root"], r["cost_files"], r["amount_files"])
             for r in archives.select_export_root(files).collect()}
    assert "/z/slip.zip" not in roots
    assert roots["/z/lead.zip"] == ("", 1, 1)
    assert roots["/z/may.zip"] == ("may", 1, 0)
    assert roots["/z/only-amount.zip"] == (None, 0, 0)
    assert roots["/z/subs.zip"] == ("new", 1, 1)
    assert roots["/z/tie.zip"] == ("a", 1, 0)
    warehouse = new_work_dir(spark, "edge-zip")
    status = {r["path"]: r["status"] for r in import_exports(spark, files, warehouse).collect()}
    assert status == {"/z/slip.zip": "unsafe", "/z/dots.zip": "unsafe", "/z/lead.zip": "imported",
                      "/z/may.zip": "imported", "/z/only-amount.zip": "no_root",
                      "/z/subs.zip": "imported", "/z/tie.zip": "imported", "/z/empty.zip": "empty"}


def test_corrupt_archive_is_reported(spark):
    files = landed(spark, [("/z/broken.zip", datetime(2026, 6, 2), b"PK\x03\x04 not really a zip")])
    warehouse = new_work_dir(spark, "edge-broken")
    row = import_exports(spark, files, warehouse).first()
    assert row["status"] == "no_root" and "unreadable" in row["reason"]


def test_late_older_file_does_not_override(spark):
    """Imports in two runs: a file landing later with an older modification
    time loses to the newer one already stored."""
    new = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-01,chat,Paid,2,CNY\n"
    old = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-01,chat,Paid,1,CNY\n"
    warehouse = new_work_dir(spark, "edge-order")
    import_exports(spark, landed(spark, [("/b/cost-new.csv", datetime(2026, 6, 2), new)]), warehouse)
    import_exports(spark, landed(spark, [("/a/cost-old.csv", datetime(2026, 6, 1), old)]), warehouse)
    assert read_ledger(spark, warehouse, "cost").select("cost").first()[0] == "2"
    stored = read_ledger(spark, warehouse, "cost", with_arrival=True).first()
    assert stored["landed_path"] == "/b/cost-new.csv"
