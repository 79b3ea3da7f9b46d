"""Reading and importing landed files from a folder. File contents are made up for the test."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import zipfile
from datetime import datetime

from meterbook.plans import importer
from meterbook.plans.importer import import_exports
from meterbook.sources.archives import read_usage_archives
from meterbook.sources.csv_files import read_usage_csv
from meterbook.sources.landing import read_landing
from meterbook.sources.store import read_ledger
from meterbook.sources.tables import new_work_dir
from meterbook.streaming.ingest import run_import_stream

COST = b"user_id,utc_date,model,wallet_type,cost,currency\nu1,2026-05-01,chat,Paid,1,CNY\nu1,2026-06-01,chat,Paid,2,CNY\n"


def _landing() -> str:
    root = tempfile.mkdtemp(prefix="landing-test-")
    os.makedirs(os.path.join(root, "acct-1"))
    with open(os.path.join(root, "acct-1", "cost-2026-05.csv"), "wb") as fh:
        fh.write(COST)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("export/cost-2026-06.csv", COST.replace(b",1,", b",5,"))
    with open(os.path.join(root, "acct-1", "export.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    stamp = datetime(2026, 7, 1).timestamp()
    os.utime(os.path.join(root, "acct-1", "cost-2026-05.csv"), (stamp, stamp))
    return root


def test_readers_from_a_folder(spark):
    root = _landing()
    listing = read_landing(spark, root)
    assert listing.count() == 2 and set(listing.columns) >= {"path", "modification_time", "content"}
    assert read_usage_csv(spark, root).count() == 2
    records = read_usage_archives(spark, root).collect()
    assert [r["entry"] for r in records] == ["export/cost-2026-06.csv"] * 2


def test_importing_a_folder_twice_changes_nothing(spark):
    root = _landing()
    once = new_work_dir(spark, "once")
    import_exports(spark, read_landing(spark, root), once)
    twice = new_work_dir(spark, "twice")
    import_exports(spark, read_landing(spark, root), twice)
    import_exports(spark, read_landing(spark, root), twice)
    a = sorted(tuple(r) for r in read_ledger(spark, once, "cost").collect())
    b = sorted(tuple(r) for r in read_ledger(spark, twice, "cost").collect())
    assert a == b and len(a) == 2


def test_both_ledgers_are_merged_at_the_same_time(spark, monkeypatch):
    together, merge = threading.Barrier(2, timeout=60), importer.merge_into_ledger
    monkeypatch.setattr(importer, "merge_into_ledger", lambda *args: (together.wait(), merge(*args)))
    warehouse = new_work_dir(spark, "warehouse")
    assert import_exports(spark, read_landing(spark, _landing()), warehouse).count() == 2
    assert read_ledger(spark, warehouse, "cost").count() == 2


def test_a_stream_takes_files_by_their_bytes(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"cost-{i}.csv").write_bytes(COST.replace(b"u1", b"u%02d" % i))
    size = len(COST) + 2
    checkpoint, warehouse = new_work_dir(spark, "stream"), new_work_dir(spark, "warehouse")
    run_import_stream(
        spark, str(tmp_path), warehouse, checkpoint, max_bytes_per_trigger=6 * size, report_dir=f"{checkpoint}/reports")
    reports = spark.read.parquet(f"{checkpoint}/reports")
    assert sorted(r["count"] for r in reports.groupBy("batch_id").count().collect()) == [6, 6]
    assert read_ledger(spark, warehouse, "cost").count() == 24


def test_files_since_window(spark):
    from meterbook.plans.importer import files_since

    since = datetime(2026, 6, 1, 0, 0, 0)
    rows = [
        ("/l/cost-a.csv", datetime(2026, 5, 31, 23, 59, 58)),  # exactly 2 s before: taken
        ("/l/cost-b.csv", datetime(2026, 5, 31, 23, 59, 57)),  # 3 s before: not taken
        ("/l/cost-c.csv.PART", datetime(2026, 6, 2)),  # partial download: never taken
        ("/l/e.zip.crdownload", datetime(2026, 6, 2)),
        ("/l/e.TMP", datetime(2026, 6, 2)),
        ("/l/e.zip", datetime(2026, 6, 2)),
    ]
    files = spark.createDataFrame(
        [(p, t, 0, bytearray()) for p, t in rows],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    taken = sorted(r["path"] for r in files_since(files, since).collect())
    assert taken == ["/l/cost-a.csv", "/l/e.zip"]
