"""CSV entries read in pieces give the same records and verdicts as read whole.

All values are made up for the test.
"""

from __future__ import annotations

import io
import random
import zipfile
from datetime import datetime

import pytest

from meterbook.plans.importer import import_exports
from meterbook.sources import archives, zipread
from meterbook.sources.exports import parsed_landed_files
from meterbook.sources.store import read_ledger
from meterbook.sources.tables import new_work_dir

HEADER = "user_id,utc_date,model,wallet_type,cost,currency"
FIELDS = ("u1", "chat", '"a, b"', '"two\nlines"', '"say ""hi"""', '5" wide', '"open', '"x"y', "", " ", "é", '""', '"end"')


def document(seed: int) -> str:
    rng = random.Random(seed)
    rows = [",".join(rng.choice(FIELDS) for _ in range(rng.randint(1, 7))) for _ in range(rng.randint(0, 40))]
    ends = ("\n", "\r\n", "\r", "\n\n", "\n \t\n")
    return rng.choice(("", "\ufeff", "\n\n")) + HEADER + "".join(rng.choice(ends) + row for row in rows)


def archive(path: str, entries: dict[str, str]) -> tuple:
    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w", zipfile.ZIP_DEFLATED) as written:
        for name, text in entries.items():
            written.writestr(name, text.encode())
    return path, datetime(2026, 5, 1), len(blob.getvalue()), bytearray(blob.getvalue())


def landed(spark, rows):
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


@pytest.mark.parametrize("size", [40, 300])
def test_pieces_hold_the_same_records(spark, monkeypatch, size):
    files = landed(spark, [archive(f"/in/{k}.zip", {f"cost-{k}.csv": document(k), "amount-empty.csv": "\n" * 99})
                           for k in range(40)])

    def read():
        records = sorted(map(repr, archives.read_archive_records(files).collect()))
        docs = parsed_landed_files(files).where("kind is not null and header is null")
        return records, sorted(map(repr, docs.select(
            "path", "entry", "kind", "names", "records", "missing_key_records", "accepted").collect()))

    whole = read()
    monkeypatch.setattr(zipread, "PIECE_BYTES", size)
    assert archives.read_archives(files).where("piece.header is not null").count() > 0
    assert read() == whole


def test_one_short_record_rejects_all_pieces(spark, monkeypatch):
    monkeypatch.setattr(zipread, "PIECE_BYTES", 200)
    rows = [f"u1,2026-05-{day:02d},chat,Paid,1.5,CNY" for day in range(1, 31)]
    files = landed(spark, [
        archive("/in/good.zip", {"cost-good.csv": "\n".join([HEADER, *rows])}),
        archive("/in/bad.zip", {"cost-bad.csv": "\n".join([HEADER, *rows, "u2,2026-05-01"])})])
    warehouse = new_work_dir(spark, "pieces")
    report = {r["path"]: (r["status"], r["cost_rows"], r["rejected_files"])
              for r in import_exports(spark, files, warehouse).collect()}
    assert report == {"/in/good.zip": ("imported", 30, 0), "/in/bad.zip": ("empty", 0, 1)}
    assert read_ledger(spark, warehouse, "cost").count() == 30
