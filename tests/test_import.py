"""The import path against a brute-force Python import, on the sf0.01
tables and on the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

import pytest

from meterbook.functions.numeric import NUMBER_PREFIX
from meterbook.plans import ingest_jobs
from tests import brute_force_import as ref
from tests.conftest import assert_same_rows, duck

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.getfixturevalue(request.param)
    con = duck(folder)
    cols = ["path", "modification_time", "content"]
    files = [dict(zip(cols, r)) for r in con.execute("SELECT path, modification_time, content FROM export_files").fetchall()]
    docs, verdicts = ref.documents(files)

    def table(name, columns):
        return [dict(zip(columns, r)) for r in con.execute(f"SELECT {', '.join(columns)} FROM {name}").fetchall()]

    return dict(
        folder=folder,
        files=files,
        docs=docs,
        verdicts=verdicts,
        cost=table("cost_ledger", ref.COST),
        amount=table("amount_ledger", ref.AMOUNT),
    )


def _record_rows(path_key, text_items):
    rows = []
    for ident, text in text_items:
        _, recs = ref.document(text)
        for pos, (count, r) in enumerate(recs, start=1):
            rows.append((*ident, pos, count, *[r[c] for c in ref.RECORD_COLUMNS]))
    return rows


def test_route_export_files(spark, case):
    got = ingest_jobs.route_export_files(spark, case["folder"]).collect()
    assert_same_rows(got, [(f["path"], ref.kind_of(f["path"])) for f in case["files"]])


def test_parse_usage_csv(spark, case):
    items = [((f["path"],), f["content"].decode("utf-8", "replace")) for f in case["files"] if f["path"].rsplit("/", 1)[-1].lower().endswith(".csv")]
    got = ingest_jobs.parse_usage_csv(spark, case["folder"]).collect()
    assert_same_rows(got, _record_rows(("path",), items))


def test_read_archive_records(spark, case):
    import io
    import zipfile

    items = []
    for f in case["files"]:
        if ref.kind_of(f["path"]) != "archive":
            continue
        zf = zipfile.ZipFile(io.BytesIO(f["content"]))
        for info in zf.infolist():
            if not info.filename.endswith("/") and info.filename.lower().endswith(".csv"):
                items.append(((f["path"], info.filename), zf.read(info).decode("utf-8", "replace")))
    got = ingest_jobs.read_archive_records(spark, case["folder"]).collect()
    assert_same_rows(got, _record_rows(("archive", "entry"), items))


def test_audit_archives(spark, case):
    expected = [(p, v[0], v[1], v[1] == 0) for p, v in case["verdicts"].items()]
    assert_same_rows(ingest_jobs.audit_archives(spark, case["folder"]).collect(), expected)


def test_select_export_root(spark, case):
    import io
    import zipfile

    expected = []
    for f in case["files"]:
        if f["path"] not in case["verdicts"] or case["verdicts"][f["path"]][1]:
            continue
        root = case["verdicts"][f["path"]][2]
        names = [ref.norm(i.filename) for i in zipfile.ZipFile(io.BytesIO(f["content"])).infolist() if not i.filename.endswith("/")]
        direct = [n.rsplit("/", 1)[-1] for n in names if root is not None and ref.folder_of(n) == root]
        expected.append((f["path"], root, sum(bool(ref.COST_NAME.fullmatch(n)) for n in direct), sum(bool(ref.AMOUNT_NAME.fullmatch(n)) for n in direct)))
    assert_same_rows(ingest_jobs.select_export_root(spark, case["folder"]).collect(), expected)


def test_validate_export_files(spark, case):
    expected = [(d["path"], d["entry"], d["kind"], len(d["records"]), d["missing"], d["accepted"]) for d in case["docs"]]
    assert_same_rows(ingest_jobs.validate_export_files(spark, case["folder"]).collect(), expected)


@pytest.mark.parametrize("kind", ["cost", "amount"])
def test_normalize_records(spark, case, kind):
    job = ingest_jobs.normalize_cost_records if kind == "cost" else ingest_jobs.normalize_amount_records
    cols = ref.COST if kind == "cost" else ref.AMOUNT
    expected = [
        (d["path"], d["entry"], pos, *[ref.normalize(kind, r)[c] for c in cols])
        for d in case["docs"] if d["kind"] == kind
        for pos, (_, r) in enumerate(d["records"], start=1)
    ]
    assert_same_rows(job(spark, case["folder"]).collect(), expected)


@pytest.mark.parametrize("kind", ["cost", "amount"])
def test_dedupe_batch(spark, case, kind):
    job = ingest_jobs.dedupe_cost_batch if kind == "cost" else ingest_jobs.dedupe_amount_batch
    assert_same_rows(job(spark, case["folder"]).collect(), ref.merged([], case["docs"], kind))


def test_import_report(spark, case):
    got = ingest_jobs.import_exports_report(spark, case["folder"]).collect()
    assert_same_rows(got, ref.report(case["files"], case["docs"], case["verdicts"]))


@pytest.mark.parametrize("kind", ["cost", "amount"])
def test_merged_ledger(spark, case, kind):
    job = ingest_jobs.merged_cost_ledger if kind == "cost" else ingest_jobs.merged_amount_ledger
    assert_same_rows(job(spark, case["folder"]).collect(), ref.merged(case[kind], case["docs"], kind))


def test_import_csv_only(spark, case):
    files = [f for f in case["files"] if f["path"].lower().endswith(".csv")]
    docs, _ = ref.documents(files)
    got = ingest_jobs.import_csv_exports(spark, case["folder"]).collect()
    assert_same_rows(got, ref.merged(case["amount"], docs, "amount"))


def test_import_zip_only(spark, case):
    files = [f for f in case["files"] if f["path"].lower().endswith(".zip")]
    docs, _ = ref.documents(files)
    got = ingest_jobs.import_zip_exports(spark, case["folder"]).collect()
    assert_same_rows(got, ref.merged(case["cost"], docs, "cost"))


def test_import_since(spark, case):
    from datetime import datetime, timedelta

    start = datetime(2026, 6, 1) - timedelta(seconds=2)
    partial = (".crdownload", ".tmp", ".part")
    files = [f for f in case["files"] if f["modification_time"] >= start and not f["path"].lower().endswith(partial)]
    docs, _ = ref.documents(files)
    got = ingest_jobs.import_since(spark, case["folder"]).collect()
    assert_same_rows(got, ref.merged(case["amount"], docs, "amount"))


def test_changes_of_an_import(spark, case):
    if case["folder"].endswith("odd"):
        pytest.skip("stored keys repeat there, so a key has no single old value")
    old = {tuple(r[c] for c in ref.COST[:4]): (r["cost"], r["currency"]) for r in case["cost"]}
    expected = []
    for row in ref.merged(case["cost"], case["docs"], "cost"):
        key, new = tuple(row[:4]), tuple(row[4:])
        if old.get(key) != new:
            expected.append((*key, "replaced" if key in old else "added", *old.get(key, (None, None)), *new))
    assert expected
    assert_same_rows(ingest_jobs.import_into_store(spark, case["folder"]).collect(), expected)


def test_month_inventory(spark, case):
    if case["folder"].endswith("odd"):
        pytest.skip("repeated stored rows stay in folders that the import doesn't touch")
    rows, rewritten = Counter(), set()
    for kind in ("cost", "amount"):
        rows.update((kind, r[1][:7]) for r in ref.merged(case[kind], case["docs"], kind))
        accepted = [r for d in case["docs"] if d["kind"] == kind and d["accepted"] for _, r in d["records"]]
        rewritten.update((kind, ref.normalize(kind, r)["utc_date"][:7]) for r in accepted)
    got = ingest_jobs.ledger_month_inventory(spark, case["folder"]).collect()
    assert all(r["files"] >= 1 for r in got)
    assert_same_rows([(r["ledger"], r["utc_month"], r["rows"], r["rewritten"]) for r in got],
                     [(*k, n, k in rewritten) for k, n in rows.items()])


def test_month_summaries(spark, case):
    if case["folder"].endswith("odd"):
        pytest.skip("repeated stored rows stay in folders that the import doesn't touch")
    found = {}
    for kind, item, value in (("cost", 5, 4), ("amount", 5, 7)):
        for row in ref.merged(case[kind], case["docs"], kind):
            number = re.match(NUMBER_PREFIX, row[value] or "")
            found.setdefault((kind, row[1][:7], row[item]), []).append((Decimal(number[1]) if number else 0, row[1]))
    expected = [(*k, len(v), float(sum(n for n, _ in v)), min(d for _, d in v), max(d for _, d in v)) for k, v in found.items()]
    got = ingest_jobs.month_summaries_after_import(spark, case["folder"]).collect()
    assert_same_rows([tuple(r)[:7] for r in got], expected)
    assert {r["renewed"] for r in got} == {True, False}


def test_listing_during_import(spark, case):
    if case["folder"].endswith("odd"):
        pytest.skip("stored keys repeat there, so the order has ties")
    states = {"before_import": [tuple(r[c] for c in ref.COST) for r in case["cost"]],
              "after_import": [tuple(r) for r in ref.merged(case["cost"], case["docs"], "cost")]}
    end, expected = len(case["cost"]), []
    for state, rows in states.items():
        rows = sorted(sorted(rows, key=lambda r: (r[2], r[0], r[3])), key=lambda r: r[1], reverse=True)
        expected += [(state, offset, 50, len(rows), rows[offset : offset + 50]) for offset in (0, end)]
    assert_same_rows(ingest_jobs.listing_during_import(spark, case["folder"]).collect(), expected)
