"""The month-partitioned store and the migrations of older ledger layouts.

Rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterbook.operators import merge, reports
from meterbook.operators.merge import merge_parts
from meterbook.operators.migrate import MigrationError, migrate_amount, migrate_cost
from meterbook.operators.summaries import month_summaries, summarize
from meterbook.plans import importer
from meterbook.schema import COST_SCHEMA
from meterbook.sources import store
from meterbook.sources.folders import Folders
from meterbook.sources.store import read_ledger, with_month_text, write_ledger
from meterbook.sources.tables import new_work_dir
from tests.conftest import assert_same_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _files_of(path):
    out = {}
    for root, _, names in os.walk(_local(path)):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_round_trip_and_untouched_months(spark):
    rows = [("u1", "2026-04-30", "chat", "Paid", "1", "CNY"), ("u1", "2026-05-01", "chat", "Paid", "2", "CNY"),
            ("u2", "", "chat", "Paid", "3", ""), ("u3", "2025/03/07", "chat", "Paid", "x", "USD"),
            ("u4", "2025", "chat", "Paid", "4", "USD")]
    warehouse = new_work_dir(spark, "store")
    write_ledger(spark.createDataFrame(rows, COST_SCHEMA), warehouse, "cost")
    back = with_month_text(read_ledger(spark, warehouse, "cost")).collect()
    assert sorted(tuple(r) for r in back) == sorted(r + (r[1][:7],) for r in rows)

    april = [p for p in _files_of(warehouse) if "utc_month=2026-04" in p]
    before = _files_of(warehouse)
    update = [("u1", "2026-05-01", "chat", "Paid", "9", "CNY")]
    write_ledger(spark.createDataFrame(update, COST_SCHEMA), warehouse, "cost")
    after = _files_of(warehouse)
    assert all(after.get(p) == before[p] for p in april)  # the untouched month keeps its files
    may = read_ledger(spark, warehouse, "cost").where("utc_month = '2026-05'").collect()
    assert [r["cost"] for r in may] == ["9"]


def test_writing_a_month_replaces_all_of_it(spark):
    """Also for the empty date and one whose month needs escaping in a folder name."""
    warehouse = new_work_dir(spark, "store")
    days = ["2026-05-01", "2026-06-01", "", "2025/3/7"]
    old = [(f"u{n}", day, "chat", "Paid", "1", "CNY") for n in range(20) for day in days]
    write_ledger(spark.createDataFrame(old, COST_SCHEMA), warehouse, "cost")
    june = {p: t for p, t in _files_of(warehouse).items() if "utc_month=2026-06" in p}
    new = [("u1", day, "chat", "Paid", "2", "CNY") for day in days if day != "2026-06-01"]
    write_ledger(spark.createDataFrame(new, COST_SCHEMA), warehouse, "cost")
    back = with_month_text(read_ledger(spark, warehouse, "cost")).drop("utc_month").collect()
    assert sorted(map(tuple, back)) == sorted(new + [r for r in old if r[1] == "2026-06-01"])
    assert june and june.items() <= _files_of(warehouse).items()


def _values(df):
    return sorted(map(tuple, df.select(*COST_SCHEMA.fieldNames()).collect()))


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_a_write_cut_short_is_ended_by_the_next(spark, monkeypatch, moves):
    warehouse = new_work_dir(spark, "store")
    old = [(f"u{n}", f"2026-0{n % 3 + 1}-01", "chat", "Paid", "1", "CNY") for n in range(40)]
    write_ledger(spark.createDataFrame(old, COST_SCHEMA), warehouse, "cost")
    new = [r[:4] + ("2", "CNY") for r in old]
    move, left = Folders.move, [moves]

    def stop_after_some_moves(self, source, target):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        move(self, source, target)

    monkeypatch.setattr(Folders, "move", stop_after_some_moves)
    with pytest.raises(RuntimeError):
        write_ledger(spark.createDataFrame(new, COST_SCHEMA), warehouse, "cost")
    monkeypatch.undo()
    store.ensure_ledgers(spark, warehouse)
    assert _values(read_ledger(spark, warehouse, "cost")) == sorted(new)
    assert _values(store.ledger_before_write(spark, warehouse, "cost")) == sorted(old)
    files = _files_of(warehouse)
    store.ensure_ledgers(spark, warehouse)
    assert _files_of(warehouse) == files  # nothing is left to end


def test_a_write_without_its_mark_never_happened(spark, monkeypatch):
    warehouse = new_work_dir(spark, "store")
    rows = [("u1", "2026-05-01", "chat", "Paid", "1", "CNY")]
    monkeypatch.setattr(store, "_renew_summaries", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write_ledger(spark.createDataFrame(rows, COST_SCHEMA), warehouse, "cost")
    monkeypatch.undo()
    store.ensure_ledgers(spark, warehouse)
    assert _values(read_ledger(spark, warehouse, "cost")) == []


def test_writes_do_not_depend_on_success_files(spark):
    settings, name = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    before = settings.get(name)
    settings.set(name, "false")
    try:
        warehouse = new_work_dir(spark, "store")
        rows = [(f"u{n}", "2026-05-01", "chat", "Paid", "1", "CNY") for n in range(800)]
        write_ledger(spark.createDataFrame(rows, COST_SCHEMA), warehouse, "cost")
        assert read_ledger(spark, warehouse, "cost").count() == 800
    finally:
        settings.set(name, before or "true")


def test_an_empty_ledger_can_be_stored(spark):
    warehouse = new_work_dir(spark, "store")
    write_ledger(spark.createDataFrame([], COST_SCHEMA), warehouse, "cost")
    assert read_ledger(spark, warehouse, "cost").count() == 0


def test_missing_store_is_an_error(spark):
    with pytest.raises(Exception):
        read_ledger(spark, new_work_dir(spark, "nothing-here"), "cost").collect()


def test_migrate_cost(spark):
    old = spark.createDataFrame(
        [("2025-01-01", "u1", "chat", "Paid", "CNY", "1.0", "INV-1"), ("2025-01-02", "u1", "chat", "Paid", "USD", "2", None)],
        "utc_date string, user_id string, model string, wallet_type string, currency string, cost string, invoice_ref string",
    )
    got = [tuple(r) for r in migrate_cost(old).collect()]
    assert sorted(got) == [("u1", "2025-01-01", "chat", "Paid", "1.0", "CNY"), ("u1", "2025-01-02", "chat", "Paid", "2", "USD")]
    assert migrate_cost(old.drop("currency")).count() == 0
    with pytest.raises(MigrationError):
        migrate_cost(old.unionByName(old))
    with pytest.raises(MigrationError):
        migrate_cost(spark.createDataFrame([("2025-01-01", "u1", "chat", "Paid", None, "1", None)], old.schema))


def test_migrate_amount(spark):
    schema = ("user_id string, utc_date string, model string, api_key_name string, api_key_masked string, "
              "api_key string, type string, price string, amount string")
    old = spark.createDataFrame(
        [("u1", "2025-01-01", "chat", None, "m", None, "output_tokens", "0.1", "5"),
         ("u1", "2025-01-02", "chat", "prod", "m", "", "output_tokens", None, None),
         ("u1", "2025-01-03", "chat", "dev", None, None, "request_count", None, "1")],
        schema,
    )
    got = {r["utc_date"]: (r["api_key_name"], r["api_key"]) for r in migrate_amount(old).collect()}
    assert got == {"2025-01-01": ("", "m"), "2025-01-02": ("prod", ""), "2025-01-03": ("dev", None)}
    only_masked = old.drop("api_key").drop("price")
    row = migrate_amount(only_masked).where("utc_date = '2025-01-01'").first()
    assert row["api_key"] == "m" and row["price"] is None
    assert migrate_amount(old.drop("type")).count() == 0
    dup = old.unionByName(old.where("utc_date = '2025-01-01'").withColumn("api_key_name", old["api_key_name"]))
    with pytest.raises(MigrationError):
        migrate_amount(dup)


def _batch(spark, rows):
    return spark.createDataFrame(
        [(*r, None, "/l/cost-x.csv", "", n) for n, r in enumerate(rows, 1)],
        COST_SCHEMA.simpleString()[:-1] + ",modification_time:timestamp_ntz,path:string,entry:string,record_no:bigint>",
    )


def test_a_merge_replaces_only_touched_folders_and_keeps_the_old_ones(spark):
    rows = [(f"u{n}", day, "chat", "Paid", "1", "CNY") for n in range(30) for day in ("2026-04-30", "2026-05-01", "")]
    warehouse = new_work_dir(spark, "merge")
    write_ledger(spark.createDataFrame(rows, COST_SCHEMA), warehouse, "cost")
    april = {p: t for p, t in _files_of(f"{warehouse}/usage_cost").items() if "utc_month=2026-04" in p}
    batch = [("u2", "2026-05-01", "chat", "Paid", "9", "USD"), ("u2", "", "chat", "Paid", "8", "CNY"),
             ("new", "2026-06-01", "chat", "Paid", "7", "CNY")]
    for _ in range(2):  # doing it again changes nothing
        importer.merge_into_ledger(spark, _batch(spark, batch), warehouse, "cost")
        replaced = {r[:4] for r in batch}
        after = sorted([r for r in rows if r[:4] not in replaced] + batch)
        assert _values(read_ledger(spark, warehouse, "cost")) == after
        assert april.items() <= _files_of(f"{warehouse}/usage_cost").items()
    importer.merge_into_ledger(spark, _batch(spark, [("u2", "2026-05-01", "chat", "Paid", "10", "CNY")]), warehouse, "cost")
    assert _values(store.ledger_before_write(spark, warehouse, "cost")) == after


def test_summaries_agree_with_a_full_scan(spark):
    rows = [(f"u{n % 7}", f"2026-0{n % 3 + 1}-{n % 20 + 10}", f"m{n}", "Paid", cost, ("CNY", "usd", "")[n % 3])
            for n, cost in enumerate(["0.1", "1e30", "x", "", "-2.5", "1,2", "1e-13"] * 20)]
    rows.append(("u1", "", "chat", "Paid", "5", "CNY"))
    warehouse = new_work_dir(spark, "summaries")
    store.ensure_ledgers(spark, warehouse)
    write_ledger(spark.createDataFrame(rows, COST_SCHEMA), warehouse, "cost")
    importer.merge_into_ledger(
        spark, _batch(spark, [rows[3][:4] + ("77", "EUR"), ("u1", "2026-09-09", "m", "Paid", "1", "CNY")]), warehouse, "cost")
    write_ledger(spark.createDataFrame([("u9", "2026-02-11", "m", "Paid", "3", "CNY")], COST_SCHEMA), warehouse, "cost")
    cost, amount = (read_ledger(spark, warehouse, kind) for kind in ("cost", "amount"))
    summaries = [store.read_summaries(spark, warehouse, kind) for kind in ("cost", "amount")]
    assert_same_rows(reports.dashboard_from_summaries(*summaries).collect(), reports.dashboard(cost, amount).collect())
    found = {(r["utc_month"], r["item"]): (r["rows"], r["renewed"]) for r in month_summaries(summaries[0], "cost").collect()}
    assert found[("", "CNY")] == (1, False) and found[("2026-09", "CNY")] == (1, True)
    assert {k: v for k, v in found.items() if k[0] == "2026-02"} == {("2026-02", "CNY"): (1, False)}


def test_stored_rows_outside_the_batch_pass_without_a_shuffle(spark):
    rows = spark.createDataFrame([("u1", "2026-05-01", "chat", "Paid", "1", "CNY")], COST_SCHEMA)
    settled, _ = merge_parts(rows, _batch(spark, [("u2", "2026-05-01", "chat", "Paid", "9", "CNY")]), "cost")
    assert settled.count() == 1
    plan = settled._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_a_merge_groups_landed_and_stored_rows_once(spark):
    rows = spark.createDataFrame([("u1", "2026-05-01", "chat", "Paid", "1", "CNY")], COST_SCHEMA)
    _, merged = merge_parts(rows, _batch(spark, [("u1", "2026-05-01", "chat", "Paid", "9", "CNY")]), "cost")
    assert [r["cost"] for r in merged.collect()] == ["9"]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_a_batch_of_many_keys_leaves_other_accounts_alone(spark, monkeypatch):
    monkeypatch.setattr(merge, "HASH_BITS", 12)
    batch = _batch(spark, [("u1", "2026-05-01", f"m{n}", "Paid", "9", "CNY") for n in range(20_000)])
    rows = [(f"v{n}", "2026-05-01", "chat", "Paid", "1", "CNY") for n in range(200)]
    settled, _ = merge.merge_parts(spark.createDataFrame(rows, COST_SCHEMA), batch, "cost")
    assert settled.count() > 190


def test_summaries_sort_days_and_not_ledger_rows(spark):
    rows = store.ledger_schema("cost", with_arrival=True)
    plan = summarize(spark.createDataFrame([], rows), "cost")._jdf.queryExecution().sparkPlan().toString()
    assert [line for line in plan.splitlines() if "Aggregate" in line][-1].strip(" +-:").startswith("HashAggregate")


def test_files_that_lie_in_one_partition_are_spread(spark, monkeypatch):
    monkeypatch.setattr(importer, "SPREAD_BYTES_PER_TASK", 100)
    listing = spark.range(40).selectExpr("concat('/landing/', id) AS path", "10L AS length").repartition(8, F.lit(1))
    sizes = importer.spread_files(spark, listing).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 40
