"""Properties of imports and reports on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meterbook.operators import reports
from meterbook.plans.importer import import_exports
from meterbook.sources.store import read_ledger
from meterbook.sources.tables import new_work_dir, read_table


def _ledgers(spark, warehouse):
    return {k: sorted(map(repr, read_ledger(spark, warehouse, k).collect())) for k in ("cost", "amount")}


def test_split_imports_equal_one_import_in_any_order(spark, sf001):
    files = read_table(spark, sf001, "export_files")
    cut = files.select(F.percentile_approx("modification_time", 0.5)).first()[0]
    early, late = files.where(F.col("modification_time") <= cut), files.where(F.col("modification_time") > cut)

    once = new_work_dir(spark, "once")
    import_exports(spark, files, once)
    in_order = new_work_dir(spark, "in-order")
    import_exports(spark, early, in_order)
    import_exports(spark, late, in_order)
    reversed_order = new_work_dir(spark, "reversed")
    import_exports(spark, late, reversed_order)
    import_exports(spark, early, reversed_order)

    expected = _ledgers(spark, once)
    assert _ledgers(spark, in_order) == expected
    assert _ledgers(spark, reversed_order) == expected


def test_daily_totals_add_up_to_monthly(spark, sf001):
    cost = read_table(spark, sf001, "cost_ledger")
    daily = reports.cost_summary(cost, group_by="day").withColumn("month", F.substring("period", 1, 7))
    rolled = {(r["month"], r["currency"]): r["t"] for r in daily.groupBy("month", "currency").agg(F.sum("total_cost").alias("t")).collect()}
    monthly = {(r["period"], r["currency"]): r["total_cost"] for r in reports.cost_summary(cost, group_by="month").collect()}
    assert rolled.keys() == monthly.keys()
    assert all(math.isclose(rolled[k], monthly[k], rel_tol=1e-9, abs_tol=1e-6) for k in monthly)


def test_totals_survive_repartitioning(spark, sf001):
    amount = read_table(spark, sf001, "amount_ledger")
    one = reports.amount_by_type(amount).collect()
    many = reports.amount_by_type(amount.repartition(13, "user_id")).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


def test_reports_during_import_are_consistent(spark, sf001):
    from meterbook.plans import ingest_jobs, report_jobs

    answers = {r["ledger_state"]: r for r in ingest_jobs.reports_during_import(spark, sf001).collect()}
    parts = ["date_range", "total_cost_by_currency", "amount_by_type", "cache_tokens", "row_counts"]
    before = report_jobs.dashboard(spark, sf001).first()
    after = ingest_jobs.import_then_dashboard(spark, sf001).first()
    assert [answers["before_import"][p] for p in parts] == [before[p] for p in parts]
    assert [answers["after_import"][p] for p in parts] == [after[p] for p in parts]
