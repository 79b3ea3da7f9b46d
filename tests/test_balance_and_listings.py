"""Balance flattening, paging and the shape of the physical plans.

Balance bodies are made up for the tests.
"""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterbook.operators import listings, reports
from meterbook.operators.filters import filter_cost
from meterbook.plans.ingest_jobs import seeded_warehouse
from meterbook.sources.balance import balance_snapshots, latest_balance_per_user
from meterbook.sources.store import read_ledger
from meterbook.sources.tables import read_table

BODIES = {
    1: '{"is_available":true,"balance_infos":[{"currency":"USD","total_balance":"5.00","topped_up_balance":"1.00"}]}',
    2: '{"is_available":false,"balance_infos":[]}',
    3: '{"is_available":true}',
    4: '{"balance_infos":[{"currency":"","total_balance":0,"topped_up_balance":null},{"currency":"EUR","total_balance":"9"}]}',
    5: '{"is_available": true, "balance_infos": [{"currency": "CNY", "total_bal',
    6: "[1, 2]",
}

EXPECTED = {
    1: (True, True, "USD", "5.00", "1.00"),
    2: (True, False, "CNY", "0.00", "0.00"),
    3: (True, True, "CNY", "0.00", "0.00"),
    4: (True, None, "CNY", "0", "0.00"),
    5: (False, None, "CNY", "0.00", "0.00"),
    6: (False, None, "CNY", "0.00", "0.00"),
}


def _responses(spark):
    rows = [(i, "u1" if i < 4 else "u2", datetime(2026, 1, i), b) for i, b in BODIES.items()]
    return spark.createDataFrame(rows, "response_id bigint, user_id string, fetched_at timestamp_ntz, body string")


def test_balance_snapshots(spark):
    got = {r["response_id"]: tuple(r)[3:] for r in balance_snapshots(_responses(spark)).collect()}
    assert got == EXPECTED


def test_latest_balance_per_user(spark):
    responses = _responses(spark).unionByName(
        _responses(spark).where("response_id = 3").withColumn("response_id", F.lit(10).cast("long"))
    )
    got = {r["user_id"]: r["response_id"] for r in latest_balance_per_user(responses).collect()}
    assert got == {"u1": 10, "u2": 6}  # equal fetched_at: the larger id wins


@pytest.mark.parametrize("folder,sorted_skip", [("sf001", 0), ("odd", 0), ("odd", listings.SORTED_SKIP)])
def test_pages_at_any_offset(spark, request, monkeypatch, folder, sorted_skip):
    """The odd tables carry NULLs and repeated keys, so pages are compared by their sort columns."""
    monkeypatch.setattr(listings, "SORTED_SKIP", sorted_skip)
    cost = read_table(spark, request.getfixturevalue(folder), "cost_ledger")
    whole = cost.orderBy(*listings.newest_first(listings.COST_ORDER)).select(*listings.COST_ORDER).collect()
    end = len(whole)
    for offset in (0, 7, end // 2, end - 3, end, end + 10):
        page = listings.list_cost(cost, 50, offset).collect()
        assert [tuple(r[c] for c in listings.COST_ORDER) for r in page] == [tuple(r) for r in whole[offset : offset + 50]]
        answer = listings.answer_cost(cost, 50, offset).first()
        assert (answer["offset"], answer["limit"], answer["total"]) == (offset, 50, end)
        assert [tuple(r[c] for c in listings.COST_ORDER) for r in answer["rows"]] == [
            tuple(r) for r in whole[offset : offset + 50]
        ]


def test_pages_concatenate(spark, sf001):
    cost = read_table(spark, sf001, "cost_ledger")
    whole = filter_cost(cost, date_from="2026-05-01", date_to="2026-05-31").orderBy(
        *listings.newest_first(listings.COST_ORDER)
    ).collect()
    pages = []
    for offset in range(0, len(whole) + 500, 500):
        pages += listings.list_cost(cost, limit=500, offset=offset, date_from="2026-05-01", date_to="2026-05-31").collect()
    assert [tuple(r)[:6] for r in pages] == [tuple(r) for r in whole]
    assert {r["total"] for r in pages} == {len(whole)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_prune_and_stay_in_the_jvm(spark, sf001):
    warehouse = seeded_warehouse(spark, sf001, kinds=("cost",))
    cost = read_ledger(spark, warehouse, "cost")
    summary = reports.cost_summary(cost, group_by="month", date_from="2026-01-01", date_to="2026-03-31")
    plan = _plan(summary)
    assert re.search(r"PartitionFilters: \[isnotnull\(utc_month#\d+\), \(utc_month#\d+ >= 2026-01\)", plan)
    assert "PushedFilters: [IsNotNull(utc_date), GreaterThanOrEqual(utc_date,2026-01-01)" in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan
    assert "partial_sum" in plan  # map-side partial aggregation
    page = listings.list_cost(cost, limit=10, date_from="2026-05-01")
    assert "TakeOrderedAndProject" in _plan(page)
