"""Plan shape: filters reach the scan, no Python in the relational jobs, and results do not
depend on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens import schemas
from ledgerlens.operators import prices as price_ops
from ledgerlens.operators import sales as ops
from ledgerlens.plans import prices, responses, sales
from ledgerlens.sources import orders
from tests.helpers import scratch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_stored_table(spark, sf001):
    stored = orders.write_clean_lines(orders.load_clean_lines(spark, sf001), f"{scratch()}/lines")
    kept = ops.filter_orders(stored, start=dt.date(2026, 1, 1), end=dt.date(2026, 3, 31))
    plan = _plan(ops.kpi_summary(kept))
    assert "PartitionFilters" in plan and "order_month" in plan
    assert "PushedFilters" in plan and "order_date" in plan
    assert "product_name" not in plan.split("ReadSchema")[-1].split("\n")[0]


@pytest.mark.parametrize("job", [sales.kpi_vs_prior, sales.top_customers, prices.stock_kpis, prices.direction_features])
def test_no_python_in_relational_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [responses.meeting_stats, responses.extract_sentiment])
def test_replies_are_read_once(spark, sf0001, job):
    """Python reads each reply, since VARIANT alone changes numbers and rejects repeated keys. The rest stays on the JVM."""
    plan = _plan(job(spark, sf0001))
    assert plan.count("ArrowEvalPython [") == 1
    assert not any(node in plan for node in PYTHON_NODES if node not in ("ArrowEvalPython", "PythonUDF"))


@pytest.mark.parametrize("job", [sales.kpi_vs_prior, prices.stock_kpis, sales.top_products])
def test_same_result_for_any_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_indicators_share_one_exchange(spark, sf001):
    p = prices._prices(spark, sf001)
    plan = _plan(price_ops.stock_indicators(p))
    # Merging the feed shuffles once; the windows and the per-ticker aggregate add one more.
    assert plan.count("Exchange hashpartitioning") <= 3


def test_jobs_read_the_stored_clean_table_when_named(spark, sf001):
    stored_path = f"{scratch()}/lines"
    orders.write_clean_lines(orders.load_clean_lines(spark, sf001), stored_path)
    derived = sorted(sales.kpi_vs_prior(spark, sf001).collect())
    spark.conf.set(orders.CLEAN_TABLE_SETTING, stored_path)
    try:
        job = sales.kpi_vs_prior(spark, sf001)
        assert "order_lines.parquet" not in _plan(job)
        assert sorted(job.collect()) == derived
    finally:
        spark.conf.unset(orders.CLEAN_TABLE_SETTING)


def test_one_scan_feeds_all_breakdowns(spark, sf001):
    lines = orders.write_clean_lines(orders.load_clean_lines(spark, sf001), f"{scratch()}/lines")
    totals = ops.all_totals(lines)
    assert _plan(totals).split("== Initial Plan ==")[0].count("FileScan") == 1
    out = scratch()
    sales.business_dashboard(spark, sf001, regions=["East", "West"], out_dir=f"{out}/board").collect()
    kept = ops.filter_orders(lines, regions=["East", "West"])
    for job in (ops.monthly_sales, ops.monthly_sales_by_region, ops.revenue_by_category, ops.profit_by_region, ops.revenue_by_segment,
                ops.top_products, ops.top_customers):
        stored, expected = spark.read.parquet(f"{out}/board/{job.__name__}"), job(kept)
        assert stored.columns == expected.columns
        assert sorted(stored.collect()) == sorted(expected.collect()) != [], job.__name__
