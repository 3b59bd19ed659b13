"""Order loading and the sales operators on a small export built here, including a product name
with quotes and commas, pasted sheets below the data, and the cases of the dashboard."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import churn, facts, forecast, selections
from ledgerlens.operators import sales as ops
from ledgerlens.plans import sales
from ledgerlens.sources import orders
from tests.helpers import one, scratch

# Invented rows for the test: seven lines and two pasted sheets (a returns row, a people row).
EXPORT = '''Row ID,Order ID,Order Date,Customer ID,Customer Name,Segment,Region,Category,Product Name,Sales,Quantity,Discount,Profit
1,O1,1/15/2024,C1,Ash,Consumer,East,Furniture,Desk,100,1,0,20
2,O2,7/3/2024,C1,Ash,Consumer,East,Technology,Phone,200,2,0.2,40
3,O3,7/4/2024,C2,Blair,Corporate,West,Furniture,"Frame 5"" x 7"", Oak",50,1,0,10
4,O4,11/30/2024,C3,Casey,Consumer,West,Technology,Phone,400,4,0.5,-100
5,O5,12/1/2024,C3,Casey,Consumer,West,Furniture,Desk,300,3,0.1,30
6,O5,12/1/2024,C3,Casey,Consumer,West,Technology,Phone,100,1,0,10
7,O6,12/31/2024,C4,Ash,Corporate,East,Furniture,Desk,100,1,0,10
Yes,O2,,,,,,,,,,,
Drew,West,,,,,,,,,,,
'''

# Columns that no test here looks at; rows may end before them.
OTHER_HEADERS = "Ship Date,Ship Mode,Country,City,State,Postal Code,Product ID,Sub-Category"


def _write_export(encoding: str = "utf-8", text: str = EXPORT) -> str:
    folder = scratch()
    first, rest = text.split("\n", 1)
    with open(os.path.join(folder, "export.csv"), "w", encoding=encoding, newline="") as f:
        f.write(f"{first},{OTHER_HEADERS}\n{rest}")
    return folder


@pytest.fixture(scope="module")
def raw(spark):
    return orders.read_orders_csv(spark, _write_export())


@pytest.fixture(scope="module")
def lines(raw):
    return orders.clean_order_lines(raw).cache()


def test_junk_rows_are_dropped(raw):
    assert raw.count() == 9
    assert orders.drop_junk_rows(raw).count() == 7


def test_quoted_product_name_survives(lines):
    names = {r[0] for r in lines.select("product_name").collect()}
    assert 'Frame 5" x 7", Oak' in names


def test_kpi_summary(lines):
    k = one(ops.kpi_summary(lines))
    assert (k.revenue, k.profit, k.orders) == (Decimal("1250"), Decimal("20"), 6)
    assert k.margin_pct == pytest.approx(1.6)
    empty = one(ops.kpi_summary(ops.filter_orders(lines, regions=[])))
    assert (empty.revenue, empty.profit, empty.orders, empty.margin_pct) == (0, 0, 0, 0.0)


def test_prior_period_bounds():
    assert ops.prior_bounds("2024-12-01", "2024-12-31") == (dt.date(2024, 10, 31), dt.date(2024, 11, 30))
    assert ops.prior_bounds("2000-01-01", "2000-12-31") == (dt.date(1998, 12, 31), dt.date(1999, 12, 31))


def test_kpi_vs_prior_december(lines):
    k = one(ops.kpi_vs_prior(lines, start="2024-12-01", end="2024-12-31"))
    assert k.revenue_delta_pct == pytest.approx(25.0)
    assert k.profit_delta_pct == pytest.approx(-150.0)
    assert k.orders_delta_pct == pytest.approx(100.0)
    assert k.margin_delta_pts == pytest.approx(35.0)


def test_kpi_vs_prior_full_range_has_no_deltas(lines):
    k = one(ops.kpi_vs_prior(lines))
    assert k.revenue_delta_pct is None and k.profit_delta_pct is None
    assert k.orders_delta_pct is None and k.margin_delta_pts is None


def test_spreads(lines):
    c = one(ops.category_spread(lines))
    assert (c.top_category, c.top_revenue, c.bottom_category, c.bottom_revenue, c.gap) == (
        "Technology", Decimal("700"), "Furniture", Decimal("550"), Decimal("150"))
    assert c.top_share_pct == pytest.approx(56.0)
    r = one(ops.region_spread(lines))
    assert (r.best_region, r.best_profit, r.worst_region, r.worst_profit, r.gap) == (
        "East", Decimal("70"), "West", Decimal("-50"), Decimal("120"))


def test_single_category_has_no_bottom(lines):
    c = one(ops.category_spread(ops.filter_orders(lines, categories=["Furniture"])))
    assert c.bottom_category is None and c.gap is None


def test_top_customers_merge_names_and_loss_maker(lines):
    top = ops.top_customers(lines)
    got = [(r.customer_name, r.sales) for r in top.orderBy("rank").collect()]
    assert got == [("Casey", Decimal("800")), ("Ash", Decimal("400")), ("Blair", Decimal("50"))]
    loss = one(ops.unprofitable_top_customer(top))
    assert (loss.customer_name, loss.profit) == ("Casey", Decimal("-60"))


def test_churn_features_and_threshold(lines):
    feats = churn.churn_labels(churn.customer_features(lines))
    by_id = {r.customer_id: r for r in feats.collect()}
    assert (by_id["C1"].recency_days, by_id["C1"].tenure_days, by_id["C1"].churned) == (181, 351, 1)
    assert (by_id["C2"].recency_days, by_id["C2"].churned) == (180, 0)


def test_lag_features_count_observed_months(lines):
    lagged = forecast.lag_features(ops.monthly_sales(lines))
    r = one(lagged)
    assert r.order_month == dt.date(2024, 12, 1)
    assert (r.sales, r.lag_1, r.lag_2, r.lag_3) == (Decimal("500"), Decimal("400"), Decimal("250"), Decimal("100"))


def test_business_facts_order_and_format(lines):
    rows = facts.business_facts(lines).orderBy("pos").collect()
    labels = [r.label for r in rows]
    assert labels[:5] == ["total_revenue", "total_profit", "margin", "top_category", "best_region"]
    assert labels[-3:] == ["top_customer", "loss_customer", "top_product"]
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    values = {r.label: r.value for r in rows}
    assert values["total_revenue"] == "$1,250.0"
    assert values["region_gap"] == "$120.0"
    assert values["worst_region"] == "West (-$50.0 profit)"
    assert values["loss_customer"] == "Casey ($800.0 revenue, -$60.0 profit)"


def test_business_facts_empty_for_no_lines(lines):
    assert facts.business_facts(ops.filter_orders(lines, regions=[])).count() == 0


def test_latin1_export_is_read(spark):
    text = EXPORT.replace("Blair", "Bláir")
    raw = orders.read_orders_csv(spark, _write_export("latin-1", text), encoding="ISO-8859-1")
    names = {r[0] for r in raw.select("customer_name").collect()}
    assert "Bláir" in names


def test_csv_export_round_trip(spark, lines):
    odd = lines.withColumn("product_name", F.concat(F.col("product_name"), F.lit(', "ü"\r\n\tok')))
    back = orders.export_csv(odd, os.path.join(scratch(), "out"))
    assert sorted(back.collect()) == sorted(odd.collect())


def test_load_report_adds_up(raw):
    r = one(orders.order_load_report(raw))
    assert r.raw_rows == r.junk_rows + r.repeat_rows + r.bad_date_rows + r.loaded_rows
    assert (r.junk_rows, r.loaded_rows) == (2, 7)


def test_repeated_line_kept_once_and_bad_date_quarantined(spark):
    text = EXPORT + "7,O6,12/31/2024,C4,Ash,Corporate,East,Furniture,Desk,100,1,0,10\n" \
                    "8,O7,########,C4,Ash,Corporate,East,Furniture,Desk,100,1,0,10\n"
    raw = orders.read_orders_csv(spark, _write_export(text=text))
    assert orders.clean_order_lines(raw).count() == 7
    assert [r.row_id for r in orders.quarantined_lines(raw).collect()] == ["8"]
    r = one(orders.order_load_report(raw))
    assert (r.repeat_rows, r.bad_date_rows) == (1, 1)


def test_copies_collapse_before_the_shuffle(spark, raw):
    plan = orders.clean_order_lines(raw)._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.split("Exchange hashpartitioning(row_id")[-1]
    assert "partial_min" in before_exchange


def test_half_given_range_means_full_range(spark, sf0001):
    from ledgerlens.plans import sales as jobs
    k = one(jobs.kpi_vs_prior(spark, sf0001, start="2025-01-01"))
    assert k.revenue_delta_pct is None and k.prior_orders == 0
    full = one(jobs.kpi_summary(spark, sf0001))
    assert (k.revenue, k.orders) == (full.revenue, full.orders)


def test_missing_columns_and_differing_files_are_errors(spark):
    with pytest.raises(ValueError, match="ship_date"):
        folder = scratch()
        with open(os.path.join(folder, "export.csv"), "w") as f:
            f.write(EXPORT)
        orders.read_orders_csv(spark, folder)
    folder = _write_export()
    first, rest = EXPORT.split("\n", 1)
    with open(os.path.join(folder, "more.csv"), "w") as f:
        f.write(f"{OTHER_HEADERS},{first}\n" + rest)
    with pytest.raises(Exception, match="(?i)header"):
        orders.read_orders_csv(spark, folder).collect()


def test_csv_load_gives_the_clean_lines(spark, lines):
    stored = sales.load_orders_csv(spark, _write_export())
    assert sorted(stored.collect()) == sorted(lines.collect())


def test_many_selections_equal_one_filter_each(spark):
    d = dt.date
    # Invented lines: O1 has lines on two days, O2 in two categories, and one line has no region.
    rows = [("O1", d(2024, 1, 1), "East", "A", 10, 1), ("O1", d(2024, 1, 9), "East", "B", 20, 2), ("O2", d(2024, 1, 5), "West", "A", 40, -3),
            ("O2", d(2024, 1, 5), "West", "B", 80, 4), ("O3", d(2024, 1, 5), None, "A", 160, 5), (None, d(2024, 1, 6), "East", "A", 320, 6)]
    table = spark.createDataFrame(rows, "order_id string, order_date date, region string, category string, sales int, profit int") \
        .withColumn("order_month", F.trunc("order_date", "month"))
    lists = [(None, None), (["East"], None), (["West", "East", "East", None], ["B"]), (None, ["A", "B"]), ([], None), (["North"], ["A"])]
    ranges = [(None, None), (d(2024, 1, 1), d(2024, 1, 9)), (d(2024, 1, 2), d(2024, 1, 5)), (d(2024, 1, 5), d(2024, 1, 5)),
              (d(2024, 1, 9), d(2024, 1, 1)), (d(2025, 1, 1), d(2025, 1, 2)), (d(2024, 1, 2), None)]
    asked = [(i, r, c, s, e) for i, ((r, c), (s, e)) in enumerate((x, y) for x in lists for y in ranges)]
    wanted = selections.with_selection(spark.createDataFrame(
        asked, "n int, regions array<string>, categories array<string>, start_date date, end_date date"))
    stored = scratch()
    got = selections.selection_kpis(table, wanted.drop("n").distinct(), lambda df, name: config.write_table(df, f"{stored}/{name}"))
    found = {r.n: r[1:] for r in wanted.join(got, "selection").select("n", "revenue", "profit", "orders").collect()}
    for n, regions, categories, start, end in asked:
        kept = [x for x in rows if (regions is None or x[2] in [r for r in regions if r]) and (categories is None or x[3] in categories)
                and (start is None or end is None or start <= x[1] <= end)]
        assert found[n] == (sum(x[4] for x in kept), sum(x[5] for x in kept), len({x[0] for x in kept if x[0]})), asked[n]


def test_export_computes_its_lines_once(spark):
    rows = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        rows.add(1)
        return x

    lines = spark.range(0, 500, 1, 4).select(counted.asNondeterministic()("id").alias("row_id"), F.lit('a "b", c').alias("product_name"))
    assert orders.export_csv(lines, os.path.join(scratch(), "out")).count() == 500
    assert rows.value == 500
    assert orders.export_csv(lines.limit(0), os.path.join(scratch(), "none")).count() == 0
