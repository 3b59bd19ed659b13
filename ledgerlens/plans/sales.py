"""Sales jobs over the order export: loading, filters, KPIs, breakdowns and leaders.

Jobs read the raw ``order_lines`` table and derive clean lines lazily; jobs that feed many side
tables (``load_order_lines``, ``business_dashboard``) first store the clean table partitioned by
month, so every later read prunes by month and pushes the date filter into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import facts
from ledgerlens.operators import sales as ops
from ledgerlens.plans import sql_common as q
from ledgerlens.sources import orders

FILTER_COLUMNS = ("row_id", "order_id", "order_date", "customer_id", "region", "category",
                  "sales", "profit")
EXPORT_COLUMNS = ("row_id", "order_id", "order_date", "order_month", "customer_id",
                  "customer_name", "segment", "region", "category", "product_name", "sales",
                  "quantity", "discount", "profit")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.read_table(spark, data_dir, "order_lines")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.load_clean_lines(spark, data_dir)


def latest_year(lines: DataFrame) -> tuple[dt.date, dt.date]:
    """The calendar year holding the latest order date (one small aggregate action).

    Jobs that compare with a prior period default to this range; resolving it to literal dates
    lets the date bound reach the Parquet scan and prune month folders.
    """
    last = lines.agg(F.max("order_date")).first()[0]
    if last is None:
        return dt.date(1970, 1, 1), dt.date(1970, 12, 31)
    return dt.date(last.year, 1, 1), dt.date(last.year, 12, 31)


# ---------------------------------------------------------------- loading

def drop_junk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows whose row ID is a line number; other pasted sheets are left out."""
    return orders.drop_junk_rows(_raw(spark, data_dir))


DROP_JUNK_ROWS_SQL = f"SELECT * FROM order_lines WHERE {q.is_digits('row_id')}"


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each data row's order date parses, so bad dates are found before loading."""
    return orders.parse_order_dates(_raw(spark, data_dir))


PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, order_date AS raw_order_date, d AS order_date,
       CAST(date_trunc('month', d) AS DATE) AS order_month, d IS NOT NULL AS valid
FROM (SELECT *, {q.parse_order_date('order_date')} AS d FROM order_lines
      WHERE {q.is_digits('row_id')})
"""


def load_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export and store it: one typed row per line, partitioned by order month.

    Rows with an unreadable order date go to a quarantine table with the raw row and a reason.
    Each run writes to a folder of its own, so a re-run over the same export gives the same
    table and never touches an earlier one. Returns the stored clean table.
    """
    return _store_clean_lines(_raw(spark, data_dir), out_dir or config.new_run_dir(spark, "load_order_lines"))


def load_orders_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", out_dir: str | None = None) -> DataFrame:
    """``load_order_lines`` for an export saved as headed CSV: ``path`` is a file or a folder of files."""
    return _store_clean_lines(orders.read_orders_csv(spark, path, encoding),
                              out_dir or config.new_run_dir(spark, "load_orders_csv"))


def _store_clean_lines(raw: DataFrame, out: str) -> DataFrame:
    orders.quarantined_lines(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return orders.write_clean_lines(orders.clean_order_lines(raw), f"{out}/order_lines")


LOAD_ORDER_LINES_SQL = q.with_clean_lines() + "SELECT * FROM clean_lines"


def order_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of kept, junk, repeated and quarantined export rows; they add up to all rows."""
    return orders.order_load_report(_raw(spark, data_dir))


ORDER_LOAD_REPORT_SQL = f"""
WITH per_line AS (
  SELECT CASE WHEN {q.is_digits('row_id')} THEN TRY_CAST({q.trim_ws('row_id')} AS BIGINT) END AS line,
         count(*) AS n, bool_or({q.parse_order_date('order_date')} IS NOT NULL) AS valid
  FROM order_lines GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(n) FILTER (WHERE line IS NULL), 0) AS BIGINT) AS junk_rows,
       CAST(coalesce(sum(n - 1) FILTER (WHERE line IS NOT NULL), 0) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE line IS NOT NULL AND NOT valid) AS BIGINT) AS bad_date_rows,
       CAST(count(*) FILTER (WHERE line IS NOT NULL AND valid) AS BIGINT) AS loaded_rows
FROM per_line
"""


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first clean lines by row ID with the table's row and column counts."""
    return ops.table_preview(_lines(spark, data_dir), n)


TABLE_PREVIEW_SQL = q.with_clean_lines() + """
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS pos, row_id, order_id,
       order_date, customer_name, sales,
       (SELECT count(*) FROM clean_lines) AS total_rows, 22 AS total_columns
FROM clean_lines ORDER BY row_id LIMIT 5
"""


def export_filtered_orders(spark: SparkSession, data_dir: str, regions=None, categories=None,
                           start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Write the filtered clean lines to a headed CSV folder; return the rows read back."""
    out = out_dir or config.new_run_dir(spark, "export_filtered_orders")
    kept = ops.filter_orders(_lines(spark, data_dir), regions, categories, start, end)
    back = orders.export_csv(kept, f"{out}/orders_csv")
    return back.select(*EXPORT_COLUMNS)


EXPORT_FILTERED_ORDERS_SQL = q.with_clean_lines() + \
    f"SELECT {', '.join(EXPORT_COLUMNS)} FROM clean_lines"


# ---------------------------------------------------------------- filters

def filter_orders(spark: SparkSession, data_dir: str, regions=None, categories=None,
                  start=None, end=None) -> DataFrame:
    """Clean lines selected by region list, category list and inclusive date range."""
    lines = ops.filter_orders(_lines(spark, data_dir), regions, categories, start, end)
    return lines.select(*FILTER_COLUMNS)


FILTER_ORDERS_SQL = q.with_clean_lines() + f"SELECT {', '.join(FILTER_COLUMNS)} FROM clean_lines"


def prior_period_lines(spark: SparkSession, data_dir: str, regions=None, categories=None,
                       start=None, end=None) -> DataFrame:
    """Lines of the equal-length period before [start, end] (default: the latest year).

    One date alone names no period, so it raises an error.
    """
    if (start is None) != (end is None):
        raise ValueError("give both dates of the period or none")
    lines = _lines(spark, data_dir)
    if start is None:
        start, end = latest_year(lines)
    return ops.prior_period(lines, regions, categories, start, end).select(*FILTER_COLUMNS)


_LATEST_YEAR = """bounds AS (
  SELECT make_date(year(max(order_date)), 1, 1) AS s, make_date(year(max(order_date)), 12, 31) AS e
  FROM clean_lines)"""

_FULL_RANGE = "bounds AS (SELECT min(order_date) AS s, max(order_date) AS e FROM clean_lines)"

PRIOR_PERIOD_LINES_SQL = q.with_clean_lines(_LATEST_YEAR) + f"""
SELECT {', '.join(FILTER_COLUMNS)} FROM clean_lines, bounds
WHERE order_date BETWEEN s - CAST((e - s) + 1 AS INTEGER) AND s - 1
"""


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct regions and categories and the order-date span."""
    return ops.filter_domain(_lines(spark, data_dir))


FILTER_DOMAIN_SQL = q.with_clean_lines() + """
SELECT coalesce(list_sort(list_distinct(list(region))), []) AS regions,
       coalesce(list_sort(list_distinct(list(category))), []) AS categories,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM clean_lines
"""


def filter_counts(spark: SparkSession, data_dir: str, regions=None, categories=None,
                  start=None, end=None) -> DataFrame:
    return ops.filter_counts(_lines(spark, data_dir), regions, categories, start, end)


FILTER_COUNTS_SQL = q.with_clean_lines() + \
    "SELECT count(*) AS rows_kept, count(*) AS rows_total FROM clean_lines"


# ---------------------------------------------------------------- KPIs

def kpi_summary(spark: SparkSession, data_dir: str, regions=None, categories=None,
                start=None, end=None) -> DataFrame:
    """Revenue, profit, distinct orders and margin of the filtered lines."""
    lines = ops.filter_orders(_lines(spark, data_dir), regions, categories, start, end)
    return ops.kpi_summary(lines)


KPI_SUMMARY_SQL = q.with_clean_lines() + f"""
SELECT {q.money_sum('sales')} AS revenue, {q.money_sum('profit')} AS profit,
       count(DISTINCT order_id) AS orders,
       {q.margin('sum(profit)', 'sum(sales)')} AS margin_pct
FROM clean_lines
"""


def kpi_vs_prior(spark: SparkSession, data_dir: str, regions=None, categories=None,
                 start=None, end=None) -> DataFrame:
    """KPIs of the filtered period against the equal-length period before it.

    Unless both dates are given, the period is the full range, which has nothing before it.
    """
    if start is None or end is None:
        start = end = None
    return ops.kpi_vs_prior(_lines(spark, data_dir), regions, categories, start, end)


def latest_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the latest order's calendar year against the year before."""
    start, end = latest_year(_lines(spark, data_dir))
    return kpi_vs_prior(spark, data_dir, start=start, end=end)


def _kpi_cte(name: str, where: str) -> str:
    return f"""{name} AS (
  SELECT {q.money_sum('sales')} AS revenue, {q.money_sum('profit')} AS profit,
         count(DISTINCT order_id) AS orders
  FROM clean_lines, bounds WHERE {where})"""


def _pct(cur: str, prev: str) -> str:
    return f"(CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE)) / nullif(CAST({prev} AS DOUBLE), 0) * 100"


KPI_VS_PRIOR_SQL = q.with_clean_lines(
    _FULL_RANGE,
    _kpi_cte("cur", "order_date BETWEEN s AND e"),
    _kpi_cte("pri", "order_date BETWEEN s - CAST((e - s) + 1 AS INTEGER) AND s - 1"),
) + f"""
SELECT c.revenue, c.profit, c.orders, {q.margin('c.profit', 'c.revenue')} AS margin_pct,
       p.revenue AS prior_revenue, p.profit AS prior_profit, p.orders AS prior_orders,
       {q.margin('p.profit', 'p.revenue')} AS prior_margin_pct,
       {_pct('c.revenue', 'p.revenue')} AS revenue_delta_pct,
       {_pct('c.profit', 'p.profit')} AS profit_delta_pct,
       {_pct('c.orders', 'p.orders')} AS orders_delta_pct,
       CASE WHEN p.revenue <> 0 THEN {q.margin('c.profit', 'c.revenue')} - {q.margin('p.profit', 'p.revenue')} END
         AS margin_delta_pts
FROM cur c, pri p
"""


# ---------------------------------------------------------------- breakdowns

def _filtered(spark, data_dir, regions, categories, start, end) -> DataFrame:
    return ops.filter_orders(_lines(spark, data_dir), regions, categories, start, end)


def monthly_sales(spark: SparkSession, data_dir: str, regions=None, categories=None,
                  start=None, end=None) -> DataFrame:
    """Sales per observed order month."""
    return ops.monthly_sales(_filtered(spark, data_dir, regions, categories, start, end))


MONTHLY_SALES_SQL = q.with_clean_lines() + \
    "SELECT order_month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY 1"


def monthly_sales_by_region(spark: SparkSession, data_dir: str, regions=None, categories=None,
                            start=None, end=None) -> DataFrame:
    return ops.monthly_sales_by_region(_filtered(spark, data_dir, regions, categories, start, end))


MONTHLY_SALES_BY_REGION_SQL = q.with_clean_lines() + """
SELECT order_month, region, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM clean_lines WHERE region IS NOT NULL GROUP BY 1, 2
"""


def _ranked_sql(key: str, measures: tuple[str, ...], by: str) -> str:
    sums = ", ".join(f"CAST(sum({m}) AS DECIMAL(28,4)) AS {m}" for m in measures)
    return q.with_clean_lines() + f"""
SELECT {key}, {", ".join(measures)},
       CAST(row_number() OVER (ORDER BY {by} DESC, {key} ASC) AS INTEGER) AS rank
FROM (SELECT {key}, {sums} FROM clean_lines WHERE {key} IS NOT NULL GROUP BY 1)
"""


def revenue_by_category(spark: SparkSession, data_dir: str, regions=None, categories=None,
                        start=None, end=None) -> DataFrame:
    return ops.revenue_by_category(_filtered(spark, data_dir, regions, categories, start, end))


REVENUE_BY_CATEGORY_SQL = _ranked_sql("category", ("sales", "profit"), "sales")


def profit_by_region(spark: SparkSession, data_dir: str, regions=None, categories=None,
                     start=None, end=None) -> DataFrame:
    return ops.profit_by_region(_filtered(spark, data_dir, regions, categories, start, end))


PROFIT_BY_REGION_SQL = _ranked_sql("region", ("profit",), "profit")


def revenue_by_segment(spark: SparkSession, data_dir: str, regions=None, categories=None,
                       start=None, end=None) -> DataFrame:
    return ops.revenue_by_segment(_filtered(spark, data_dir, regions, categories, start, end))


REVENUE_BY_SEGMENT_SQL = _ranked_sql("segment", ("sales",), "sales")


def revenue_by_region(spark: SparkSession, data_dir: str, regions=None, categories=None,
                      start=None, end=None) -> DataFrame:
    return ops.revenue_by_region(_filtered(spark, data_dir, regions, categories, start, end))


REVENUE_BY_REGION_SQL = _ranked_sql("region", ("sales",), "sales")


def profit_by_category(spark: SparkSession, data_dir: str, regions=None, categories=None,
                       start=None, end=None) -> DataFrame:
    return ops.profit_by_category(_filtered(spark, data_dir, regions, categories, start, end))


PROFIT_BY_CATEGORY_SQL = q.with_clean_lines() + """
SELECT category, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM clean_lines WHERE category IS NOT NULL GROUP BY 1
"""


def category_spread(spark: SparkSession, data_dir: str, regions=None, categories=None,
                    start=None, end=None) -> DataFrame:
    return ops.category_spread(_filtered(spark, data_dir, regions, categories, start, end))


CATEGORY_SPREAD_SQL = q.with_clean_lines(f"""per AS (
  SELECT category, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
         {q.margin('sum(profit)', 'sum(sales)')} AS margin
  FROM clean_lines WHERE category IS NOT NULL GROUP BY 1)""", """agg AS (
  SELECT arg_min(category, (-sales, category)) AS tc, max(sales) AS ts,
         arg_min(margin, (-sales, category)) AS tm,
         arg_min(category, (sales, category)) AS bc, min(sales) AS bs,
         arg_min(margin, (sales, category)) AS bm, count(*) AS n, sum(sales) AS total
  FROM per)""") + """
SELECT tc AS top_category, ts AS top_revenue, tm AS top_margin_pct,
       CAST(ts AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) * 100 AS top_share_pct,
       CASE WHEN n > 1 THEN bc END AS bottom_category,
       CASE WHEN n > 1 THEN bs END AS bottom_revenue,
       CASE WHEN n > 1 THEN bm END AS bottom_margin_pct,
       CAST(CASE WHEN n > 1 THEN ts - bs END AS DECIMAL(28,4)) AS gap
FROM agg WHERE n > 0
"""


def region_spread(spark: SparkSession, data_dir: str, regions=None, categories=None,
                  start=None, end=None) -> DataFrame:
    return ops.region_spread(_filtered(spark, data_dir, regions, categories, start, end))


REGION_SPREAD_SQL = q.with_clean_lines("""per AS (
  SELECT region, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
  FROM clean_lines WHERE region IS NOT NULL GROUP BY 1)""", """agg AS (
  SELECT arg_min(region, (-profit, region)) AS br, max(profit) AS bp,
         arg_min(region, (profit, region)) AS wr, min(profit) AS wp, count(*) AS n FROM per)""") + """
SELECT br AS best_region, bp AS best_profit,
       CASE WHEN n > 1 THEN wr END AS worst_region, CASE WHEN n > 1 THEN wp END AS worst_profit,
       CAST(CASE WHEN n > 1 THEN bp - wp END AS DECIMAL(28,4)) AS gap
FROM agg WHERE n > 0
"""


def monthly_extremes(spark: SparkSession, data_dir: str, regions=None, categories=None,
                     start=None, end=None) -> DataFrame:
    monthly = ops.monthly_sales(_filtered(spark, data_dir, regions, categories, start, end))
    return ops.monthly_extremes(monthly)


MONTHLY_EXTREMES_SQL = q.with_clean_lines("""m AS (
  SELECT order_month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY 1)""") + """
SELECT arg_min(order_month, (-sales, order_month)) AS max_month, max(sales) AS max_sales,
       arg_min(order_month, (sales, order_month)) AS min_month, min(sales) AS min_sales
FROM m HAVING count(*) > 0
"""


# ---------------------------------------------------------------- leaders

def top_lines_by_profit(spark: SparkSession, data_dir: str, k: int = 5, regions=None,
                        categories=None, start=None, end=None) -> DataFrame:
    return ops.top_lines_by_profit(_filtered(spark, data_dir, regions, categories, start, end), k)


TOP_LINES_BY_PROFIT_SQL = q.with_clean_lines() + """
SELECT CAST(row_number() OVER (ORDER BY profit DESC NULLS LAST, product_name ASC NULLS FIRST,
         category ASC NULLS FIRST, region ASC NULLS FIRST, sales ASC NULLS FIRST,
         row_id ASC NULLS FIRST) AS INTEGER) AS rank,
       row_id, product_name, category, region, sales, profit
FROM clean_lines
ORDER BY profit DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
         region ASC NULLS FIRST, sales ASC NULLS FIRST, row_id ASC NULLS FIRST
LIMIT 5
"""


def _leaders_sql(key: str, k: int = 5) -> str:
    return q.with_clean_lines() + f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, {key}) AS INTEGER) AS rank, {key}, sales,
       profit, {q.margin('profit', 'sales')} AS margin_pct
FROM (SELECT {key}, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
             CAST(sum(profit) AS DECIMAL(28,4)) AS profit
      FROM clean_lines WHERE {key} IS NOT NULL GROUP BY 1)
ORDER BY sales DESC, {key} LIMIT {k}
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 5, regions=None,
                 categories=None, start=None, end=None) -> DataFrame:
    return ops.top_products(_filtered(spark, data_dir, regions, categories, start, end), k)


TOP_PRODUCTS_SQL = _leaders_sql("product_name")


def top_customers(spark: SparkSession, data_dir: str, k: int = 5, regions=None,
                  categories=None, start=None, end=None) -> DataFrame:
    return ops.top_customers(_filtered(spark, data_dir, regions, categories, start, end), k)


TOP_CUSTOMERS_SQL = _leaders_sql("customer_name")


def unprofitable_top_customer(spark: SparkSession, data_dir: str, k: int = 5, regions=None,
                              categories=None, start=None, end=None) -> DataFrame:
    lines = _filtered(spark, data_dir, regions, categories, start, end)
    return ops.unprofitable_top_customer(ops.top_customers(lines, k))


UNPROFITABLE_TOP_CUSTOMER_SQL = (
    "SELECT rank, customer_name, sales, profit FROM (" + TOP_CUSTOMERS_SQL +
    ") WHERE profit < 0 ORDER BY profit, customer_name LIMIT 1")


# ---------------------------------------------------------------- facts and the dashboard

def business_facts(spark: SparkSession, data_dir: str, regions=None, categories=None,
                   start=None, end=None) -> DataFrame:
    """Ordered, formatted facts about the filtered lines: the payload of an insight request.

    The lines are read once, for all breakdowns together; the facts come from those stored totals."""
    lines = _filtered(spark, data_dir, regions, categories, start, end)
    return facts.facts_of_totals(config.write_table(ops.all_totals(lines), f"{config.new_run_dir(spark, 'business_facts')}/totals"))


def business_dashboard(spark: SparkSession, data_dir: str, regions=None, categories=None,
                       start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """The business tab as one job.

    Stores the clean lines once (month-partitioned; or reads the stored table named in the
    session), then sums up the filtered selection once for all breakdowns. Every side table but the top lines comes from
    those totals: monthly sales overall and by region, category/region/segment breakdowns, products and customers, and
    the facts. Returns KPIs against the prior period
    with the count of kept lines. Unless both dates are given, the range is the full one.
    """
    out = out_dir or config.new_run_dir(spark, "business_dashboard")
    if spark.conf.get(orders.CLEAN_TABLE_SETTING, None):
        stored = orders.load_clean_lines(spark, data_dir)
    else:
        stored = orders.write_clean_lines(orders.clean_order_lines(_raw(spark, data_dir)),
                                          f"{out}/clean_lines")
    if start is None or end is None:
        start = end = None
    kept = ops.filter_orders(stored, regions, categories, start, end)
    totals = config.write_table(ops.all_totals(kept), f"{out}/totals")
    side = {
        "monthly_sales": ops.monthly_sales(ops.totals_by(totals, "order_month")),
        "monthly_sales_by_region": ops.monthly_sales_by_region(ops.totals_by(totals, "order_month", "region")),
        "revenue_by_category": ops.revenue_by_category(ops.totals_by(totals, "category")),
        "profit_by_region": ops.profit_by_region(ops.totals_by(totals, "region")),
        "revenue_by_segment": ops.revenue_by_segment(ops.totals_by(totals, "segment")),
        "top_lines_by_profit": ops.top_lines_by_profit(kept),
        "top_products": ops.top_products(ops.totals_by(totals, "product_name")),
        "top_customers": ops.top_customers(ops.totals_by(totals, "customer_name")),
        "business_facts": facts.facts_of_totals(totals),
    }
    for name, df in side.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    kpis = ops.kpi_vs_prior(stored, regions, categories, start, end)
    counts = ops.filter_counts(stored, regions, categories, start, end).select("rows_kept")
    return kpis.select(
        counts.scalar().alias("rows_kept"), "revenue", "profit", "orders", "margin_pct",
        "revenue_delta_pct", "profit_delta_pct", "orders_delta_pct", "margin_delta_pts")


BUSINESS_DASHBOARD_SQL = (
    "SELECT (SELECT count(*) FROM (" + q.with_clean_lines(_FULL_RANGE) +
    " SELECT * FROM clean_lines, bounds WHERE order_date BETWEEN s AND e)) AS rows_kept, "
    "revenue, profit, orders, margin_pct, revenue_delta_pct, profit_delta_pct, "
    "orders_delta_pct, margin_delta_pts FROM (" + KPI_VS_PRIOR_SQL + ")")


def _money1(x: str) -> str:
    d = f"CAST({x} AS DOUBLE)"
    return f"(CASE WHEN {d} < 0 THEN '-$' ELSE '$' END || format('{{:,.1f}}', abs({d})))"


def _pct1(x: str) -> str:
    return f"coalesce(format('{{:.1f}}', CAST({x} AS DOUBLE)) || '%', 'N/A')"


BUSINESS_FACTS_SQL = (
    "WITH cs AS (" + CATEGORY_SPREAD_SQL + "), rs AS (" + REGION_SPREAD_SQL + "), tc AS (" +
    TOP_CUSTOMERS_SQL + "), lc AS (" + UNPROFITABLE_TOP_CUSTOMER_SQL + "), tp AS (" + TOP_PRODUCTS_SQL +
    "), k AS (" + q.with_clean_lines() + "SELECT sum(sales) AS revenue, sum(profit) AS profit, count(*) AS n "
    "FROM clean_lines), f AS (" + f"""
  SELECT 1 AS slot, 'total_revenue' AS label, {_money1('revenue')} AS value FROM k WHERE n > 0 UNION ALL
  SELECT 2, 'total_profit', {_money1('profit')} FROM k WHERE n > 0 UNION ALL
  SELECT 3, 'margin', {_pct1(q.margin('profit', 'revenue'))} FROM k WHERE n > 0 UNION ALL
  SELECT 4, 'top_category', top_category || ' (' || {_money1('top_revenue')} || ', ' || {_pct1('top_share_pct')}
         || ' of revenue, ' || {_pct1('top_margin_pct')} || ' margin)' FROM cs UNION ALL
  SELECT 5, 'best_region', best_region || ' (' || {_money1('best_profit')} || ' profit)' FROM rs UNION ALL
  SELECT 6, 'bottom_category', bottom_category || ' (' || {_money1('bottom_revenue')} || ', '
         || {_pct1('bottom_margin_pct')} || ' margin)' FROM cs WHERE bottom_category IS NOT NULL UNION ALL
  SELECT 7, 'category_gap', {_money1('gap')} FROM cs WHERE gap IS NOT NULL UNION ALL
  SELECT 8, 'worst_region', worst_region || ' (' || {_money1('worst_profit')} || ' profit)' FROM rs
         WHERE worst_region IS NOT NULL UNION ALL
  SELECT 9, 'region_gap', {_money1('gap')} FROM rs WHERE gap IS NOT NULL UNION ALL
  SELECT 10, 'top_customer', customer_name || ' (' || {_money1('sales')} || ' revenue, ' || {_money1('profit')}
         || ' profit, ' || {_pct1('margin_pct')} || ' margin)' FROM tc WHERE rank = 1 UNION ALL
  SELECT 11, 'loss_customer', customer_name || ' (' || {_money1('sales')} || ' revenue, ' || {_money1('profit')}
         || ' profit)' FROM lc UNION ALL
  SELECT 12, 'top_product', product_name || ' (' || {_money1('sales')} || ' revenue, ' || {_money1('profit')}
         || ' profit, ' || {_pct1('margin_pct')} || ' margin)' FROM tp WHERE rank = 1)""" +
    "\nSELECT CAST(row_number() OVER (ORDER BY slot) AS INTEGER) AS pos, label, value FROM f")
