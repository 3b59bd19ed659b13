"""Sales operators over clean order lines: filters, KPIs, breakdowns, spreads and leaders.

Money columns are DECIMAL(18,4), so sums are exact and do not depend on partitioning; ratios
are computed on doubles. Aggregates are partial+final, so a hot customer or product is
collapsed map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numbers import margin_pct, pct_change, ratio_pct

TOTAL = T.DecimalType(28, 4)


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(TOTAL)


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def filter_predicate(regions: Sequence[str] | None = None,
                     categories: Sequence[str] | None = None,
                     start=None, end=None) -> Column:
    """The dashboard filter as one predicate.

    An absent list selects every value, null included; an empty list selects nothing; a list
    matches exactly and never matches null. Dates apply only when both are given. The month
    bound is implied by the date bound but lets a month-partitioned table skip whole folders.
    """
    cond = F.lit(True)
    for name, values in (("region", regions), ("category", categories)):
        if values is not None:
            vals = [v for v in values]
            cond = cond & (F.col(name).isin(vals) if vals else F.lit(False))
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None:
        cond = cond & F.col("order_date").between(F.lit(start), F.lit(end))
        cond = cond & F.col("order_month").between(F.lit(start.replace(day=1)), F.lit(end))
    return cond


def filter_orders(lines: DataFrame, regions=None, categories=None, start=None, end=None) -> DataFrame:
    """Lines with region in ``regions``, category in ``categories`` and an order date in
    ``[start, end]``; defaults select everything."""
    return lines.filter(filter_predicate(regions, categories, start, end))


def prior_bounds(start, end) -> tuple[dt.date, dt.date]:
    """The equal-length period just before [start, end]: L = end - start + 1 days back."""
    start, end = _as_date(start), _as_date(end)
    length = (end - start).days + 1
    return start - dt.timedelta(days=length), start - dt.timedelta(days=1)


def prior_period(lines: DataFrame, regions=None, categories=None, start=None, end=None) -> DataFrame:
    """Lines of the period before [start, end] under the same region and category lists.

    ``lines`` must be the whole table, not the current selection.
    """
    p_start, p_end = prior_bounds(start, end)
    return filter_orders(lines, regions, categories, p_start, p_end)


def filter_domain(lines: DataFrame) -> DataFrame:
    """The filter choices: sorted distinct regions and categories, first and last order date.

    ``collect_set`` is bounded by the number of distinct dimension values, not by rows.
    """
    return lines.agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def filter_counts(lines: DataFrame, regions=None, categories=None, start=None, end=None) -> DataFrame:
    """Rows the filters keep against all rows, in one pass."""
    pred = filter_predicate(regions, categories, start, end)
    return lines.agg(
        F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint").alias("rows_kept"),
        F.count(F.lit(1)).cast("bigint").alias("rows_total"),
    )


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and margin of a set of lines; one row, zeros if empty."""
    agg = lines.agg(_sum("sales").alias("revenue"), _sum("profit").alias("profit"),
                    F.count_distinct("order_id").cast("bigint").alias("orders"))
    return agg.withColumn("margin_pct", margin_pct(F.col("profit"), F.col("revenue")))


def kpi_vs_prior(lines: DataFrame, regions=None, categories=None, start=None, end=None) -> DataFrame:
    """KPIs of the filtered period next to the equal-length period before it.

    Both periods come from one scan: lines are tagged current or prior, aggregated per tag
    (a single distinct count, so no Expand), then folded into one row. Without a date range
    the prior period is empty and every delta is null.
    """
    has_range = start is not None and end is not None
    if has_range:
        p_start, _ = prior_bounds(start, end)
        scope = filter_orders(lines, regions, categories, p_start, end)
        is_current = F.col("order_date") >= F.lit(_as_date(start))
    else:
        scope = filter_orders(lines, regions, categories)
        is_current = F.lit(True)
    per = scope.groupBy(is_current.alias("is_current")).agg(
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"))

    def pick(flag: bool, c: str, zero: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("is_current") == F.lit(flag), F.col(c))), zero)

    folded = per.agg(
        pick(True, "revenue", _zero()).cast(TOTAL).alias("revenue"),
        pick(True, "profit", _zero()).cast(TOTAL).alias("profit"),
        pick(True, "orders", F.lit(0)).cast("bigint").alias("orders"),
        pick(False, "revenue", _zero()).cast(TOTAL).alias("prior_revenue"),
        pick(False, "profit", _zero()).cast(TOTAL).alias("prior_profit"),
        pick(False, "orders", F.lit(0)).cast("bigint").alias("prior_orders"),
    )
    return folded.select(
        "revenue", "profit", "orders",
        margin_pct(F.col("profit"), F.col("revenue")).alias("margin_pct"),
        "prior_revenue", "prior_profit", "prior_orders",
        margin_pct(F.col("prior_profit"), F.col("prior_revenue")).alias("prior_margin_pct"),
        pct_change(F.col("revenue"), F.col("prior_revenue")).alias("revenue_delta_pct"),
        pct_change(F.col("profit"), F.col("prior_profit")).alias("profit_delta_pct"),
        pct_change(F.col("orders"), F.col("prior_orders")).alias("orders_delta_pct"),
        F.when(F.col("prior_revenue") != 0,
               margin_pct(F.col("profit"), F.col("revenue"))
               - margin_pct(F.col("prior_profit"), F.col("prior_revenue"))).alias("margin_delta_pts"),
    )


def breakdown(lines: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of ``measures`` per non-null combination of ``keys``; 0 where a measure is always null."""
    kept = lines
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(m) for m in measures])


#: The dimensions that sales are broken down by, and the combinations that the dashboard and the facts need.
DIMENSIONS = ("order_month", "region", "category", "segment", "product_name", "customer_name")
BREAKDOWNS = ((), ("order_month",), ("order_month", "region"), ("region",), ("category",), ("segment",), ("product_name",),
              ("customer_name",))


def _level(keys: Sequence[str]) -> int:
    """The grouping ID of a combination of dimensions: a bit for each one that is not in it."""
    return sum(1 << i for i, c in enumerate(reversed(DIMENSIONS)) if c not in keys)


def all_totals(lines: DataFrame) -> DataFrame:
    """Sales, profit and number of lines for every breakdown in ``BREAKDOWNS``, from one scan.

    Store the result and take single breakdowns from it with ``totals_by``.
    """
    return lines.groupingSets([[F.col(c) for c in keys] for keys in BREAKDOWNS], *DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("sales").cast(TOTAL).alias("sales"),
        F.sum("profit").cast(TOTAL).alias("profit"), F.count(F.lit(1)).alias("n_lines"))


def totals_by(totals: DataFrame, *keys: str) -> DataFrame:
    """One breakdown of ``all_totals``. Operators that sum lines by these keys give the same result for it."""
    return totals.filter(F.col("level") == _level(keys)).select(*keys, "sales", "profit", "n_lines")


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in ``order``. Use only on small, already reduced results: the window
    has no partition key."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def ranked_breakdown(lines: DataFrame, key: str, measures: Sequence[str], by: str) -> DataFrame:
    """Breakdown by one dimension, ranked by ``by`` descending, ties by key ascending."""
    agg = breakdown(lines, [key], measures)
    return with_rank(agg, [F.col(by).desc(), F.col(key).asc()])


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per observed order month; months without lines are absent."""
    return breakdown(lines, ["order_month"], ["sales"])


def monthly_sales_by_region(lines: DataFrame) -> DataFrame:
    return breakdown(lines, ["order_month", "region"], ["sales"])


def revenue_by_category(lines: DataFrame) -> DataFrame:
    return ranked_breakdown(lines, "category", ["sales", "profit"], "sales")


def profit_by_region(lines: DataFrame) -> DataFrame:
    return ranked_breakdown(lines, "region", ["profit"], "profit")


def revenue_by_segment(lines: DataFrame) -> DataFrame:
    return ranked_breakdown(lines, "segment", ["sales"], "sales")


def revenue_by_region(lines: DataFrame) -> DataFrame:
    return ranked_breakdown(lines, "region", ["sales"], "sales")


def profit_by_category(lines: DataFrame) -> DataFrame:
    return breakdown(lines, ["category"], ["profit"])


def category_spread(lines: DataFrame) -> DataFrame:
    """Top and bottom category by revenue with margins, the top's share and the gap.

    One aggregation over the per-category rows; ``min`` of a struct picks the extreme and
    breaks ties on the name, with no window and no join.
    """
    per = breakdown(lines, ["category"], ["sales", "profit"]) \
        .withColumn("margin", margin_pct(F.col("profit"), F.col("sales")))
    top = F.min(F.struct((-F.col("sales")).alias("k"), F.col("category"), F.col("sales"), F.col("margin")))
    bottom = F.min(F.struct(F.col("sales").alias("k"), F.col("category"), F.col("sales"), F.col("margin")))
    agg = per.agg(top.alias("t"), bottom.alias("b"), F.count(F.lit(1)).alias("n"),
                  F.sum("sales").alias("total"))
    many = F.col("n") > 1
    return agg.filter(F.col("n") > 0).select(
        F.col("t.category").alias("top_category"),
        F.col("t.sales").cast(TOTAL).alias("top_revenue"),
        F.col("t.margin").alias("top_margin_pct"),
        ratio_pct(F.col("t.sales"), F.col("total")).alias("top_share_pct"),
        F.when(many, F.col("b.category")).alias("bottom_category"),
        F.when(many, F.col("b.sales")).cast(TOTAL).alias("bottom_revenue"),
        F.when(many, F.col("b.margin")).alias("bottom_margin_pct"),
        F.when(many, F.col("t.sales") - F.col("b.sales")).cast(TOTAL).alias("gap"),
    )


def region_spread(lines: DataFrame) -> DataFrame:
    """Most and least profitable region and the profit gap; no row without regions."""
    per = breakdown(lines, ["region"], ["profit"])
    best = F.min(F.struct((-F.col("profit")).alias("k"), F.col("region"), F.col("profit")))
    worst = F.min(F.struct(F.col("profit").alias("k"), F.col("region"), F.col("profit")))
    agg = per.agg(best.alias("b"), worst.alias("w"), F.count(F.lit(1)).alias("n"))
    many = F.col("n") > 1
    return agg.filter(F.col("n") > 0).select(
        F.col("b.region").alias("best_region"),
        F.col("b.profit").cast(TOTAL).alias("best_profit"),
        F.when(many, F.col("w.region")).alias("worst_region"),
        F.when(many, F.col("w.profit")).cast(TOTAL).alias("worst_profit"),
        F.when(many, F.col("b.profit") - F.col("w.profit")).cast(TOTAL).alias("gap"),
    )


def monthly_extremes(monthly: DataFrame) -> DataFrame:
    """Highest and lowest monthly sales, each with the earliest month holding it."""
    hi = F.min(F.struct((-F.col("sales")).alias("k"), F.col("order_month"), F.col("sales")))
    lo = F.min(F.struct(F.col("sales").alias("k"), F.col("order_month"), F.col("sales")))
    agg = monthly.agg(hi.alias("h"), lo.alias("l"), F.count(F.lit(1)).alias("n"))
    return agg.filter(F.col("n") > 0).select(
        F.col("h.order_month").alias("max_month"), F.col("h.sales").cast(TOTAL).alias("max_sales"),
        F.col("l.order_month").alias("min_month"), F.col("l.sales").cast(TOTAL).alias("min_sales"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own best k and
    only those reach the final merge, so the full input is never sorted or collected.
    """
    return with_rank(df.orderBy(*order).limit(k), order)


def top_lines_by_profit(lines: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("profit").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("product_name", "category", "region", "sales", "row_id")]
    return top_k(lines, order, k).select(
        F.col("rank").cast("int"), "row_id", "product_name", "category", "region", "sales", "profit")


def _leaders(lines: DataFrame, key: str, k: int) -> DataFrame:
    per = breakdown(lines, [key], ["sales", "profit"]) \
        .withColumn("margin_pct", margin_pct(F.col("profit"), F.col("sales")))
    ranked = top_k(per, [F.col("sales").desc(), F.col(key).asc()], k)
    return ranked.select(F.col("rank").cast("int"), key, "sales", "profit", "margin_pct")


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """Product names with the highest summed sales (ids sharing a name are one product)."""
    return _leaders(lines, "product_name", k)


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Customer names with the highest summed sales (ids sharing a name are merged)."""
    return _leaders(lines, "customer_name", k)


def unprofitable_top_customer(top: DataFrame) -> DataFrame:
    """Among the top customers, the one losing the most money; zero or one row."""
    return top.filter(F.col("profit") < 0) \
        .orderBy(F.col("profit").asc(), F.col("customer_name").asc()).limit(1) \
        .select("rank", "customer_name", "sales", "profit")


def table_preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines by row ID, with the table's row and column counts on each row.

    The row count is a scalar subquery, evaluated once and attached to the ``n`` rows.
    """
    first = top_k(lines, [F.col("row_id").asc()], n).select(
        F.col("rank").cast("int").alias("pos"), "row_id", "order_id", "order_date",
        "customer_name", "sales")
    total = lines.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return first.withColumn("total_rows", total) \
        .withColumn("total_columns", F.lit(len(lines.columns)).cast("int"))
