"""Ordered, formatted facts: the payloads that model requests carry.

A fact is ``(pos, label, value)`` with a display-ready value. Each source of facts is a small
aggregate that emits its facts as rows with a fixed slot number; the sources are unioned and
numbered in slot order, so optional facts simply leave no row and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import fmt_money, fmt_pct
from ledgerlens.operators import sales as ops


def _fact(slot: int, label: str, value: Column, when: Column | None = None) -> Column:
    f = F.struct(F.lit(slot).alias("slot"), F.lit(label).alias("label"), value.alias("value"))
    return f if when is None else F.when(when, f)


def _emit(df: DataFrame, *facts: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null fact of each input row."""
    arr = F.filter(F.array(*facts), lambda x: x.isNotNull())
    return df.select(*keys, F.explode(arr).alias("f")).select(*keys, "f.slot", "f.label", "f.value")


def _number(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number facts 1.. in slot order (per ``keys``); the facts of one entity are few."""
    w = Window.partitionBy(*keys).orderBy("slot") if keys else Window.orderBy("slot")
    return df.withColumn("pos", F.row_number().over(w).cast("int")) \
        .select(*keys, "pos", "label", "value")


def _named(name: str, *parts: Column) -> Column:
    return F.concat(F.col(name), F.lit(" ("), *parts, F.lit(")"))


def business_facts(lines: DataFrame) -> DataFrame:
    """7 to 12 facts about a set of clean lines; no rows when there are none.

    Order: total revenue, total profit, margin, top category, best region, then (with two or
    more categories) bottom category and category gap, (with two or more regions) worst region
    and region gap, top customer, loss-making top customer, top product.
    """
    return facts_of_totals(ops.all_totals(lines))


def facts_of_totals(totals: DataFrame) -> DataFrame:
    """``business_facts`` from the breakdowns of ``all_totals``. Each fact reads ``totals``, so store them first."""
    kpi = ops.totals_by(totals).agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"), F.sum("n_lines").alias("n"))
    kpi = kpi.withColumn("margin", ops.margin_pct(F.col("profit"), F.col("revenue")))
    has = F.col("n") > 0
    parts = [_emit(kpi,
                   _fact(1, "total_revenue", fmt_money(F.col("revenue")), has),
                   _fact(2, "total_profit", fmt_money(F.col("profit")), has),
                   _fact(3, "margin", fmt_pct(F.col("margin")), has))]

    cat = ops.category_spread(ops.totals_by(totals, "category"))
    parts.append(_emit(
        cat,
        _fact(4, "top_category", _named(
            "top_category", fmt_money(F.col("top_revenue")), F.lit(", "),
            fmt_pct(F.col("top_share_pct")), F.lit(" of revenue, "),
            fmt_pct(F.col("top_margin_pct")), F.lit(" margin"))),
        _fact(6, "bottom_category", _named(
            "bottom_category", fmt_money(F.col("bottom_revenue")), F.lit(", "),
            fmt_pct(F.col("bottom_margin_pct")), F.lit(" margin")),
            F.col("bottom_category").isNotNull()),
        _fact(7, "category_gap", fmt_money(F.col("gap")), F.col("gap").isNotNull())))

    reg = ops.region_spread(ops.totals_by(totals, "region"))
    parts.append(_emit(
        reg,
        _fact(5, "best_region", _named("best_region", fmt_money(F.col("best_profit")),
                                       F.lit(" profit"))),
        _fact(8, "worst_region", _named("worst_region", fmt_money(F.col("worst_profit")),
                                        F.lit(" profit")), F.col("worst_region").isNotNull()),
        _fact(9, "region_gap", fmt_money(F.col("gap")), F.col("gap").isNotNull())))

    top = ops.top_customers(ops.totals_by(totals, "customer_name"))
    leader = F.col("rank") == 1
    parts.append(_emit(top, _fact(10, "top_customer", _named(
        "customer_name", fmt_money(F.col("sales")), F.lit(" revenue, "),
        fmt_money(F.col("profit")), F.lit(" profit, "), fmt_pct(F.col("margin_pct")),
        F.lit(" margin")), leader)))
    parts.append(_emit(ops.unprofitable_top_customer(top), _fact(11, "loss_customer", _named(
        "customer_name", fmt_money(F.col("sales")), F.lit(" revenue, "),
        fmt_money(F.col("profit")), F.lit(" profit")))))

    prod = ops.top_products(ops.totals_by(totals, "product_name"))
    parts.append(_emit(prod, _fact(12, "top_product", _named(
        "product_name", fmt_money(F.col("sales")), F.lit(" revenue, "),
        fmt_money(F.col("profit")), F.lit(" profit, "), fmt_pct(F.col("margin_pct")),
        F.lit(" margin")), leader)))

    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    return _number(allf)
