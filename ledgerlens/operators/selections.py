"""KPIs of many dashboard selections at once, without comparing selections with lines.

Lines are first reduced to totals per day and dimension values, whose number depends on the calendar and not on the lines.
A selection then asks for running totals at the end of its range and just before its start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import margin_pct
from ledgerlens.operators.sales import TOTAL

_LAST_DAY = "9999-12-31"


def with_selection(requests: DataFrame) -> DataFrame:
    """Add ``selection``, a text that is equal for equal selections, and bring their columns into one form.

    Lists become sorted sets without nulls. Unless both dates are given, both are null.
    """
    ranged = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    tidy = requests.withColumns({
        **{c: F.sort_array(F.array_distinct(F.array_compact(c))) for c in ("regions", "categories")},
        **{c: F.when(ranged, F.col(c)) for c in ("start_date", "end_date")}})
    return tidy.withColumn("selection", F.to_json(F.struct("regions", "categories", "start_date", "end_date")))


def _value_keys(value: Column) -> Column:
    """What a selection can ask for to get a value: everything, or the value itself. Null only comes with everything."""
    return F.array_compact(F.array(F.lit("*"), F.concat(F.lit("="), value)))


def _asked_keys(values: Column) -> Column:
    return F.when(values.isNull(), F.array(F.lit("*"))).otherwise(F.transform(values, lambda x: F.concat(F.lit("="), x)))


def _with_keys(df: DataFrame, region: Column, category: Column) -> DataFrame:
    """A row for each pair of a region key and a category key."""
    return df.withColumn("region_key", F.explode(region)).withColumn("category_key", F.explode(category))


def selection_kpis(lines: DataFrame, selections: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Revenue, profit, distinct orders and margin of the lines in each selection; zeros where there are none.

    Args:
        lines: clean order lines.
        selections: distinct rows of ``with_selection``.
        store: writes a table under a name and returns it read back. It gets the totals, which are read several times.

    An order counts once however many of its lines are selected, so orders are grouped by the set of places (day, region and
    category) that their lines have. Orders with lines on several days can't use running totals; only those are
    compared with the selections by their places.
    """
    place = F.struct("region", "category")
    money = lines.groupBy(F.array(place).alias("places"), F.col("order_date").alias("day")).agg(
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    orders = store(lines.filter("order_id is not null").groupBy("order_id")
                   .agg(F.sort_array(F.collect_set(F.struct("order_date", "region", "category"))).alias("visits"))
                   .groupBy("visits").agg(F.count(F.lit(1)).alias("orders")), "orders")
    one_day = F.col("visits")[0]["order_date"] == F.element_at("visits", -1)["order_date"]
    daily = orders.filter(one_day).groupBy(
        F.transform("visits", lambda x: F.struct(x["region"].alias("region"), x["category"].alias("category"))).alias("places"),
        F.col("visits")[0]["order_date"].alias("day")).agg(F.sum("orders").alias("orders"))
    totals = store(money.unionByName(daily, allowMissingColumns=True), "totals")

    asked = _with_keys(selections.filter("start_date is null or start_date <= end_date"),
                       _asked_keys(F.col("regions")), _asked_keys(F.col("categories")))
    offered = _with_keys(totals.select("places").distinct().withColumn("place", F.explode("places")),
                         _value_keys(F.col("place.region")), _value_keys(F.col("place.category")))
    matched = asked.join(offered, ["region_key", "category_key"]).select("selection", "start_date", "end_date", "places").distinct()
    ends = F.array(F.struct(F.coalesce("end_date", F.lit(_LAST_DAY).cast("date")).alias("day"), F.lit(1).alias("sign")),
                   F.struct(F.date_sub("start_date", 1).alias("day"), F.lit(-1).alias("sign")))
    questions = matched.select("selection", "places", F.inline(ends)).filter("day is not null")

    until = Window.partitionBy("places").orderBy("day")
    measures = ("revenue", "profit", "orders")
    answers = totals.unionByName(questions, allowMissingColumns=True) \
        .select("selection", "sign", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in measures]) \
        .filter("sign is not null").groupBy("selection").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in measures])

    visits = _with_keys(orders.filter(~one_day).withColumn("visit", F.explode("visits")),
                        _value_keys(F.col("visit.region")), _value_keys(F.col("visit.category")))
    spread = asked.join(visits, ["region_key", "category_key"]) \
        .filter("start_date is null or visit.order_date between start_date and end_date") \
        .select("selection", "visits", "orders").distinct().groupBy("selection").agg(F.sum("orders").alias("spread_orders"))

    def total(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c)

    return selections.join(answers, "selection", "left").join(spread, "selection", "left").select(
        *selections.columns, total("revenue"), total("profit"),
        (F.coalesce("orders", F.lit(0)) + F.coalesce("spread_orders", F.lit(0))).cast("bigint").alias("orders")) \
        .withColumn("margin_pct", margin_pct(F.col("profit"), F.col("revenue")))
