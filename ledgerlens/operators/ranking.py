"""Ranks over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id has the partition above these bits and the row in them


def rank_all(df: DataFrame, order: Sequence[Column], name: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``name``: each row's place in ``order``, from 1.

    A window over the whole table would sort it in one task. Here rows are dealt out by ranges and numbered
    within them; only one row count per range is summed up in one place. ``store`` keeps the numbered rows,
    since their numbers must not be computed twice. ``order`` should have no ties.
    """
    numbered = store(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_at", F.monotonically_increasing_id())) \
        .withColumn("_range", F.shiftright("_at", _ROW_BITS))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.col("_before") + 1
    return numbered.join(offsets, "_range").withColumn(name, place).drop("_at", "_range", "_before")
