"""Train/test splits and held-out evaluation of 0/1 predictions.

Metrics take ``keys`` (for example ``("ticker",)``) and evaluate each group separately with
one aggregation; ``label`` and ``prediction`` are 0/1 integer columns.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COIN_FLIP = 0.5


def chronological_split(df: DataFrame, keys: Sequence[str], order: str, fraction: float = 0.2,
                        minimum: int = 10, fixed: int | None = None) -> DataFrame:
    """Mark each series' latest rows as test rows (``is_test``).

    k = ``fixed`` when given, else max(floor(fraction x n), minimum), capped at n, so every test
    row is later than every training row of its series.
    """
    w_all = Window.partitionBy(*keys)
    w_desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    n = F.count(F.lit(1)).over(w_all)
    k = F.lit(fixed) if fixed is not None else F.greatest(F.floor(n * F.lit(fraction)), F.lit(minimum))
    k = F.least(k, n)
    return df.withColumn("is_test", F.row_number().over(w_desc) <= k)


def common_date_split(df: DataFrame, order: str, fraction: float = 0.2, minimum: int = 10) -> DataFrame:
    """Mark the rows of the latest dates as test rows (``is_test``), the same dates for all series.

    k = max(floor(fraction x n), minimum) of the n distinct dates, so no series' training row is later than
    another's test row.
    """
    dates = df.select(order).distinct()
    k = max(int(dates.count() * Fraction(str(fraction))), minimum)
    first = dates.orderBy(F.desc(order)).limit(k).agg(F.min(order)).first()[0]
    return df.withColumn("is_test", F.col(order) >= F.lit(first))


def _metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    correct = (F.col("label") == F.col("prediction")).cast("int")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg(correct).alias("accuracy"),
        F.avg(F.col("label").cast("double")).alias("up_share"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).cast("bigint").alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).cast("bigint").alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).cast("bigint").alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).cast("bigint").alias("tp"),
    )


def majority_accuracy(positive_share: Column) -> Column:
    """Accuracy of always predicting the more common class: max(p, 1 - p), never below 0.5."""
    return F.greatest(positive_share, F.lit(1.0) - positive_share)


def accuracy(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Share of correct predictions per group, with the group's row count."""
    return _metrics(predictions, keys).select(*keys, "test_rows", "accuracy")


def baseline_comparison(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Accuracy next to the majority-class and coin-flip baselines on the same rows."""
    m = _metrics(predictions, keys)
    maj = majority_accuracy(F.col("up_share"))
    return m.select(
        *keys, "accuracy", "up_share", maj.alias("majority_accuracy"),
        F.lit(COIN_FLIP).alias("coin_flip"),
        (F.col("accuracy") > maj).alias("beats_majority"),
        (F.col("accuracy") > F.lit(COIN_FLIP)).alias("beats_coin_flip"))


def evaluation_summary(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Everything at once: sizes, accuracy, baselines, verdicts and the four confusion cells."""
    m = _metrics(predictions, keys)
    maj = majority_accuracy(F.col("up_share"))
    return m.select(
        *keys, "test_rows", "up_share", "accuracy", maj.alias("majority_accuracy"),
        F.lit(COIN_FLIP).alias("coin_flip"),
        (F.col("accuracy") > maj).alias("beats_majority"),
        (F.col("accuracy") > F.lit(COIN_FLIP)).alias("beats_coin_flip"),
        "tn", "fp", "fn", "tp")


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, (actual, predicted, n), present even when n is 0."""
    m = _metrics(predictions, keys)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)")
    return m.select(*keys, cells).select(
        *keys, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint"))


def holdout_quotas(class_counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction x n) in total, shared by largest remainder of the
    proportional quotas, ties to the higher class."""
    n = sum(class_counts.values())
    total = math.ceil(Fraction(str(fraction)) * n)
    exact = {c: Fraction(total * k, n) if n else Fraction(0) for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), -c))[:left]:
        quota[c] += 1
    return quota


def class_quotas(class_counts: DataFrame, label: str, fraction: float) -> DataFrame:
    """Per class, its number of test rows (``_quota``), computed in Spark on the per-class
    counts (``_n``): ceil(fraction x N) in total, shared by largest remainder of the
    proportional quotas, ties to the higher class. Integer arithmetic keeps it exact; the
    windows run over one row per class."""
    frac = Fraction(str(fraction))
    num, den = frac.numerator, frac.denominator
    everything = Window.partitionBy()
    total = F.sum("_n").over(everything)
    q = class_counts.withColumn("_wanted", F.lit(num) * total + F.lit(den - 1)) \
        .withColumn("_target", F.expr(f"_wanted div {den}")).drop("_wanted").withColumn("_prod", F.col("_target") * F.col("_n")) \
        .withColumn("_N", total)
    q = q.withColumn("_floor", F.expr("_prod div `_N`")) \
        .withColumn("_rem", F.col("_prod") - F.col("_floor") * F.col("_N"))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).desc())
    q = q.withColumn("_left", F.col("_target") - F.sum("_floor").over(everything)) \
        .withColumn("_r", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)
    return q.select(label, quota.cast("bigint").alias("_quota"))


def stratified_split(df: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = 42,
                     buckets: int = 1024) -> DataFrame:
    """Repeatable split with exact per-class test counts (``is_test``).

    Rows are ordered within their class by a seeded hash of the key. Instead of one window per
    class (which would put half the table in one task), rows are bucketed by the top bits of the
    hash; each (class, bucket) is ranked on its own, and a small table of bucket counts gives
    every bucket its offset in the class order and its class's quota. The first ``quota`` rows
    of each class are test rows. The result depends only on the keys and the seed, not on row
    order or partitioning, and nothing passes through the driver.
    """
    bits = int(math.log2(buckets))
    h = F.xxhash64(F.lit(seed), F.col(key))
    ordered = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - bits) if bits else F.lit(0))
    # The hash is compared as unsigned so bucket order and in-bucket order agree.
    ordered = ordered.withColumn("_u", F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))))
    counts = ordered.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = class_quotas(counts.groupBy(label).agg(F.sum("_n").alias("_n")), label, fraction)
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    ).select(label, "_b", F.coalesce(F.col("_off"), F.lit(0)).alias("_off")).join(quotas, label)
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_u", key))
    # At most (classes x buckets) rows: a proven bound, so it is broadcast.
    ranked = ordered.join(F.broadcast(offsets), [label, "_b"]).withColumn("_r", F.col("_off") + local)
    return ranked.withColumn("is_test", F.col("_r") <= F.col("_quota")) \
        .drop("_h", "_b", "_u", "_off", "_r", "_quota")
