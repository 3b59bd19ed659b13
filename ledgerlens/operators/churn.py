"""Customer churn: per-customer features, the churn label, tree and forest classifiers,
scores and the retention call list.

Features are one aggregation over clean lines keyed by customer ID. The one distinct count
(orders) is planned as a two-level aggregate keyed first by (customer, order), so a corporate
account holding a tenth of all lines is spread over many tasks before it is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.forests import Forest
from ledgerlens.operators.sales import TOTAL, top_k

# Model inputs, in order. Recency is left out because it defines the label.
FEATURES = ("total_orders", "total_sales", "total_profit", "avg_discount", "total_quantity",
            "tenure_days", "avg_order_value")
# The columns of clean lines that the functions below read.
LINE_COLUMNS = ("customer_id", "customer_name", "segment", "order_id", "order_date", "sales", "profit", "quantity", "discount")
CHURN_THRESHOLD_DAYS = 180
SEED = 42


def customer_features(lines: DataFrame) -> DataFrame:
    """One row per customer ID: name, first/last order, orders, money totals, quantity, mean
    discount, average order value, and recency and tenure against the table's last order date.

    The name is the non-null name on the customer's earliest-dated line, ties to the smallest.
    """
    last_date = lines.agg(F.max("order_date")).scalar()
    named = F.when(F.col("customer_name").isNotNull(), F.struct("order_date", "customer_name"))
    agg = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(named).alias("nm"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(TOTAL).alias("total_profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        # The mean as exact decimal sum over count: one correctly rounded division, so the
        # value does not depend on the order in which partial sums are combined.
        F.try_divide(F.sum("discount").cast("double"), F.count("discount").cast("double"))
        .alias("avg_discount"),
    )
    return agg.select(
        "customer_id", F.col("nm.customer_name").alias("customer_name"),
        "first_order_date", "last_order_date", "total_orders", "total_sales", "total_profit",
        "total_quantity", "avg_discount",
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders").cast("double"))
        .alias("avg_order_value"),
        F.datediff(last_date, F.col("last_order_date")).cast("int").alias("recency_days"),
        F.datediff(last_date, F.col("first_order_date")).cast("int").alias("tenure_days"),
    )


def churn_labels(features: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS) -> DataFrame:
    """churned = 1 when recency is strictly above ``threshold_days``."""
    return features.withColumn("churned", (F.col("recency_days") > threshold_days).cast("int"))


def feature_drift(labelled: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer segment and model feature, the means over churned and over active customers.

    A customer belongs to the segment on their earliest-dated line that names one, ties to the
    smallest; customers without any are left out.
    """
    named = lines.filter(F.col("customer_id").isNotNull() & F.col("segment").isNotNull())
    segments = named.groupBy("customer_id").agg(F.min(F.struct("order_date", "segment"))["segment"].alias("segment"))

    def mean(feature: str, churned: int) -> Column:
        return F.avg(F.when(F.col("churned") == churned, F.col(feature).cast("double")))

    rows = F.array(*[F.struct(F.lit(f).alias("feature"), mean(f, 1).alias("churned_mean"), mean(f, 0).alias("active_mean"))
                     for f in FEATURES])
    wide = labelled.join(segments, "customer_id").groupBy("segment").agg(
        F.count_if(F.col("churned") == 1).alias("churned_customers"),
        F.count_if(F.col("churned") == 0).alias("active_customers"), rows.alias("rows"))
    return wide.select("segment", "churned_customers", "active_customers", F.explode("rows").alias("r")).select(
        "segment", "r.feature", "churned_customers", "active_customers", "r.churned_mean", "r.active_mean")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{c}_x" for c in FEATURES], outputCol="features")


def model_input(df: DataFrame) -> DataFrame:
    """Feature columns as doubles (a missing mean discount or order value counts as 0).

    The label is declared binary, so a table with only one class can be learned from too.
    """
    inputs = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_x")
                              for c in FEATURES])
    return inputs.withMetadata("churned", {"ml_attr": {"type": "binary"}})


def training_rows(split: DataFrame, partitions: int) -> DataFrame:
    """Training customers laid out deterministically (hash by ID, sorted), so bagging and bin
    sampling do not depend on how the input happened to be partitioned."""
    train = model_input(split.filter(~F.col("is_test")))
    return train.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")


# Tree learners keep each row's node id cached between levels (checkpointed every ten
# iterations to the session's checkpoint folder) and may use this much memory per task for the
# split statistics of one pass; both change speed, not the model definition.
TRAINING_MEMORY_MB = 1024


def fit_tree(train: DataFrame, max_depth: int = 6, seed: int = SEED) -> PipelineModel:
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="churned", maxDepth=max_depth,
                                  seed=seed, cacheNodeIds=True, maxMemoryInMB=TRAINING_MEMORY_MB)
    return Pipeline(stages=[_assembler(), tree]).fit(train)


def fit_forest(train: DataFrame, num_trees: int = 200, max_depth: int = 8, seed: int = SEED,
               features_per_split: str = "2") -> PipelineModel:
    forest = Forest(featuresCol="features", labelCol="churned", numTrees=num_trees, maxDepth=max_depth,
                    featureSubsetStrategy=features_per_split, seed=seed, cacheNodeIds=True, maxMemoryInMB=TRAINING_MEMORY_MB)
    return Pipeline(stages=[_assembler(), forest]).fit(train)


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Class and P(churned = 1) for ``rows``."""
    scored = model.transform(model_input(rows))
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def churn_scores(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """P(churn) in percent for every customer; prediction is 1 exactly above 50."""
    p = predict(model, labelled, ("customer_id", "churned"))
    pct = F.col("probability") * F.lit(100.0)
    return p.select("customer_id", "churned", pct.alias("churn_probability_pct"),
                    (pct > 50).cast("int").alias("prediction"))


def feature_importances(model: PipelineModel, k: int = 10) -> list[tuple[str, float]]:
    """The forest's impurity importances, highest first (ties by name), at most ``k``."""
    imp = model.stages[-1].featureImportances.toArray()
    pairs = sorted(zip(FEATURES, (float(v) for v in imp)), key=lambda p: (-p[1], p[0]))
    return pairs[:k]


def call_list(scores: DataFrame, features: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` not-yet-churned customers with the highest churn probability."""
    active = scores.filter(F.col("churned") == 0).select("customer_id", "churn_probability_pct")
    top = top_k(active, [F.col("churn_probability_pct").desc(), F.col("customer_id").asc()], k)
    info = features.select("customer_id", "customer_name", "recency_days", "total_orders",
                           "total_sales", "total_profit")
    return top.join(info, "customer_id").select(
        F.col("rank").cast("int"), "customer_id", "customer_name", "recency_days", "total_orders",
        "total_sales", "total_profit", "churn_probability_pct")
