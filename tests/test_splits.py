"""Exact, repeatable stratified split and per-group metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(f"c{i:05d}", 1 if i % 4 == 0 else 0) for i in range(2003)]
    return spark.createDataFrame(rows, "customer_id string, churned int")


def test_quota_by_largest_remainder():
    assert ev.holdout_quotas({0: 3, 1: 1}, 0.2) == {0: 1, 1: 0}
    assert ev.holdout_quotas({0: 2, 1: 2}, 0.2) == {0: 0, 1: 1}
    q = ev.holdout_quotas({0: 1502, 1: 501}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 2003) and q == {0: 301, 1: 100}


def test_exact_sizes_and_repeatable(spark, labelled):
    split = ev.stratified_split(labelled, "customer_id", "churned")
    counts = {r[0]: r[1] for r in split.filter("is_test").groupBy("churned").count().collect()}
    assert counts == ev.holdout_quotas({0: 1502, 1: 501}, 0.2)
    assert split.count() == 2003
    again = ev.stratified_split(labelled.repartition(7).orderBy(F.rand(3)), "customer_id", "churned")
    a = {r.customer_id for r in split.filter("is_test").collect()}
    b = {r.customer_id for r in again.filter("is_test").collect()}
    assert a == b


def test_seed_changes_the_choice(spark, labelled):
    a = {r.customer_id for r in ev.stratified_split(labelled, "customer_id", "churned", seed=1).filter("is_test").collect()}
    b = {r.customer_id for r in ev.stratified_split(labelled, "customer_id", "churned", seed=2).filter("is_test").collect()}
    assert a != b and len(a) == len(b)


def test_confusion_cells_always_present(spark):
    preds = spark.createDataFrame([("A", 1, 1), ("A", 1, 1), ("B", 0, 1)], "ticker string, label int, prediction int")
    cells = ev.confusion_matrix(preds, ["ticker"]).collect()
    assert len(cells) == 8
    assert sum(r.n for r in cells if r.ticker == "A") == 2
    base = {r.ticker: r for r in ev.baseline_comparison(preds, ["ticker"]).collect()}
    assert base["A"].majority_accuracy == 1.0 and not base["A"].beats_majority
    assert base["B"].accuracy == 0.0 and base["B"].majority_accuracy == 1.0


@pytest.mark.parametrize("counts", [{0: 3, 1: 1}, {0: 2, 1: 2}, {0: 1502, 1: 501}, {0: 7}, {0: 1, 1: 1}])
def test_spark_quotas_match_the_rule(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "churned int, _n long")
    got = {r[0]: r[1] for r in ev.class_quotas(df, "churned", 0.2).collect()}
    assert got == ev.holdout_quotas(counts, 0.2)
