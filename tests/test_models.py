"""Model invariants: probabilities in range, importances, held-out sizes, a learnable signal."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from ledgerlens import config
from ledgerlens.operators import churn as churn_ops
from ledgerlens.plans import prices


def test_fitted_forests_leave_their_trees_on_the_jvm(spark, monkeypatch):
    rows = spark.range(40).selectExpr("CAST(id AS STRING) AS customer_id", "CAST(id % 2 AS INT) AS churned", "false AS is_test",
                                      *[f"id % 2 AS {c}" for c in churn_ops.FEATURES])
    wrapped = []
    wrap = DecisionTreeClassificationModel.__init__
    monkeypatch.setattr(DecisionTreeClassificationModel, "__init__", lambda self, *args: wrapped.append(self) or wrap(self, *args))
    model = churn_ops.fit_forest(churn_ops.training_rows(rows, 2), num_trees=5)
    assert churn_ops.predict(model, rows, ("churned",)).filter("churned = prediction").count() == 40
    assert not wrapped
    assert len(model.stages[-1].trees) == 5


def test_direction_experiment_rows(spark, sf001):
    out = prices.direction_experiment(spark, sf001).collect()
    listed = {r.ticker for r in out}
    assert len(listed) == len(out)
    for r in out:
        if r.status == "ok":
            assert r.tn + r.fp + r.fn + r.tp == r.test_rows
            assert r.majority_accuracy == pytest.approx(max(r.up_share, 1 - r.up_share))
        else:
            assert r.accuracy is None and r.train_rows == 0
