"""The grouped least-squares forecast on a short monthly series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast as fc
from tests.helpers import one

# Twelve months that follow a three-lag rule exactly, so the expected forecasts are the series itself.
COEFFICIENTS = (900.0, 0.5, -0.3, 0.6)
MONTHLY = [1000.0, 1700.0, 1200.0]
while len(MONTHLY) < 12:
    MONTHLY.append(COEFFICIENTS[0] + sum(c * x for c, x in zip(COEFFICIENTS[1:], MONTHLY[::-1])))


@pytest.fixture(scope="module")
def features(spark):
    rows = [(dt.date(2024, i + 1, 1), float(v)) for i, v in enumerate(MONTHLY)]
    monthly = spark.createDataFrame(rows, "order_month date, sales double")
    return fc.lag_features(monthly)


def test_three_test_months(features):
    out = fc.forecast(features, test_months=3).orderBy("order_month").collect()
    assert [r.forecast for r in out] == pytest.approx(MONTHLY[-3:], rel=1e-6)
    errs = one(fc.forecast_errors(fc.forecast(features, test_months=3).select("order_month", "actual", "forecast"),
                                  fc.naive_forecast(features, test_months=3)))
    assert errs.status == "ok" and errs.months_used == 3
    assert errs.model_mae == pytest.approx(0, abs=1e-3)
    assert errs.naive_mae == pytest.approx(np.abs(np.diff(MONTHLY))[-3:].mean(), abs=1e-3)
    assert errs.model_beats_naive


@pytest.mark.parametrize("step", [0.0, 250.0])
def test_collinear_series_are_forecast(spark, step):
    rows = [(dt.date(2022 + i // 12, i % 12 + 1, 1), 5000.0 + step * i) for i in range(24)]
    lags = fc.lag_features(spark.createDataFrame(rows, "order_month date, sales double"))
    out = fc.forecast(lags).orderBy("order_month").collect()
    assert [r.forecast for r in out] == pytest.approx([x for _, x in rows[-6:]], rel=1e-6)


def test_matches_numpy_least_squares(features):
    rows = sorted(features.collect(), key=lambda r: r.order_month)[:-3]
    X = np.array([[1.0, r.lag_1, r.lag_2, r.lag_3] for r in rows])
    y = np.array([r.sales for r in rows])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    coef = one(fc.fit_three_lags(features.orderBy("order_month").limit(len(rows))
                                 .withColumn("k", F.lit(0)), ["k"]))
    assert coef.intercept == pytest.approx(beta[0], rel=1e-6)
    assert [coef.b1, coef.b2, coef.b3] == pytest.approx(list(beta[1:]), rel=1e-6)


def test_default_hold_out_is_too_short(features):
    assert fc.forecast(features).count() == 0
    errs = one(fc.forecast_errors(fc.forecast(features).select("order_month", "actual", "forecast"),
                                  fc.naive_forecast(features)))
    assert errs.status == "too_short" and errs.model_mae is None
