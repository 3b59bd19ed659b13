"""Monthly sales forecasting: lag features, a least-squares fit with intercept, the naive
baseline and their errors.

The regression is fitted from sufficient statistics in one grouped aggregate (means and
population covariances of the lags and the target), then solved with Cramer's rule in column
expressions, so fitting one series or one per region is the same job and stays on the JVM.
Lags count observed rows, not calendar months, and test months use their actual lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.evaluation import chronological_split

LAGS = (1, 2, 3)
TEST_MONTHS = 6
_SERIES = "_series"


def _keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_SERIES, F.lit(0)), [_SERIES]


def lag_features(monthly: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``lag_k`` = sales of the k-th previous observed row of the series; drop rows that
    lack any lag. The input is already one row per series and month, so the window runs over a
    reduced table."""
    w = Window.partitionBy(*keys).orderBy("order_month") if keys else Window.orderBy("order_month")
    out = monthly
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.lag("sales", k).over(w))
    return out.dropna(subset=[f"lag_{k}" for k in lags])


# A lag is dependent when less than this share of its variance is its own.
_DEPENDENT = 1e-9


def fit_three_lags(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least squares with intercept of sales on lag_1..lag_3 per series.

    Returns one row per series with ``n``, ``intercept`` and ``b1..b3``; a lag that
    follows from the earlier ones (or never changes) has coefficient 0, so collinear series are fitted too.
    """
    x = [F.col(f"lag_{k}").cast("double") for k in LAGS]
    y = F.col("sales").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(3)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"s{i}{j}") for i in range(3) for j in range(i, 3)]
    aggs += [F.covar_pop(x[i], y).alias(f"c{i}") for i in range(3)]
    st = train.groupBy(*keys).agg(*aggs)

    def s(i: int, j: int) -> Column:
        return F.col(f"s{min(i, j)}{max(i, j)}")

    # The lags in turn, each without the part that the earlier ones explain: d is its variance,
    # l its shares of the later lags, z its covariance with sales.
    for i in range(3):
        rest = s(i, i) - sum((F.col(f"l{i}{j}") ** 2 * F.col(f"d{j}") for j in range(i)), F.lit(0.0))
        st = st.withColumn(f"d{i}", F.when(rest > _DEPENDENT * (s(i, i) + _DEPENDENT * F.col(f"m{i}") ** 2), rest).otherwise(0.0))
        st = st.withColumn(f"z{i}", F.col(f"c{i}") - sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0)))
        for k in range(i + 1, 3):
            own = s(i, k) - sum((F.col(f"l{i}{j}") * F.col(f"l{k}{j}") * F.col(f"d{j}") for j in range(i)), F.lit(0.0))
            st = st.withColumn(f"l{k}{i}", F.when(F.col(f"d{i}") > 0, own / F.col(f"d{i}")).otherwise(0.0))
    betas: list[Column] = []
    for i in (2, 1, 0):
        later = sum((F.col(f"l{k}{i}") * betas[k - i - 1] for k in range(i + 1, 3)), F.lit(0.0))
        betas.insert(0, F.when(F.col(f"d{i}") > 0, F.col(f"z{i}") / F.col(f"d{i}") - later).otherwise(0.0))
    intercept = F.col("my") - (betas[0] * F.col("m0") + betas[1] * F.col("m1") + betas[2] * F.col("m2"))
    return st.select(*keys, "n", intercept.alias("intercept"),
                     *[b.alias(f"b{k + 1}") for k, b in enumerate(betas)])


def forecast(features: DataFrame, keys: Sequence[str] = (), test_months: int = TEST_MONTHS) -> DataFrame:
    """Hold out the last ``test_months`` rows of each series, fit on the rest, and forecast the
    held-out months one step ahead from their actual lags.

    Output per test month: actual, the model forecast and the naive forecast (lag_1). Series
    with three or fewer training rows are too short and give no rows.
    """
    df, ks = _keys(features, keys)
    split = chronological_split(df, ks, "order_month", fixed=test_months)
    coef = fit_three_lags(split.filter(~F.col("is_test")), ks) \
        .filter(F.col("n") > len(LAGS))
    # One coefficient row per series: the planner (and adaptive execution, from measured sizes)
    # decides whether to broadcast it, since the number of series is not bounded in advance.
    test = split.filter("is_test").join(coef, ks)
    pred = (F.col("intercept") + F.col("b1") * F.col("lag_1").cast("double")
            + F.col("b2") * F.col("lag_2").cast("double") + F.col("b3") * F.col("lag_3").cast("double"))
    out = test.select(*ks, "order_month", F.col("sales").alias("actual_sales"),
                      F.col("sales").cast("double").alias("actual"), pred.alias("forecast"),
                      F.col("lag_1").alias("naive"))
    return out.drop(_SERIES) if not keys else out


def outlook(features: DataFrame, months: int = 6) -> DataFrame:
    """Forecast the ``months`` after the last observed one, each from the three months before it.

    The regression is fitted on all rows of ``features``. Later months build on earlier forecasts. ``naive_forecast``
    is the last observed month's sales throughout. Three or fewer rows are too few and give none.
    """
    last = features.agg(F.max(F.struct("order_month", "sales", "lag_1", "lag_2")).alias("x")).select("x.*")
    coef = fit_three_lags(features.withColumn(_SERIES, F.lit(0)), [_SERIES]).filter(F.col("n") > len(LAGS))
    newest_first = F.array(*[F.col(c).cast("double") for c in ("sales", "lag_1", "lag_2")])

    def add_month(known: Column, _: Column) -> Column:
        return F.concat(F.array(F.col("intercept") + F.col("b1") * known[0] + F.col("b2") * known[1] + F.col("b3") * known[2]), known)

    steps = F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(months)), newest_first, add_month), 1, months)
    return last.withColumn(_SERIES, F.lit(0)).join(coef, _SERIES) \
        .select("order_month", "sales", F.posexplode(F.reverse(steps)).alias("at", "forecast")) \
        .select((F.col("at") + 1).alias("step"), F.add_months("order_month", F.col("at") + 1).alias("order_month"),
                "forecast", F.col("sales").cast("decimal(28,4)").alias("naive_forecast"))


def naive_forecast(features: DataFrame, keys: Sequence[str] = (), test_months: int = TEST_MONTHS) -> DataFrame:
    """Each held-out month predicted by the previous observed month's sales."""
    df, ks = _keys(features, keys)
    split = chronological_split(df, ks, "order_month", fixed=test_months).filter("is_test")
    out = split.select(*ks, "order_month", F.col("sales").alias("actual"), F.col("lag_1").alias("forecast"))
    return out.drop(_SERIES) if not keys else out


def forecast_errors(model: DataFrame, naive: DataFrame) -> DataFrame:
    """MAE of the model and the naive baseline over the held-out months, in one row.

    ``model`` has (order_month, actual, forecast); ``naive`` likewise. Without model rows the
    status is too_short and the figures are null.
    """
    m = model.agg(F.count(F.lit(1)).alias("months"),
                  F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model_mae"))
    n = naive.join(model.select("order_month"), "order_month", "left_semi").agg(
        F.avg(F.abs(F.col("actual").cast("double") - F.col("forecast").cast("double"))).alias("naive_mae"))
    ok = F.col("months") > 0
    return m.select(
        F.when(ok, "ok").otherwise("too_short").alias("status"),
        F.when(ok, F.col("months")).cast("int").alias("months_used"),
        F.when(ok, F.col("model_mae")).alias("model_mae"),
        F.when(ok, n.select("naive_mae").scalar()).alias("naive_mae"),
    ).withColumn("model_beats_naive", F.col("model_mae") < F.col("naive_mae"))


def series_errors(forecasts: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series of ``series`` (one row per key), the MAE of the model and of the naive
    forecast over its held-out months; too_short, with null figures, when it has no forecast.

    ``forecasts`` holds (keys..., actual, forecast, naive) per held-out month.
    """
    errs = forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive").cast("double"))).alias("naive_mae"))
    out = series.join(errs, list(keys), "left")
    ok = F.coalesce(F.col("months"), F.lit(0)) > 0
    return out.select(
        *keys, F.when(ok, "ok").otherwise("too_short").alias("status"),
        F.when(ok, F.col("months")).cast("int").alias("months_used"),
        F.when(ok, F.col("model_mae")).alias("model_mae"),
        F.when(ok, F.col("naive_mae")).alias("naive_mae"),
        F.when(ok, F.col("model_mae") < F.col("naive_mae")).alias("model_beats_naive"))
