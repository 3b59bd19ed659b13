"""Forecast jobs: monthly lag features, the three-lag regression, the naive baseline, their
errors, and the whole forecast view. All read every clean line (filters never apply)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import forecast as ops
from ledgerlens.operators import sales
from ledgerlens.plans import sql_common as q
from ledgerlens.sources import orders


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(orders.load_clean_lines(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lag_features(_monthly(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with the previous three observed months' sales."""
    return _features(spark, data_dir).select("order_month", "sales", "lag_1", "lag_2", "lag_3")


_LAGS_CTES = ("""monthly AS (
  SELECT order_month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY 1)""",
              """lags AS (
  SELECT * FROM (
    SELECT order_month, sales, lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2,
           lag(sales, 3) OVER w AS lag_3 FROM monthly WINDOW w AS (ORDER BY order_month))
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL)""")

LAG_FEATURES_SQL = q.with_clean_lines(*_LAGS_CTES) + "SELECT * FROM lags"


def regional_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, monthly sales with the region's previous three observed months."""
    monthly = sales.monthly_sales_by_region(orders.load_clean_lines(spark, data_dir))
    return ops.lag_features(monthly, keys=("region",)) \
        .select("region", "order_month", "sales", "lag_1", "lag_2", "lag_3")


REGIONAL_LAG_FEATURES_SQL = q.with_clean_lines() + """
SELECT * FROM (
  SELECT region, order_month, sales, lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2,
         lag(sales, 3) OVER w AS lag_3
  FROM (SELECT region, order_month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
        FROM clean_lines WHERE region IS NOT NULL GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY region ORDER BY order_month))
WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
"""


def sales_forecast_model(spark: SparkSession, data_dir: str,
                         test_months: int = ops.TEST_MONTHS) -> DataFrame:
    """Regression forecasts of the held-out months from their actual lags."""
    return ops.forecast(_features(spark, data_dir), test_months=test_months) \
        .select("order_month", "actual", "forecast")


_FIT_CTES = _LAGS_CTES + ("""split AS (
  SELECT *, row_number() OVER (ORDER BY order_month DESC) <= 6 AS is_test FROM lags)""", """st AS (
  SELECT count(*) AS n, avg(CAST(sales AS DOUBLE)) AS my,
         avg(CAST(lag_1 AS DOUBLE)) AS m0, avg(CAST(lag_2 AS DOUBLE)) AS m1, avg(CAST(lag_3 AS DOUBLE)) AS m2,
         covar_pop(CAST(lag_1 AS DOUBLE), CAST(lag_1 AS DOUBLE)) AS a, covar_pop(CAST(lag_1 AS DOUBLE), CAST(lag_2 AS DOUBLE)) AS b,
         covar_pop(CAST(lag_1 AS DOUBLE), CAST(lag_3 AS DOUBLE)) AS c, covar_pop(CAST(lag_2 AS DOUBLE), CAST(lag_2 AS DOUBLE)) AS d,
         covar_pop(CAST(lag_2 AS DOUBLE), CAST(lag_3 AS DOUBLE)) AS e, covar_pop(CAST(lag_3 AS DOUBLE), CAST(lag_3 AS DOUBLE)) AS f,
         covar_pop(CAST(lag_1 AS DOUBLE), CAST(sales AS DOUBLE)) AS p, covar_pop(CAST(lag_2 AS DOUBLE), CAST(sales AS DOUBLE)) AS r,
         covar_pop(CAST(lag_3 AS DOUBLE), CAST(sales AS DOUBLE)) AS t
  FROM split WHERE NOT is_test)""", """dets AS (
  SELECT *, a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det,
         p * (d * f - e * e) - b * (r * f - e * t) + c * (r * e - d * t) AS d1,
         a * (r * f - e * t) - p * (b * f - e * c) + c * (b * t - r * c) AS d2,
         a * (d * t - r * e) - b * (b * t - r * c) + p * (b * e - d * c) AS d3
  FROM st)""", """coef AS (
  SELECT n, d1 / det AS b1, d2 / det AS b2, d3 / det AS b3,
         my - (d1 / det * m0 + d2 / det * m1 + d3 / det * m2) AS intercept
  FROM dets WHERE n > 3 AND det <> 0)""", """fc AS (
  SELECT order_month, CAST(sales AS DOUBLE) AS actual,
         intercept + b1 * CAST(lag_1 AS DOUBLE) + b2 * CAST(lag_2 AS DOUBLE) + b3 * CAST(lag_3 AS DOUBLE)
           AS forecast, lag_1 AS naive, sales
  FROM split, coef WHERE is_test)""")

SALES_FORECAST_MODEL_SQL = q.with_clean_lines(*_FIT_CTES) + "SELECT order_month, actual, forecast FROM fc"


def naive_forecast(spark: SparkSession, data_dir: str, test_months: int = ops.TEST_MONTHS) -> DataFrame:
    """Each held-out month predicted by the previous observed month's sales."""
    return ops.naive_forecast(_features(spark, data_dir), test_months=test_months)


NAIVE_FORECAST_SQL = q.with_clean_lines(*_FIT_CTES[:3]) + \
    "SELECT order_month, sales AS actual, lag_1 AS forecast FROM split WHERE is_test"


def forecast_errors(spark: SparkSession, data_dir: str, test_months: int = ops.TEST_MONTHS) -> DataFrame:
    """Mean absolute error of the regression and of the naive baseline, and which is lower."""
    feats = _features(spark, data_dir)
    model = ops.forecast(feats, test_months=test_months).select("order_month", "actual", "forecast")
    return ops.forecast_errors(model, ops.naive_forecast(feats, test_months=test_months))


FORECAST_ERRORS_SQL = q.with_clean_lines(*_FIT_CTES) + """
SELECT CASE WHEN count(*) > 0 THEN 'ok' ELSE 'too_short' END AS status,
       CASE WHEN count(*) > 0 THEN CAST(count(*) AS INTEGER) END AS months_used,
       avg(abs(actual - forecast)) AS model_mae,
       avg(abs(actual - CAST(naive AS DOUBLE))) AS naive_mae,
       avg(abs(actual - forecast)) < avg(abs(actual - CAST(naive AS DOUBLE))) AS model_beats_naive
FROM fc
"""


def sales_forecast(spark: SparkSession, data_dir: str, test_months: int = ops.TEST_MONTHS,
                   out_dir: str | None = None) -> DataFrame:
    """The forecast view: per held-out month the actual, both forecasts and their errors.

    Writes the forecast rows and the error summary; a too-short series yields no rows and a
    summary with status too_short instead of failing.
    """
    out = out_dir or config.new_run_dir(spark, "sales_forecast")
    feats = ops.lag_features(_monthly(spark, data_dir))
    fc = ops.forecast(feats, test_months=test_months)
    rows = fc.select(
        "order_month", "actual", F.col("forecast").alias("model_forecast"),
        F.col("naive").cast("double").alias("naive_forecast"),
        F.abs(F.col("actual") - F.col("forecast")).alias("model_abs_error"),
        F.abs(F.col("actual") - F.col("naive").cast("double")).alias("naive_abs_error"))
    stored = config.write_table(rows, f"{out}/forecast")
    summary = ops.forecast_errors(
        stored.select("order_month", "actual", F.col("model_forecast").alias("forecast")),
        stored.select("order_month", "actual", F.col("naive_forecast").alias("forecast")))
    summary.write.parquet(f"{out}/forecast_errors")
    return stored


SALES_FORECAST_SQL = q.with_clean_lines(*_FIT_CTES) + """
SELECT order_month, actual, forecast AS model_forecast, CAST(naive AS DOUBLE) AS naive_forecast,
       abs(actual - forecast) AS model_abs_error, abs(actual - CAST(naive AS DOUBLE)) AS naive_abs_error
FROM fc
"""


def sales_outlook(spark: SparkSession, data_dir: str, months: int = 6, out_dir: str | None = None) -> DataFrame:
    """Forecast the months after the last observed one, and store the forecasts with a status.

    The regression uses every observed month. A too-short series gives no rows and the status too_short.
    """
    out = out_dir or config.new_run_dir(spark, "sales_outlook")
    stored = config.write_table(ops.outlook(_features(spark, data_dir), months), f"{out}/outlook")
    stored.agg(F.when(F.count("*") > 0, "ok").otherwise("too_short").alias("status")).write.parquet(f"{out}/status")
    return stored


SALES_OUTLOOK_SQL = q.with_clean_lines(*_LAGS_CTES, "split AS (SELECT *, FALSE AS is_test FROM lags)", *_FIT_CTES[3:6]) + """
SELECT step, CAST(last_month + to_months(step) AS DATE) AS order_month, s AS forecast, naive AS naive_forecast
FROM (
  WITH RECURSIVE ahead AS (
    SELECT 0 AS step, CAST(sales AS DOUBLE) AS s, CAST(lag_1 AS DOUBLE) AS l1, CAST(lag_2 AS DOUBLE) AS l2,
           sales AS naive, order_month AS last_month
    FROM lags WHERE order_month = (SELECT max(order_month) FROM lags)
    UNION ALL
    SELECT step + 1, intercept + b1 * s + b2 * l1 + b3 * l2, s, l1, naive, last_month FROM ahead, coef WHERE step < 6)
  SELECT * FROM ahead WHERE step > 0)
"""


def regional_sales_forecast(spark: SparkSession, data_dir: str,
                            test_months: int = ops.TEST_MONTHS) -> DataFrame:
    """Per region, the last ``test_months`` observed months forecast from their actual lags by
    a three-lag regression fitted on that region's earlier months, next to the naive forecast.
    Regions with too short a history give no rows."""
    monthly = sales.monthly_sales_by_region(orders.load_clean_lines(spark, data_dir))
    feats = ops.lag_features(monthly, keys=("region",))
    fc = ops.forecast(feats, keys=("region",), test_months=test_months)
    return fc.select(
        "region", "order_month", "actual", F.col("forecast").alias("model_forecast"),
        F.col("naive").cast("double").alias("naive_forecast"),
        F.abs(F.col("actual") - F.col("forecast")).alias("model_abs_error"),
        F.abs(F.col("actual") - F.col("naive").cast("double")).alias("naive_abs_error"))


def _regional_fit_sql() -> str:
    x = ("CAST(lag_1 AS DOUBLE)", "CAST(lag_2 AS DOUBLE)", "CAST(lag_3 AS DOUBLE)")
    y = "CAST(sales AS DOUBLE)"
    names = {"a": (0, 0), "b": (0, 1), "c": (0, 2), "d": (1, 1), "e": (1, 2), "f": (2, 2)}
    covs = ", ".join(f"covar_pop({x[i]}, {x[j]}) AS {n}" for n, (i, j) in names.items())
    covy = ", ".join(f"covar_pop({x[i]}, {y}) AS {n}" for i, n in enumerate(("p", "r", "t")))
    return q.with_clean_lines(f"""lags AS (
  SELECT * FROM (
    SELECT region, order_month, sales, lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2,
           lag(sales, 3) OVER w AS lag_3
    FROM (SELECT region, order_month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
          FROM clean_lines WHERE region IS NOT NULL GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY region ORDER BY order_month))
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL)""", f"""split AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY order_month DESC) <= {ops.TEST_MONTHS} AS is_test
  FROM lags)""", f"""st AS (
  SELECT region, count(*) AS n, avg({y}) AS my, avg({x[0]}) AS m0, avg({x[1]}) AS m1, avg({x[2]}) AS m2,
         {covs}, {covy}
  FROM split WHERE NOT is_test GROUP BY region)""", _FIT_CTES[4].replace("FROM st)", "FROM st)"),
        """coef AS (
  SELECT region, n, d1 / det AS b1, d2 / det AS b2, d3 / det AS b3,
         my - (d1 / det * m0 + d2 / det * m1 + d3 / det * m2) AS intercept
  FROM dets WHERE n > 3 AND det <> 0)""") + """
SELECT s.region, s.order_month, CAST(s.sales AS DOUBLE) AS actual,
       c.intercept + c.b1 * CAST(s.lag_1 AS DOUBLE) + c.b2 * CAST(s.lag_2 AS DOUBLE)
         + c.b3 * CAST(s.lag_3 AS DOUBLE) AS model_forecast,
       CAST(s.lag_1 AS DOUBLE) AS naive_forecast,
       abs(CAST(s.sales AS DOUBLE) - (c.intercept + c.b1 * CAST(s.lag_1 AS DOUBLE) + c.b2 * CAST(s.lag_2 AS DOUBLE)
         + c.b3 * CAST(s.lag_3 AS DOUBLE))) AS model_abs_error,
       abs(CAST(s.sales AS DOUBLE) - CAST(s.lag_1 AS DOUBLE)) AS naive_abs_error
FROM split s JOIN coef c USING (region) WHERE s.is_test
"""


REGIONAL_SALES_FORECAST_SQL = _regional_fit_sql()


def regional_forecast_errors(spark: SparkSession, data_dir: str,
                             test_months: int = ops.TEST_MONTHS) -> DataFrame:
    """Per region with sales, the forecast errors of ``regional_sales_forecast`` and whether the
    regression beats the naive forecast; too_short for a region whose history is too short."""
    monthly = sales.monthly_sales_by_region(orders.load_clean_lines(spark, data_dir))
    fc = ops.forecast(ops.lag_features(monthly, keys=("region",)), keys=("region",),
                      test_months=test_months)
    regions = monthly.select("region").distinct()
    return ops.series_errors(fc, regions, ["region"])


REGIONAL_FORECAST_ERRORS_SQL = (
    "WITH fc AS (" + REGIONAL_SALES_FORECAST_SQL + "), " + q.with_clean_lines()[len("WITH "):] +
    """, regions AS (SELECT DISTINCT region FROM clean_lines WHERE region IS NOT NULL),
e AS (SELECT region, count(*) AS months, avg(model_abs_error) AS model_mae,
             avg(naive_abs_error) AS naive_mae FROM fc GROUP BY 1)
SELECT r.region, CASE WHEN e.months > 0 THEN 'ok' ELSE 'too_short' END AS status,
       CAST(e.months AS INTEGER) AS months_used, e.model_mae, e.naive_mae,
       e.model_mae < e.naive_mae AS model_beats_naive
FROM regions r LEFT JOIN e USING (region)
""")
