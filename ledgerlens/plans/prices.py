"""Price jobs: loading the history from the bar feed, indicators, the stock view and the
rule-based direction evaluation.

All jobs derive prices the same way: bars of listed tickers, trading day in the exchange's own
time zone, the latest fetch per (ticker, trade_date), NaN prices as null, rows without a close
ignored. Parameters default to every ticker in the data, so work grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import direction
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import prices as ops
from ledgerlens.operators import stock_facts as sf
from ledgerlens.sources import prices as src


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.read_table(spark, data_dir, "price_bars")


def _tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.read_table(spark, data_dir, "tickers")


# Session setting naming a stored price history (as written by ``load_price_history`` or the
# price stream). When set, price jobs read it instead of merging the raw feed on every run.
HISTORY_SETTING = "ledgerlens.prices.history_table"


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with a close: from the stored history named in the session, else merged from
    the raw feed in ``data_dir``."""
    stored = spark.conf.get(HISTORY_SETTING, None)
    if stored:
        return src.closes(src.read_history(spark, stored))
    return src.closes(src.normalize_bars(_bars(spark, data_dir), _tickers(spark, data_dir)))


def _first_tickers(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    """The first ``n`` listed symbols in ascending order (a bounded read of the directory)."""
    rows = _tickers(spark, data_dir).select("ticker").orderBy("ticker").limit(n).collect()
    return [r[0] for r in rows]


# Equivalent SQL for the shared price basis: the history (latest fetch per trading day) and the
# price rows with a close.
_PICK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "fetched_at", "bar_time", "open", "high", "low", "close", "volume", "dividends", "stock_splits"))


def _nan(c: str) -> str:
    # NaN is the value that is neither finite nor infinite.
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"


HISTORY_CTES = f"""dated AS (
  SELECT b.*, CAST(timezone(t.exchange_tz, b.bar_time) AS DATE) AS trade_date
  FROM price_bars b JOIN tickers t ON t.ticker = b.ticker),
history AS (
  SELECT ticker, trade_date, {_nan('open')}, {_nan('high')}, {_nan('low')}, {_nan('close')},
         volume, {_nan('dividends')}, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {_PICK}) AS pick_no
        FROM dated) WHERE pick_no = 1),
prices AS (SELECT * FROM history WHERE close IS NOT NULL)"""


def with_prices(*ctes: str) -> str:
    return "WITH " + ",\n".join((HISTORY_CTES,) + ctes) + "\n"


_W = """WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
  w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
  w50 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""
_MA = """CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50"""


# ---------------------------------------------------------------- loading and auditing

def load_price_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Merge the downloaded bars into the stored price history and return the merged table.

    ``history_path`` names an existing history to upsert into; by default a new one is made.
    A later fetch replaces an earlier one; loading the same bars again changes nothing.
    """
    path = history_path or f"{config.new_run_dir(spark, 'load_price_history')}/price_history"
    src.append_to_history(src.normalize_bars(_bars(spark, data_dir), _tickers(spark, data_dir)), path)
    return src.read_history(spark, path)


LOAD_PRICE_HISTORY_SQL = with_prices() + "SELECT * FROM history"


def compact_price_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Store the merged price history as a new version, so that later reads don't merge all loads again.

    Returns the history, which is the same before and after. Without ``history_path``, one is loaded first.
    """
    path = history_path or f"{config.new_run_dir(spark, 'compact_price_history')}/price_history"
    if history_path is None:
        load_price_history(spark, data_dir, path)
    src.compact_history(spark, path)
    return src.read_history(spark, path)


def price_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker in the feed: repeats, restated closes, missing and zero closes, unknown."""
    return src.price_feed_audit(_bars(spark, data_dir), _tickers(spark, data_dir))


PRICE_FEED_AUDIT_SQL = """
WITH dated AS (
  SELECT b.*, CAST(timezone(coalesce(t.exchange_tz, 'UTC'), b.bar_time) AS DATE) AS trade_date,
         t.ticker IS NOT NULL AS known
  FROM price_bars b LEFT JOIN tickers t ON t.ticker = b.ticker),
ident AS (SELECT ticker, bar_time, open, high, low, close, volume, dividends, stock_splits,
                 fetched_at, trade_date, known, count(*) AS copies
          FROM dated GROUP BY ALL),
per_day AS (
  SELECT ticker, trade_date, sum(copies) AS n, sum(copies - 1) AS repeats,
         count(DISTINCT close) FILTER (WHERE isfinite(close) OR isinf(close)) AS closes,
         coalesce(sum(copies) FILTER (WHERE NOT coalesce(isfinite(close) OR isinf(close), false)), 0)
           AS nan_closes,
         coalesce(sum(copies) FILTER (WHERE close = 0), 0) AS zero_closes, bool_or(known) AS known
  FROM ident GROUP BY 1, 2)
SELECT ticker, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS bars,
       CAST(sum(repeats) AS BIGINT) AS identical_repeats,
       count(*) FILTER (WHERE closes > 1) AS restated_bars,
       CAST(sum(nan_closes) AS BIGINT) AS nan_closes, CAST(sum(zero_closes) AS BIGINT) AS zero_closes,
       NOT bool_or(known) AS unknown_ticker
FROM per_day GROUP BY 1
"""


# ---------------------------------------------------------------- selections

def price_history(spark: SparkSession, data_dir: str, tickers=None, period: str | None = "1y",
                  start=None, as_of=None) -> DataFrame:
    """Stored closes of the chosen tickers (default all) over a preset period or from a date."""
    return ops.price_history(_prices(spark, data_dir), tickers, period, start, as_of) \
        .select("ticker", "trade_date", "close")


PRICE_HISTORY_SQL = with_prices() + """
SELECT ticker, trade_date, close FROM prices
WHERE trade_date >= CAST((SELECT max(trade_date) FROM prices) - INTERVAL 12 MONTH AS DATE)
  AND trade_date <= (SELECT max(trade_date) FROM prices)
"""


def trailing_period(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Each ticker's closes within ``days`` calendar days of its own last trade date."""
    return ops.trailing_period(_prices(spark, data_dir), days).select("ticker", "trade_date", "close")


TRAILING_PERIOD_SQL = with_prices() + f"""
SELECT ticker, trade_date, close FROM (
  SELECT *, max(trade_date) OVER (PARTITION BY ticker) - {ops.DEFAULT_DAYS} AS period_start FROM prices)
WHERE trade_date >= period_start
"""


def close_matrix(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    """Two tickers' closes by date (default: the first two listed symbols)."""
    a, b = list(tickers) if tickers is not None else _first_tickers(spark, data_dir, 2)
    return ops.close_matrix(_prices(spark, data_dir), a, b)


CLOSE_MATRIX_SQL = with_prices("""pair AS (
  SELECT min(ticker) AS a, max(ticker) AS b FROM (SELECT ticker FROM tickers ORDER BY ticker LIMIT 2))""") + """
SELECT trade_date, max(close) FILTER (WHERE ticker = a) AS close_a,
       max(close) FILTER (WHERE ticker = b) AS close_b
FROM prices, pair WHERE ticker IN (a, b) GROUP BY 1
"""


# ---------------------------------------------------------------- indicators

def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row trailing means of every ticker's close over its full history."""
    return ops.moving_averages(_prices(spark, data_dir).select("ticker", "trade_date", "close"))


MOVING_AVERAGES_SQL = with_prices() + f"SELECT ticker, trade_date, close, {_MA} FROM prices {_W}"


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_returns(_prices(spark, data_dir).select("ticker", "trade_date", "close"))


DAILY_RETURNS_SQL = with_prices() + f"""
SELECT ticker, trade_date, close, close / nullif(lag(close) OVER w, 0) - 1 AS daily_return
FROM prices {_W}
"""


def rebased_returns(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    return ops.rebased_returns(_prices(spark, data_dir), days).select("ticker", "trade_date", "rebased_pct")


REBASED_RETURNS_SQL = with_prices() + f"""
SELECT ticker, trade_date,
       (close / nullif(first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 100
         AS rebased_pct
FROM (SELECT *, max(trade_date) OVER (PARTITION BY ticker) - {ops.DEFAULT_DAYS} AS s FROM prices)
WHERE trade_date >= s
"""

KPI_COLUMNS = ("ticker", "last_date", "close", "daily_change", "daily_change_pct",
               "period_change", "period_change_pct", "ma20", "ma50")


def stock_kpis(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Per ticker as of its last day: close, daily and period change, moving averages."""
    return ops.stock_indicators(_prices(spark, data_dir), days).select(*KPI_COLUMNS)


def _indicator_sql(days: int = ops.DEFAULT_DAYS) -> str:
    return with_prices(f"""r AS (
  SELECT ticker, trade_date, close, {_MA}, lag(close) OVER w AS prev_close,
         lag(trade_date) OVER w AS prev_date,
         max(trade_date) OVER (PARTITION BY ticker) - {days} AS period_start
  FROM prices {_W})""", """r2 AS (
  SELECT *, trade_date >= period_start AS in_period,
         CASE WHEN trade_date >= period_start AND prev_date >= period_start
              THEN close / nullif(prev_close, 0) - 1 END AS period_return FROM r)""", """last AS (
  SELECT * FROM r2 QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1)""",
                       """first AS (
  SELECT ticker, close AS first_close FROM r2 WHERE in_period
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date) = 1)""", """vol AS (
  SELECT ticker, count(period_return) AS returns_used, stddev_samp(period_return) AS sd
  FROM r2 GROUP BY 1)""", """ind AS (
  SELECT l.ticker, l.trade_date AS last_date, l.close, l.close - l.prev_close AS daily_change,
         (l.close - l.prev_close) / nullif(l.prev_close, 0) * 100 AS daily_change_pct,
         l.close - f.first_close AS period_change,
         (l.close - f.first_close) / nullif(f.first_close, 0) * 100 AS period_change_pct,
         l.ma20, l.ma50, v.returns_used,
         CASE WHEN v.returns_used >= 2 THEN v.sd * sqrt(252) * 100 END AS volatility_pct,
         CASE WHEN l.ma20 IS NULL OR l.ma50 IS NULL THEN 'insufficient'
              WHEN l.close > l.ma20 AND l.ma20 > l.ma50 THEN 'up'
              WHEN l.close < l.ma20 AND l.ma20 < l.ma50 THEN 'down'
              WHEN l.ma20 > l.ma50 THEN 'up_unconfirmed' ELSE 'unclear' END AS trend
  FROM last l JOIN first f USING (ticker) JOIN vol v USING (ticker))""")


INDICATORS_SQL = _indicator_sql()
STOCK_KPIS_SQL = INDICATORS_SQL + f"SELECT {', '.join(KPI_COLUMNS)} FROM ind"


def annualized_volatility(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Sample deviation of returns inside each ticker's trailing period, x sqrt(252) x 100."""
    return ops.stock_indicators(_prices(spark, data_dir), days) \
        .select("ticker", "returns_used", "volatility_pct")


ANNUALIZED_VOLATILITY_SQL = INDICATORS_SQL + \
    "SELECT ticker, CAST(returns_used AS BIGINT) AS returns_used, volatility_pct FROM ind"


def ma_trend(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Each ticker's trend from its latest close and moving averages."""
    return ops.stock_indicators(_prices(spark, data_dir), days) \
        .select("ticker", "close", "ma20", "ma50", "trend")


MA_TREND_SQL = INDICATORS_SQL + "SELECT ticker, close, ma20, ma50, trend FROM ind"


def period_summary(spark: SparkSession, data_dir: str, tickers=None, period: str = "1y") -> DataFrame:
    """First and last close, change, range, direction and a sentence per ticker and period."""
    history = ops.price_history(_prices(spark, data_dir), tickers, period)
    return ops.period_summary(history)


def peak_close(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Highest close of each ticker since a date (default: 1 January of the latest year)."""
    return ops.peak_close(_prices(spark, data_dir), since)


PEAK_CLOSE_SQL = with_prices() + """
SELECT ticker, max(close) AS peak_close, arg_min(trade_date, (-close, trade_date)) AS peak_date
FROM prices WHERE trade_date >= make_date(year((SELECT max(trade_date) FROM prices)), 1, 1)
GROUP BY 1
"""


def total_growth(spark: SparkSession, data_dir: str, tickers=None, period: str = "1y") -> DataFrame:
    """Growth from first to last close per ticker over the period, one decimal."""
    return ops.total_growth(ops.price_history(_prices(spark, data_dir), tickers, period))


def stock_dashboard(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS,
                    out_dir: str | None = None) -> DataFrame:
    """The stock view for every ticker: price, changes, volatility, moving averages, trend.

    Writes the per-ticker indicator table and returns it.
    """
    out = out_dir or config.new_run_dir(spark, "stock_dashboard")
    board = sf.dashboard_rows(_prices(spark, data_dir), _tickers(spark, data_dir), days)
    return config.write_table(board, f"{out}/stock_indicators").select(*sf.DASHBOARD_COLUMNS)


STOCK_DASHBOARD_SQL = INDICATORS_SQL + """
SELECT ind.ticker, t.company, last_date, close, daily_change, daily_change_pct, period_change,
       period_change_pct, volatility_pct, ma20, ma50, trend
FROM ind JOIN tickers t USING (ticker)
"""


def stock_facts(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Eight formatted facts per ticker for a stock insight request."""
    board = sf.dashboard_rows(_prices(spark, data_dir), _tickers(spark, data_dir), days)
    return sf.stock_facts(board)


def compare_stocks(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Side-by-side indicators for each pair of consecutive listed symbols."""
    board = sf.dashboard_rows(_prices(spark, data_dir), _tickers(spark, data_dir), days)
    pairs = sf.consecutive_pairs(_tickers(spark, data_dir))
    return sf.compare_stocks(board, pairs)


COMPARE_STOCKS_SQL = INDICATORS_SQL.replace("WITH ", "WITH pairs AS (SELECT ticker AS ticker_a, "
    "lead(ticker) OVER (ORDER BY ticker) AS ticker_b FROM tickers),\n", 1) + """
SELECT p.ticker_a, p.ticker_b, a.close AS close_a, b.close AS close_b,
       a.daily_change_pct AS daily_change_pct_a, b.daily_change_pct AS daily_change_pct_b,
       a.period_change_pct AS period_change_pct_a, b.period_change_pct AS period_change_pct_b,
       a.volatility_pct AS volatility_pct_a, b.volatility_pct AS volatility_pct_b,
       a.trend AS trend_a, b.trend AS trend_b
FROM pairs p JOIN ind a ON a.ticker = p.ticker_a JOIN ind b ON b.ticker = p.ticker_b
WHERE p.ticker_a <> p.ticker_b
"""


# ---------------------------------------------------------------- direction (rule evaluation)

def next_day_label(spark: SparkSession, data_dir: str, drop_unlabelled: bool = False) -> DataFrame:
    """1 when the next close is strictly higher, else 0, per ticker and day."""
    return ops.next_day_label(_prices(spark, data_dir), drop_unlabelled) \
        .select("ticker", "trade_date", "label")


NEXT_DAY_LABEL_SQL = with_prices() + """
SELECT ticker, trade_date, CAST(coalesce(lead(close) OVER w > close, false) AS INTEGER) AS label
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""


def direction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, its 5- and 10-day means, the MA cross and the next-day label per ticker-day."""
    return ops.direction_features(_prices(spark, data_dir))


DIRECTION_FEATURES_CTES = (f"""fb AS (
  SELECT ticker, trade_date, close, close / nullif(lag(close) OVER w, 0) - 1 AS daily_return, {_MA},
         CAST(coalesce(lead(close) OVER w > close, false) AS INTEGER) AS label
  FROM prices {_W})""", """ff AS (
  SELECT ticker, trade_date, daily_return,
         CASE WHEN count(daily_return) OVER w5 = 5 THEN avg(daily_return) OVER w5 END AS ret_mean_5,
         CASE WHEN count(daily_return) OVER w10 = 10 THEN avg(daily_return) OVER w10 END AS ret_mean_10,
         ma20, ma50, label
  FROM fb WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
                 w10 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))""",
                           """features AS (
  SELECT ticker, trade_date, daily_return, ret_mean_5, ret_mean_10,
         CAST(ma20 > ma50 AS INTEGER) AS ma_cross, label FROM ff
  WHERE daily_return IS NOT NULL AND ret_mean_5 IS NOT NULL AND ret_mean_10 IS NOT NULL
    AND ma20 IS NOT NULL AND ma50 IS NOT NULL)""", """split AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC)
              <= least(greatest(floor(count(*) OVER (PARTITION BY ticker) * 0.2), 10),
                       count(*) OVER (PARTITION BY ticker)) AS is_test
  FROM features)""", """rule AS (
  SELECT ticker, label, CAST(daily_return < 0 AS INTEGER) AS prediction FROM split WHERE is_test)""",
                           """m AS (
  SELECT ticker, count(*) AS test_rows, avg(CAST(label = prediction AS INTEGER)) AS accuracy,
         avg(CAST(label AS DOUBLE)) AS up_share,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM rule GROUP BY 1)""")

DIRECTION_FEATURES_SQL = with_prices(*DIRECTION_FEATURES_CTES[:3]) + "SELECT * FROM features"


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                        minimum: int = 10) -> DataFrame:
    """Marks each ticker's latest feature rows as test rows."""
    feats = ops.direction_features(_prices(spark, data_dir))
    return ev.chronological_split(feats, ["ticker"], "trade_date", fraction, minimum) \
        .select("ticker", "trade_date", "is_test")


CHRONOLOGICAL_SPLIT_SQL = with_prices(*DIRECTION_FEATURES_CTES[:4]) + \
    "SELECT ticker, trade_date, is_test FROM split"


def rule_predictions(prices: DataFrame) -> DataFrame:
    """Test rows of the chronological split with a rule prediction: down today -> up tomorrow."""
    feats = ops.direction_features(prices)
    split = ev.chronological_split(feats, ["ticker"], "trade_date")
    return split.filter("is_test").withColumn(
        "prediction", (F.col("daily_return") < 0).cast("int"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: share of test days the rule predicts correctly."""
    return ev.accuracy(rule_predictions(_prices(spark, data_dir)), ["ticker"])


_RULE = with_prices(*DIRECTION_FEATURES_CTES)
PREDICTION_ACCURACY_SQL = _RULE + "SELECT ticker, test_rows, accuracy FROM m"


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: the rule's accuracy against majority-class and coin-flip baselines."""
    return ev.baseline_comparison(rule_predictions(_prices(spark, data_dir)), ["ticker"])


BASELINE_COMPARISON_SQL = _RULE + """
SELECT ticker, accuracy, up_share, greatest(up_share, 1 - up_share) AS majority_accuracy,
       CAST(0.5 AS DOUBLE) AS coin_flip, accuracy > greatest(up_share, 1 - up_share) AS beats_majority,
       accuracy > 0.5 AS beats_coin_flip
FROM m
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: the four (actual, predicted) cells of the rule, zeros included."""
    return ev.confusion_matrix(rule_predictions(_prices(spark, data_dir)), ["ticker"])


CONFUSION_MATRIX_SQL = _RULE + """
SELECT ticker, actual, predicted, n FROM (
  SELECT ticker, 0 AS actual, 0 AS predicted, tn AS n FROM m UNION ALL
  SELECT ticker, 0, 1, fp FROM m UNION ALL SELECT ticker, 1, 0, fn FROM m UNION ALL
  SELECT ticker, 1, 1, tp FROM m)
"""


def prediction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven formatted facts per ticker about the rule's test results."""
    summary = ev.evaluation_summary(rule_predictions(_prices(spark, data_dir)), ["ticker"])
    return sf.prediction_facts(summary)


def _pct_text(x: str) -> str:
    return f"format('{{:.1f}}%', ({x}) * 100)"


PREDICTION_FACTS_SQL = _RULE + f"""
SELECT ticker, CAST(pos AS INTEGER) AS pos, label, value FROM (
  SELECT ticker, 1 AS pos, 'ticker' AS label, ticker AS value FROM m UNION ALL
  SELECT ticker, 2, 'test_rows', CAST(test_rows AS VARCHAR) FROM m UNION ALL
  SELECT ticker, 3, 'accuracy', {_pct_text('accuracy')} FROM m UNION ALL
  SELECT ticker, 4, 'majority_accuracy', {_pct_text('greatest(up_share, 1 - up_share)')} FROM m UNION ALL
  SELECT ticker, 5, 'coin_flip', '50.0%' FROM m UNION ALL
  SELECT ticker, 6, 'beats_majority',
         CASE WHEN accuracy > greatest(up_share, 1 - up_share) THEN 'Yes' ELSE 'No' END FROM m UNION ALL
  SELECT ticker, 7, 'beats_coin_flip', CASE WHEN accuracy > 0.5 THEN 'Yes' ELSE 'No' END FROM m UNION ALL
  SELECT ticker, 8, 'tn', CAST(tn AS VARCHAR) FROM m UNION ALL
  SELECT ticker, 9, 'fp', CAST(fp AS VARCHAR) FROM m UNION ALL
  SELECT ticker, 10, 'fn', CAST(fn AS VARCHAR) FROM m UNION ALL
  SELECT ticker, 11, 'tp', CAST(tp AS VARCHAR) FROM m)
"""


def _money2(x: str) -> str:
    return (f"CASE WHEN {x} < 0 THEN '-$' || format('{{:,.2f}}', abs({x})) "
            f"ELSE '$' || format('{{:,.2f}}', {x}) END")


STOCK_FACTS_SQL = INDICATORS_SQL + f"""
SELECT ticker, CAST(pos AS INTEGER) AS pos, label, value FROM (
  SELECT ticker, 1 AS pos, 'ticker' AS label, ticker AS value FROM ind UNION ALL
  SELECT ticker, 2, 'price', {_money2('close')} FROM ind UNION ALL
  SELECT ticker, 3, 'daily_change_pct', coalesce(format('{{:+.1f}}%', daily_change_pct), 'N/A') FROM ind UNION ALL
  SELECT ticker, 4, 'period_change_pct', coalesce(format('{{:+.1f}}%', period_change_pct), 'N/A') FROM ind UNION ALL
  SELECT ticker, 5, 'volatility', coalesce(format('{{:.1f}}%', volatility_pct), 'N/A') FROM ind UNION ALL
  SELECT ticker, 6, 'ma20', coalesce({_money2('ma20')}, '{sf.NO_HISTORY}') FROM ind UNION ALL
  SELECT ticker, 7, 'ma50', coalesce({_money2('ma50')}, '{sf.NO_HISTORY}') FROM ind UNION ALL
  SELECT ticker, 8, 'trend', trend FROM ind)
"""


def direction_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker with prices: a 200-tree forest against majority and coin-flip baselines on the
    chronologically held-out days, with the confusion counts; too_short when nothing trains."""
    prices = _prices(spark, data_dir)
    feats = ops.direction_features(prices)
    split = ev.chronological_split(feats, ["ticker"], "trade_date")
    sizes = split.groupBy("ticker").agg(
        F.count_if(~F.col("is_test")).cast("bigint").alias("train_rows"),
        F.count_if(F.col("is_test")).cast("bigint").alias("test_rows"))
    preds = direction.forest_predictions(split, config.new_run_dir(spark, "direction_experiment"))
    summary = ev.evaluation_summary(preds, ["ticker"]).drop("test_rows", "coin_flip")
    listed = prices.select("ticker").distinct()
    out = listed.join(sizes, "ticker", "left").join(summary, "ticker", "left")
    ok = F.coalesce(F.col("train_rows"), F.lit(0)) > 0
    model_cols = ("up_share", "accuracy", "majority_accuracy", "beats_majority", "beats_coin_flip",
                  "tn", "fp", "fn", "tp")
    return out.select(
        "ticker", F.when(ok, "ok").otherwise("too_short").alias("status"),
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        *[F.when(ok, F.col(c)).alias(c) for c in model_cols])


def market_direction_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per ticker, how well one forest that learned from all tickers together predicts the held-out days, against the baselines.

    Writes the same measures over all test rows together (``overall``), with ``status`` too_short if nothing can be learned.
    """
    out = out_dir or config.new_run_dir(spark, "market_direction_experiment")
    rows = config.write_table(ops.direction_features(_prices(spark, data_dir)), f"{out}/rows")
    preds = config.write_table(direction.market_predictions(ev.common_date_split(rows, "trade_date")), f"{out}/predictions")
    status = F.when(F.col("test_rows") > 0, "ok").otherwise("too_short").alias("status")
    ev.evaluation_summary(preds).drop("coin_flip").select(status, "*").write.parquet(f"{out}/overall")
    return ev.evaluation_summary(preds, ["ticker"]).drop("coin_flip")


_YEAR_HISTORY = """hist AS (
  SELECT ticker, trade_date, close FROM prices
  WHERE trade_date >= CAST((SELECT max(trade_date) FROM prices) - INTERVAL 12 MONTH AS DATE)
    AND trade_date <= (SELECT max(trade_date) FROM prices))""", """fl AS (
  SELECT ticker, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
         max(close) AS high_close, min(close) AS low_close FROM hist GROUP BY 1)"""

TOTAL_GROWTH_SQL = with_prices(*_YEAR_HISTORY) + \
    "SELECT ticker, round_even((last_close / nullif(first_close, 0) - 1) * 100, 1) AS growth_pct FROM fl"

PERIOD_SUMMARY_SQL = with_prices(*_YEAR_HISTORY) + """
SELECT ticker, first_close, last_close, change_pct, high_close, low_close, direction,
       ticker || ' moved ' || direction || ' over the period, closing at ' || format('{:,.2f}', last_close)
         || ' (' || coalesce(replace(format('{:,.2f}', change_pct), ',', '') || '%', 'no change figure')
         || ' from the first close).' AS summary
FROM (SELECT *, (last_close / nullif(first_close, 0) - 1) * 100 AS change_pct,
             CASE WHEN (last_close / nullif(first_close, 0) - 1) * 100 > 0 THEN 'up' ELSE 'down' END AS direction
      FROM fl)
"""
