"""Price indicators for many tickers at once.

Every per-ticker series is ordered by ``trade_date`` in a window partitioned by ticker, so one
exchange on ``ticker`` serves the moving averages, lags, trailing cuts and the per-ticker
aggregate that follows (the aggregate reuses the window's partitioning). A ticker's series is
bounded by its trading days, never by feed volume: repeats are merged before any window runs.
A day is a row, not a calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def series() -> Window:
    """Each ticker's rows in trade-date order."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def whole_series() -> Window:
    """All of a ticker's rows, unordered."""
    return Window.partitionBy("ticker")


# Trailing periods offered by the stock view, in calendar days.
PERIOD_DAYS = (30, 91, 182, 365, 730)
DEFAULT_DAYS = 182
# Preset download periods, in calendar months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24}
TRADING_DAYS_PER_YEAR = 252


def trailing_mean(c: str, n: int, w: Window | None = None) -> Column:
    """Mean of this row and the n - 1 before it; null unless all n values exist."""
    frame = (w or series()).rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def simple_return(cur: Column, prev: Column) -> Column:
    """cur / prev - 1; null without a previous value or when it is 0."""
    return F.try_divide(cur, prev) - F.lit(1.0)


def moving_averages(prices: DataFrame, windows: Sequence[int] = (20, 50)) -> DataFrame:
    """Trailing means of ``close`` over ``windows`` rows, null until the series is long enough."""
    out = prices
    for n in windows:
        out = out.withColumn(f"ma{n}", trailing_mean("close", n))
    return out


def daily_returns(prices: DataFrame) -> DataFrame:
    """close / previous row's close - 1 (null on the first row and at a zero previous close)."""
    return prices.withColumn("daily_return",
                             simple_return(F.col("close"), F.lag("close").over(series())))


def window_start(days: int | Column) -> Column:
    """First date of the trailing period ending on the ticker's own last trade date."""
    return F.date_sub(F.max("trade_date").over(whole_series()), days)


def trailing_period(prices: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows on or after each ticker's own last trade date minus ``days`` calendar days."""
    return prices.withColumn("_from", window_start(days)) \
        .filter(F.col("trade_date") >= F.col("_from")).drop("_from")


def rebased_returns(prices: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Percent change since the first close of each ticker's trailing period."""
    cut = trailing_period(prices, days)
    first = F.first("close").over(series().rowsBetween(Window.unboundedPreceding, 0))
    return cut.withColumn("rebased_pct", simple_return(F.col("close"), first) * F.lit(100.0))


def close_matrix(prices: DataFrame, ticker_a: str, ticker_b: str) -> DataFrame:
    """Two tickers' closes side by side, one row per date on which either has a close."""
    two = prices.filter(F.col("ticker").isin(ticker_a, ticker_b))
    return two.groupBy("trade_date").agg(
        F.max(F.when(F.col("ticker") == ticker_a, F.col("close"))).alias("close_a"),
        F.max(F.when(F.col("ticker") == ticker_b, F.col("close"))).alias("close_b"),
    )


def price_history(prices: DataFrame, tickers: Sequence[str] | None = None, period: str | None = "1y",
                  start=None, as_of=None) -> DataFrame:
    """Closes of the chosen tickers over a preset period ending ``as_of`` or from ``start``.

    ``as_of`` defaults to the latest trade date in ``prices`` (a scalar subquery, so the whole
    selection stays one plan). ``tickers=None`` keeps every ticker.
    """
    sel = prices if tickers is None else prices.filter(F.col("ticker").isin(list(tickers)))
    end = F.lit(as_of) if as_of is not None else prices.agg(F.max("trade_date")).scalar()
    if start is not None:
        lo = F.lit(start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start)))
    else:
        lo = F.add_months(end, -PERIOD_MONTHS[period])
    return sel.filter((F.col("trade_date") >= lo) & (F.col("trade_date") <= end))


def indicator_rows(prices: DataFrame, days: int | Column = DEFAULT_DAYS) -> DataFrame:
    """Per-row inputs of the stock indicators, computed in one window pass.

    ma20/ma50 and the previous close use the full history; ``in_period`` marks the trailing
    period, and ``period_return`` is the return against the previous row only when that row is
    inside the period too, which is the return series the period's volatility uses.
    """
    start = window_start(days)
    prev_close = F.lag("close").over(series())
    prev_date = F.lag("trade_date").over(series())
    rows = prices.select(
        "ticker", "trade_date", "close",
        trailing_mean("close", 20).alias("ma20"),
        trailing_mean("close", 50).alias("ma50"),
        prev_close.alias("prev_close"),
        prev_date.alias("prev_date"),
        start.alias("period_start"),
    )
    in_period = F.col("trade_date") >= F.col("period_start")
    return rows.withColumn("in_period", in_period).withColumn(
        "period_return",
        F.when(in_period & (F.col("prev_date") >= F.col("period_start")),
               simple_return(F.col("close"), F.col("prev_close"))))


def stock_indicators(prices: DataFrame, days: int | Column = DEFAULT_DAYS) -> DataFrame:
    """One row per ticker as of its last trade date: close, daily and period change, moving
    averages, annualised volatility of returns inside the period, and the trend.

    ``days`` may be a column of ``prices`` that is the same on all rows of a ticker."""
    rows = indicator_rows(prices, days)
    last = F.max(F.struct("trade_date", "close", "prev_close", "ma20", "ma50")).alias("last")
    first = F.min(F.when(F.col("in_period"), F.struct("trade_date", "close"))).alias("first")
    agg = rows.groupBy("ticker").agg(
        last, first,
        F.count("period_return").alias("returns_used"),
        F.stddev_samp("period_return").alias("sd"),
    )
    close, prev, first_close = F.col("last.close"), F.col("last.prev_close"), F.col("first.close")
    daily = close - prev
    period = close - first_close
    out = agg.select(
        "ticker",
        F.col("last.trade_date").alias("last_date"),
        close.alias("close"),
        daily.alias("daily_change"),
        (F.try_divide(daily, prev) * F.lit(100.0)).alias("daily_change_pct"),
        period.alias("period_change"),
        (F.try_divide(period, first_close) * F.lit(100.0)).alias("period_change_pct"),
        F.col("last.ma20").alias("ma20"),
        F.col("last.ma50").alias("ma50"),
        F.col("returns_used").cast("bigint").alias("returns_used"),
        F.when(F.col("returns_used") >= 2,
               F.col("sd") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR))) * F.lit(100.0))
        .alias("volatility_pct"),
    )
    return out.withColumn("trend", ma_trend_expr(F.col("close"), F.col("ma20"), F.col("ma50")))


def ma_trend_expr(price: Column, ma20: Column, ma50: Column) -> Column:
    """First rule that applies: a missing average -> insufficient; price > ma20 > ma50 -> up;
    price < ma20 < ma50 -> down; ma20 > ma50 -> up_unconfirmed; otherwise unclear."""
    return (F.when(ma20.isNull() | ma50.isNull(), "insufficient")
            .when((price > ma20) & (ma20 > ma50), "up")
            .when((price < ma20) & (ma20 < ma50), "down")
            .when(ma20 > ma50, "up_unconfirmed")
            .otherwise("unclear"))


def period_summary(history: DataFrame) -> DataFrame:
    """Per ticker: first and last close, change, high and low close, direction and a sentence."""
    agg = history.groupBy("ticker").agg(
        F.min(F.struct("trade_date", "close")).alias("f"),
        F.max(F.struct("trade_date", "close")).alias("l"),
        F.max("close").alias("high_close"), F.min("close").alias("low_close"))
    change = simple_return(F.col("l.close"), F.col("f.close")) * F.lit(100.0)
    out = agg.select("ticker", F.col("f.close").alias("first_close"),
                     F.col("l.close").alias("last_close"), change.alias("change_pct"),
                     "high_close", "low_close")
    direction = F.when(F.col("change_pct") > 0, "up").otherwise("down")
    summary = F.concat(
        F.col("ticker"), F.lit(" moved "), direction, F.lit(" over the period, closing at "),
        F.format_number(F.col("last_close"), 2), F.lit(" ("),
        F.coalesce(F.concat(F.replace(F.format_number(F.col("change_pct"), 2), F.lit(","), F.lit("")),
                            F.lit("%")), F.lit("no change figure")),
        F.lit(" from the first close)."))
    return out.withColumn("direction", direction).withColumn("summary", summary)


def peak_close(prices: DataFrame, since=None) -> DataFrame:
    """Highest close of each ticker from ``since`` on and the earliest day it was reached.

    ``since`` defaults to 1 January of the year of the latest trade date.
    """
    if since is None:
        since_col = F.make_date(F.year(prices.agg(F.max("trade_date")).scalar()), F.lit(1), F.lit(1))
    else:
        since_col = F.lit(since if isinstance(since, dt.date) else dt.date.fromisoformat(str(since)))
    recent = prices.filter(F.col("trade_date") >= since_col)
    best = F.min(F.struct((-F.col("close")).alias("k"), F.col("trade_date"), F.col("close")))
    return recent.groupBy("ticker").agg(best.alias("p")) \
        .select("ticker", F.col("p.close").alias("peak_close"), F.col("p.trade_date").alias("peak_date"))


def total_growth(history: DataFrame) -> DataFrame:
    """(last close / first close - 1) x 100 per ticker, rounded half-even to one decimal."""
    agg = history.groupBy("ticker").agg(F.min(F.struct("trade_date", "close")).alias("f"),
                                        F.max(F.struct("trade_date", "close")).alias("l"))
    growth = simple_return(F.col("l.close"), F.col("f.close")) * F.lit(100.0)
    return agg.select("ticker", F.bround(growth, 1).alias("growth_pct"))


def next_day_label(prices: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """1 when the ticker's next close is strictly higher, else 0 (the last day gets 0)."""
    out = prices.withColumn("_next", F.lead("close").over(series())) \
        .withColumn("label", F.coalesce(F.col("_next") > F.col("close"), F.lit(False)).cast("int"))
    if drop_unlabelled:
        out = out.filter(F.col("_next").isNotNull())
    return out.drop("_next")


def direction_features(prices: DataFrame) -> DataFrame:
    """Return, its 5- and 10-row means, the MA cross flag and next-day label per ticker-day.

    Rows lacking any feature are dropped (at least a ticker's first 49 rows).
    """
    base = prices.select(
        "ticker", "trade_date", "close",
        simple_return(F.col("close"), F.lag("close").over(series())).alias("daily_return"),
        trailing_mean("close", 20).alias("ma20"),
        trailing_mean("close", 50).alias("ma50"),
        F.coalesce(F.lead("close").over(series()) > F.col("close"), F.lit(False)).cast("int").alias("label"),
    )
    feats = base.select(
        "ticker", "trade_date", "daily_return",
        trailing_mean("daily_return", 5).alias("ret_mean_5"),
        trailing_mean("daily_return", 10).alias("ret_mean_10"),
        "ma20", "ma50", "label",
    )
    kept = feats.dropna(subset=["daily_return", "ret_mean_5", "ret_mean_10", "ma20", "ma50"])
    return kept.select("ticker", "trade_date", "daily_return", "ret_mean_5", "ret_mean_10",
                       (F.col("ma20") > F.col("ma50")).cast("int").alias("ma_cross"), "label")


def next_returns(returns: DataFrame, days: DataFrame) -> DataFrame:
    """The return of each ticker's first trading day after a date.

    ``days`` has distinct ``ticker`` and ``day``. Both series are merged into one per ticker and read
    backwards, so no date is compared with every trading day. Without a later trading day, or
    where that day has no return, ``next_return`` is null.
    """
    later = Window.partitionBy("ticker").orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    traded = returns.select("ticker", F.col("trade_date").alias("day"), F.struct("daily_return").alias("traded"))
    merged = traded.unionByName(days.select("ticker", "day"), allowMissingColumns=True)
    found = merged.withColumn("next_return", F.last("traded", ignorenulls=True).over(later)["daily_return"])
    return found.filter(F.col("traded").isNull()).select("ticker", "day", "next_return")
