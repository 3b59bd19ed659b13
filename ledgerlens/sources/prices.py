"""Daily price bars as a feed delivers them, and the stored price history built from them.

A feed re-sends bars (identical repeats, later re-fetches with restated closes, bars weeks
late). The history keeps one row per ticker and exchange-local trading day: the bar with the
latest ``fetched_at``. It is stored as an append-only Parquet log of normalised bars and merged
on read; because the merge keeps the latest fetch per key, appending the same bars twice, or
batches in any order, gives the same table, and nothing is ever overwritten or deleted.

``compact_history`` stores the merged table as a new version beside the log, with the names of the log files that it
covers. Readers take the newest version and the log files that came later.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.dates import local_date

PRICE_FIELDS = ("open", "high", "low", "close")
# Order in which a winning bar is chosen: latest fetch first, then the remaining fields, so
# the choice never depends on file order.
_PICK_ORDER = ("fetched_at", "bar_time", "open", "high", "low", "close", "volume", "dividends",
               "stock_splits")


_VERSIONS = "version string, covers array<string>"


def with_trade_date(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars of listed tickers with their trading day, the exchange-local date of ``bar_time``.

    Bars of tickers missing from ``tickers`` are dropped.
    """
    zones = tickers.select("ticker", "exchange_tz")
    joined = bars.join(zones, "ticker")
    return joined.withColumn("trade_date", local_date(F.col("bar_time"), F.col("exchange_tz"))) \
        .drop("exchange_tz")


def latest_bars(dated: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the latest fetch, NaN prices as null.

    ``max`` of a struct led by ``fetched_at`` picks the winner in a partial+final aggregate, so
    repeated downloads collapse map-side before the shuffle on (ticker, trade_date).
    """
    pick = F.max(F.struct(*[F.col(c) for c in _PICK_ORDER])).alias("b")
    won = dated.groupBy("ticker", "trade_date").agg(pick)
    cols = []
    for c in schemas.PRICE_COLUMNS[2:]:
        v = F.col(f"b.{c}")
        if c in PRICE_FIELDS or c == "dividends":
            v = F.nanvl(v, F.lit(None).cast("double"))
        cols.append(v.alias(c))
    return won.select("ticker", "trade_date", *cols)


def normalize_bars(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Raw bars -> price rows: trading day in the exchange's zone, latest fetch wins."""
    return latest_bars(with_trade_date(bars, tickers))


def append_to_history(prices: DataFrame, history_path: str) -> None:
    """Append normalised price rows to the history log at ``history_path``."""
    prices.select(*schemas.PRICE_COLUMNS).write.mode("append").parquet(history_path)


def _history_files(spark: SparkSession, history_path: str) -> tuple[list[str], list[str]]:
    """The Parquet paths that hold the whole history, and the names of all log files that they cover."""
    log = [os.path.basename(x) for x in spark.read.schema(schemas.PRICE_HISTORY).parquet(history_path).inputFiles()]
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{history_path}_versions")
    except AnalysisException:
        return [history_path], log
    newest = versions.orderBy(F.col("version").desc()).first()
    if newest is None:
        return [history_path], log
    later = set(log).difference(newest.covers)
    return [f"{history_path}_merged/{newest.version}", *(f"{history_path}/{x}" for x in sorted(later))], log


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    log = spark.read.schema(schemas.PRICE_HISTORY).parquet(*paths)
    pick = F.max(F.struct(*[F.col(c) for c in ("fetched_at",) + schemas.PRICE_COLUMNS[2:-1]]))
    won = log.groupBy("ticker", "trade_date").agg(pick.alias("b"))
    return won.select("ticker", "trade_date",
                      *[F.col(f"b.{c}").alias(c) for c in schemas.PRICE_COLUMNS[2:]])


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The merged price history: the latest fetch per (ticker, trade_date) across the log."""
    return _merged(spark, _history_files(spark, history_path)[0])


def compact_history(spark: SparkSession, history_path: str) -> None:
    """Store the merged history as a new version, so that later reads don't merge the whole log again.

    Run it now and then beside loads and readers. A version counts once its row in the list of versions is written,
    which is the last step: readers see the old version or the new one, and bars that are loaded meanwhile are
    not in the version's list of files, so they are read from the log. Older versions and covered log files stay.
    """
    paths, log = _history_files(spark, history_path)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    _merged(spark, paths).write.parquet(f"{history_path}_merged/{version}")
    spark.createDataFrame([(version, log)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{history_path}_versions")


def set_aside_unlisted(bars: DataFrame, tickers: DataFrame, history_path: str) -> None:
    """Keep bars of tickers that the directory doesn't list (yet) beside the history."""
    bars.join(tickers, "ticker", "left_anti").write.mode("append").parquet(f"{history_path}_unlisted")


def take_up_listed(spark: SparkSession, tickers: DataFrame, history_path: str) -> None:
    """Add bars that were set aside to the history if their ticker is listed by now.

    Days that the history already has from the same download are left out, so repeating this adds nothing.
    """
    try:
        waiting = spark.read.schema(schemas.PRICE_BARS).parquet(f"{history_path}_unlisted")
    except AnalysisException:
        return
    known = normalize_bars(waiting, tickers)
    try:
        stored = spark.read.schema(schemas.PRICE_HISTORY).parquet(history_path)
        known = known.join(stored, ["ticker", "trade_date", "fetched_at"], "left_anti")
    except AnalysisException:
        pass  # nothing has been stored yet
    append_to_history(known, history_path)


def closes(prices: DataFrame) -> DataFrame:
    """Price rows with a close; every price operator reads only these."""
    return prices.filter(F.col("close").isNotNull())


def price_feed_audit(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker in the feed: rows, trading days, identical repeats, restated days, missing
    and zero closes, and whether the ticker is unknown.

    Bars of unknown tickers have no time zone; their day is taken in UTC so they still count.
    Three aggregation levels (identical rows, days, ticker) each shrink the data before the
    next shuffle.
    """
    zones = tickers.select("ticker", F.col("exchange_tz"), F.lit(True).alias("known"))
    joined = bars.join(zones, "ticker", how="left")
    dated = joined.withColumn(
        "trade_date", local_date(F.col("bar_time"), F.coalesce(F.col("exchange_tz"), F.lit("UTC"))))
    cols = [c for c in bars.columns]
    identical = dated.groupBy(*cols, "trade_date", "known").agg(F.count(F.lit(1)).alias("copies"))
    bad_close = F.col("close").isNull() | F.isnan(F.col("close"))
    per_day = identical.groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_distinct(F.when(~bad_close, F.col("close"))).alias("closes"),
        F.sum(F.when(bad_close, F.col("copies")).otherwise(0)).alias("nan_closes"),
        F.sum(F.when(F.col("close") == 0, F.col("copies")).otherwise(0)).alias("zero_closes"),
        F.max("known").alias("known"),
    )
    return per_day.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.sum("repeats").cast("bigint").alias("identical_repeats"),
        F.count_if(F.col("closes") > 1).cast("bigint").alias("restated_bars"),
        F.sum("nan_closes").cast("bigint").alias("nan_closes"),
        F.sum("zero_closes").cast("bigint").alias("zero_closes"),
        F.max("known").isNull().alias("unknown_ticker"),
    )

