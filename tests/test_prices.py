"""Price operators on small series built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import prices as ops
from ledgerlens.sources import prices as src
from tests.helpers import one, prices_frame, scratch


def test_short_series_kpis(spark):
    p = prices_frame(spark, [100, 110, 99, 110, 104.5])
    k = one(ops.stock_indicators(p, days=182))
    assert k.daily_change == pytest.approx(-5.5)
    assert k.daily_change_pct == pytest.approx(-5.0)
    assert k.period_change_pct == pytest.approx(4.5)
    assert k.volatility_pct == pytest.approx(168.7783, abs=1e-4)
    assert k.trend == "insufficient"
    peak = one(ops.peak_close(p, since=dt.date(2024, 1, 1)))
    assert peak.peak_date == dt.date(2024, 1, 2)
    assert ops.trailing_period(p, 2).count() == 3


def test_long_series_moving_averages_and_features(spark):
    p = prices_frame(spark, range(100, 200))
    ma = {r.trade_date: r for r in ops.moving_averages(p).collect()}
    days = sorted(ma)
    assert ma[days[18]].ma20 is None and ma[days[19]].ma20 == pytest.approx(109.5)
    assert ma[days[48]].ma50 is None and ma[days[49]].ma50 == pytest.approx(124.5)
    assert ma[days[-1]].ma20 == pytest.approx(189.5) and ma[days[-1]].ma50 == pytest.approx(174.5)
    assert one(ops.stock_indicators(p)).trend == "up"
    feats = ops.direction_features(p)
    assert feats.count() == 51
    split = ev.chronological_split(feats, ["ticker"], "trade_date")
    test = split.filter("is_test")
    assert (split.count() - test.count(), test.count()) == (41, 10)
    assert one(test.agg(F.avg("label")))[0] == pytest.approx(0.9)
    train_max = one(split.filter(~F.col("is_test")).agg(F.max("trade_date")))[0]
    test_min = one(test.agg(F.min("trade_date")))[0]
    assert train_max < test_min


def test_single_close(spark):
    p = prices_frame(spark, [100])
    k = one(ops.stock_indicators(p))
    assert k.daily_change is None and k.volatility_pct is None
    assert k.period_change_pct == 0.0
    s = one(ops.period_summary(p))
    assert s.direction == "down"


def test_zero_base_gives_null_not_infinity(spark):
    p = prices_frame(spark, [0, 10, 12])
    r = {x.trade_date: x.daily_return for x in ops.daily_returns(p).collect()}
    assert r[dt.date(2024, 1, 2)] is None
    assert one(ops.total_growth(p)).growth_pct is None


def test_next_day_label_last_day(spark):
    p = prices_frame(spark, [1, 2, 1, 3])
    labels = [r.label for r in ops.next_day_label(p).orderBy("trade_date").collect()]
    assert labels == [1, 0, 1, 0]
    assert ops.next_day_label(p, drop_unlabelled=True).count() == 3


def test_trailing_period_uses_each_tickers_own_end(spark):
    a = prices_frame(spark, range(10), "A")
    b = prices_frame(spark, range(5), "B")
    cut = ops.trailing_period(a.unionByName(b), 2)
    got = {t: n for t, n in cut.groupBy("ticker").count().collect()}
    assert got == {"A": 3, "B": 3}


def test_latest_fetch_wins_and_reloading_changes_nothing(spark):
    # Invented bars for the test: one trading day fetched twice with a restated close, copies,
    # and a NaN close on a later day.
    t0, t1 = dt.datetime(2025, 1, 2, 5), dt.datetime(2025, 1, 3, 5)
    f0, f1 = dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 9)
    def row(bt, close, fetched):
        return ("AB", bt, 1.0, 2.0, 0.5, close, 10, 0.0, 0.0, fetched)

    bars = spark.createDataFrame([row(t0, 10.0, f0), row(t0, 11.0, f1), row(t0, 10.0, f0),
                                  row(t1, float("nan"), f0)], src.schemas.PRICE_BARS)
    tickers = spark.createDataFrame([("AB", "X", "XNYS", "America/New_York", "USD", "S", dt.date(2020, 1, 1))],
                                    src.schemas.TICKERS)
    path = f"{spark.sparkContext.getCheckpointDir()}/history-case"
    src.append_to_history(src.normalize_bars(bars, tickers), path)
    first = sorted(src.read_history(spark, path).collect())
    src.append_to_history(src.normalize_bars(bars, tickers), path)
    again = sorted(src.read_history(spark, path).collect())
    assert first == again
    by_day = {r.trade_date: r for r in first}
    assert by_day[dt.date(2025, 1, 2)].close == 11.0
    assert by_day[dt.date(2025, 1, 3)].close is None
    assert src.closes(src.read_history(spark, path)).count() == 1


def test_tokyo_bar_belongs_to_next_utc_day(spark):
    bars = spark.createDataFrame(
        [("TK", dt.datetime(2025, 1, 5, 15, 0), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, dt.datetime(2025, 1, 7))],
        src.schemas.PRICE_BARS)
    tickers = spark.createDataFrame([("TK", "Y", "XTKS", "Asia/Tokyo", "JPY", "S", dt.date(2020, 1, 1))],
                                    src.schemas.TICKERS)
    assert one(src.normalize_bars(bars, tickers)).trade_date == dt.date(2025, 1, 6)


def test_compaction_keeps_the_history_and_reads_fewer_files(spark, sf0001):
    path = f"{scratch()}/history"
    tickers = spark.read.parquet(f"{sf0001}/tickers.parquet")
    prices = src.normalize_bars(spark.read.parquet(f"{sf0001}/price_bars.parquet"), tickers).cache()
    for part in range(6):
        src.append_to_history(prices.filter(F.pmod(F.hash("trade_date"), F.lit(6)) == part), path)
    before = src.read_history(spark, path)
    expected = sorted(before.collect())
    src.compact_history(spark, path)
    after = src.read_history(spark, path)
    assert sorted(after.collect()) == expected == sorted(before.collect())  # a reader that began earlier is not disturbed
    assert not any(f"{path}/" in x for x in after.inputFiles()) and len(after.inputFiles()) < len(before.inputFiles())

    restated = prices.limit(1).withColumns({"close": F.lit(1.5), "fetched_at": F.col("fetched_at") + F.expr("interval 1 day")})
    src.append_to_history(restated, path)
    later = src.read_history(spark, path)
    assert len([x for x in later.inputFiles() if f"{path}/" in x]) <= 2  # the new rows, and an empty part at most
    src.compact_history(spark, path)
    latest = src.read_history(spark, path)
    assert sorted(latest.collect()) == sorted(later.collect())
    assert latest.filter("close = 1.5").count() == 1 and latest.count() == len(expected)
