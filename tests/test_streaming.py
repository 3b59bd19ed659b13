"""Streaming jobs: fed in several micro-batches, stopped and restarted, they end with the same
table as the batch jobs, with nothing lost or counted twice."""

from __future__ import annotations

import glob
import os
import shutil


from ledgerlens import config
from ledgerlens.operators import responses as resp_ops
from ledgerlens.sources import headlines as heads
from ledgerlens.sources import prices as src
from ledgerlens.streaming import headlines as sh
from ledgerlens.streaming import prices as sp
from ledgerlens.streaming import responses as sr
from ledgerlens.streaming.common import run_to_end
from tests.helpers import scratch


def _split_into_files(spark, data_dir: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, repeating some rows in a later file (a re-delivery)."""
    folder = scratch()
    df = config.read_table(spark, data_dir, name)
    df.unionByName(df.limit(20)).repartition(parts).write.parquet(f"{folder}/parts")
    return sorted(glob.glob(f"{folder}/parts/*.parquet"))


def _deliver(files: list[str], feed: str) -> None:
    os.makedirs(feed, exist_ok=True)
    for f in files:
        shutil.copy(f, feed)


def test_price_history_stream_survives_restart(spark, sf001):
    files = _split_into_files(spark, sf001, "price_bars", 5)
    root = scratch()
    feed, hist, cp = f"{root}/feed", f"{root}/history", f"{root}/checkpoint"
    tickers = config.read_table(spark, sf001, "tickers")
    _deliver(files[:2], feed)
    run_to_end(sp.price_history_stream(spark, feed, tickers, hist, cp, files_per_batch=1))
    _deliver(files[2:], feed)
    run_to_end(sp.price_history_stream(spark, feed, tickers, hist, cp, files_per_batch=1))
    got = sorted(src.read_history(spark, hist).collect())
    want = sorted(src.normalize_bars(config.read_table(spark, sf001, "price_bars"), tickers).collect())
    assert got == want
    # Replaying everything from scratch into the same history changes nothing.
    run_to_end(sp.price_history_stream(spark, feed, tickers, hist, f"{root}/checkpoint2", files_per_batch=2))
    assert sorted(src.read_history(spark, hist).collect()) == want


def test_headline_stream_keeps_late_rows_once(spark, sf001):
    files = _split_into_files(spark, sf001, "headlines", 4)
    root = scratch()
    feed, table, cp = f"{root}/feed", f"{root}/table", f"{root}/checkpoint"
    _deliver(files[:1], feed)
    run_to_end(sh.headline_stream(spark, feed, table, cp, files_per_batch=1))
    _deliver(files[1:], feed)
    run_to_end(sh.headline_stream(spark, feed, table, cp, files_per_batch=1))
    got = sorted(sh.read_headline_table(spark, table).collect())
    want = sorted(heads.clean_headlines(config.read_table(spark, sf001, "headlines")).collect())
    assert got == want
    raw_rows = spark.read.parquet(table).count()
    assert raw_rows == len(want)


def test_response_stream_matches_batch_status(spark, sf001):
    files = _split_into_files(spark, sf001, "model_responses", 3)
    root = scratch()
    feed, store, cp = f"{root}/feed", f"{root}/store", f"{root}/checkpoint"
    _deliver(files[:2], feed)
    run_to_end(sr.response_stream(spark, feed, store, cp, files_per_batch=1))
    _deliver(files[2:], feed)
    run_to_end(sr.response_stream(spark, feed, store, cp, files_per_batch=1))
    got = sorted(sr.read_status(spark, store).collect())
    want = sorted(resp_ops.reply_status(config.read_table(spark, sf001, "model_responses")).collect())
    assert got == want
    assert {r.reason for r in got} <= {None, "not_json", "no_usable_items"}


def test_replayed_reply_batches_change_nothing(spark, sf001):
    root = scratch()
    feed, store = f"{root}/feed", f"{root}/store"
    _deliver(_split_into_files(spark, sf001, "model_responses", 1), feed)
    tables = ("status", "insights", "minutes", "action_items", "sentiment", "bullets", "quarantine")
    run_to_end(sr.response_stream(spark, feed, store, f"{root}/first"))
    before = {t: sr.read_output(spark, store, t).count() for t in tables}
    run_to_end(sr.response_stream(spark, feed, store, f"{root}/lost"))  # the checkpoint is gone: the batch runs again
    assert {t: sr.read_output(spark, store, t).count() for t in tables} == before
    assert before["insights"] > 0


def test_bars_of_a_ticker_listed_later_are_not_lost(spark, sf0001):
    root = scratch()
    bars, tickers = config.read_table(spark, sf0001, "price_bars"), config.read_table(spark, sf0001, "tickers")
    bars.write.parquet(f"{root}/feed")
    late = tickers.agg({"ticker": "max"}).first()[0]
    for directory in (tickers.filter(tickers.ticker != late), tickers, tickers):
        run_to_end(sp.price_history_stream(spark, f"{root}/feed", directory, f"{root}/history", f"{root}/checkpoint"))
    assert sorted(src.read_history(spark, f"{root}/history").collect()) == sorted(src.normalize_bars(bars, tickers).collect())
    log = spark.read.parquet(f"{root}/history")
    assert log.count() == log.distinct().count()
