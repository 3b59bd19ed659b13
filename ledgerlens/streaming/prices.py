"""Keep the price history current from the bar feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import config, schemas
from ledgerlens.sources import prices as src
from ledgerlens.streaming.common import feed_path, read_feed, run_to_end


def price_history_stream(spark: SparkSession, source: str, tickers: DataFrame, history_path: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start the stream: each micro-batch's bars get their exchange-local trading day, the
    latest fetch per (ticker, trade_date) within the batch is appended to the history log, and
    the log is merged on read. A replayed batch appends rows already present, which the merge
    absorbs, so a restart neither loses nor double-counts bars; bars weeks late simply merge.
    Bars of tickers that ``tickers`` lacks are set aside, and the next start with a directory that lists
    them adds them."""
    bars = read_feed(spark, source, schemas.PRICE_BARS, files_per_batch)
    zones = tickers.select("ticker", "exchange_tz").cache()
    src.take_up_listed(spark, zones, history_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = src.with_trade_date(batch, zones)
        src.append_to_history(src.latest_bars(dated), history_path)
        src.set_aside_unlisted(batch, zones, history_path)

    writer = bars.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_price_history(spark: SparkSession, data_dir: str, source: str | None = None,
                         history_path: str | None = None, checkpoint: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Consume all available bars into the price history and return the merged table.

    Restarting with the same ``history_path`` and ``checkpoint`` resumes where it stopped.
    """
    run = config.new_run_dir(spark, "stream_price_history")
    tickers = config.read_table(spark, data_dir, "tickers")
    history_path = history_path or f"{run}/price_history"
    q = price_history_stream(spark, source or feed_path(data_dir, "price_bars"), tickers,
                             history_path, checkpoint or f"{run}/checkpoint", files_per_batch)
    run_to_end(q)
    return src.read_history(spark, history_path)
