"""Keep the clean headline table current from headlines read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import config, schemas
from ledgerlens.sources import headlines as heads
from ledgerlens.streaming.common import feed_path, read_feed, run_to_end, state_on_disk


def headline_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Clean each arriving headline and drop repeats by headline ID in streaming state.

    There is no watermark: a headline arriving days late is still new to the state and kept, and
    a repeat is dropped however late it comes. The state holds one key per headline ID (kept in
    the state store on disk, not memory-bound). The Parquet file sink commits each batch exactly
    once, so a restart from the checkpoint neither loses nor repeats rows.
    """
    raw = read_feed(spark, source, schemas.HEADLINES, files_per_batch)
    clean = heads.clean_headline_rows(raw).dropDuplicates(["headline_id"])
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start(table_path)


def read_headline_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table, one row per headline ID."""
    return heads.one_per_headline(spark.read.schema(schemas.HEADLINES).parquet(table_path))


def stream_headline_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                           table_path: str | None = None, checkpoint: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Consume all available headlines into the clean headline table and return it."""
    run = config.new_run_dir(spark, "stream_headline_ingest")
    table_path = table_path or f"{run}/headlines"
    q = headline_stream(spark, source or feed_path(data_dir, "headlines"), table_path,
                        checkpoint or f"{run}/checkpoint", files_per_batch)
    run_to_end(q)
    return read_headline_table(spark, table_path)
