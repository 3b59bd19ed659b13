"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def feed_path(data_dir: str, name: str) -> str:
    """A path pattern the file stream source accepts for table ``name``.

    The stream source lists folders; a one-character class turns the table path into a glob, so
    a table stored as a single file is read as well as one stored as a folder of files.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_feed(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB, so it may outgrow the executors' memory.

    A stream that resumes from a checkpoint stays with the store that it began with.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
