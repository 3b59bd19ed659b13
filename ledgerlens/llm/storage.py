"""Tables that one operator stores for itself while it runs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import new_run_dir, storage_root, write_table


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a table to the shared folder and returns it read back.

    The tables cut lineage and survive lost executors. They lie in a new folder of this run, which
    is removed at the end of the block, so what leaves the block must be stored elsewhere, as by
    ``kept``.
    """
    root = new_run_dir(spark, job)
    count = iter(range(1_000_000))
    try:
        yield lambda df: write_table(df, os.path.join(root, str(next(count))))
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def kept(df: DataFrame) -> DataFrame:
    """Compute a small result now and keep it in the shared checkpoint folder."""
    storage_root(df.sparkSession)
    return df.checkpoint()
