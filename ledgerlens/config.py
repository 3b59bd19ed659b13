"""Session-level settings: where jobs write their tables and how tables are read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir`` (the cluster names a shared, durable folder
    there). Only a local session without that setting gets a fresh private folder, so unit
    runs work out of the box; on a cluster an unset value is an error rather than a silent
    machine-local path that executors could not see.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the storage root, for one job run's outputs."""
    return os.path.join(storage_root(spark), "ledgerlens", job, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference, columns in a fixed order)."""
    schema = schemas.RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it.

    Reading back cuts the lineage, so later steps of a job start from stored files, and a lost
    executor never forces the upstream plan to be recomputed.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
