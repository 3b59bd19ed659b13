"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="ledgerlens-case-", dir=os.environ.get("TMPDIR", "/tmp"))


def prices_frame(spark: SparkSession, closes, ticker: str = "T", start=dt.date(2024, 1, 1)) -> DataFrame:
    rows = [(ticker, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def one(df: DataFrame):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]
