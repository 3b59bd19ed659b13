"""News headlines and meeting notes as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_or_null, trim_ws

HEADLINE_COLUMNS = ("headline_id", "batch_id", "pos", "company", "headline", "source",
                    "published_at", "ingested_at")


def clean_headline_rows(raw: DataFrame) -> DataFrame:
    """Trim headline and company (an empty company becomes null) and drop blank headlines.

    Row-wise only, so it serves both the batch load and each streaming micro-batch.
    """
    return raw.select(
        "headline_id", "batch_id", "pos", trim_or_null(F.col("company")).alias("company"),
        trim_ws(F.col("headline")).alias("headline"), "source", "published_at", "ingested_at",
    ).filter(F.col("headline") != "")


def one_per_headline(rows: DataFrame) -> DataFrame:
    """One row per headline ID. Repeats are copies; the smallest row is kept so the choice is
    deterministic, and ``min`` of a struct combines map-side before the shuffle."""
    rest = list(HEADLINE_COLUMNS[1:])
    picked = rows.groupBy("headline_id").agg(F.min(F.struct(*rest)).alias("h"))
    return picked.select("headline_id", *[F.col(f"h.{c}").alias(c) for c in rest])


def clean_headlines(raw: DataFrame) -> DataFrame:
    """The clean headline table: one row per headline ID, late arrivals included."""
    return one_per_headline(clean_headline_rows(raw))


def distinct_notes(notes: DataFrame) -> DataFrame:
    """One row per meeting ID (rows sharing an ID are copies) with a ``blank`` flag."""
    one = notes.groupBy("meeting_id").agg(F.min(F.struct("team", "held_at", "notes")).alias("n"))
    return one.select("meeting_id", "n.team", "n.held_at", "n.notes",
                      (trim_ws(F.col("n.notes")) == "").alias("blank"))
