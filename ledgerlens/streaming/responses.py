"""Validate model replies as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config, schemas
from ledgerlens.operators import responses as ops
from ledgerlens.streaming.common import feed_path, read_feed, run_to_end, state_on_disk


def response_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Drop repeated replies by response ID in streaming state, then per micro-batch write the
    status of each reply, the extracted rows of usable ones and the raw text of rejected ones.

    A batch may run again after a crash. Each attempt marks its rows and is listed in ``attempts`` once all
    of them are written, and ``read_output`` takes one listed attempt per batch.
    """
    replies = read_feed(spark, source, schemas.MODEL_RESPONSES, files_per_batch) \
        .dropDuplicates(["response_id"])

    def validate(batch: DataFrame, batch_id: int) -> None:
        marks = {"micro_batch": F.lit(batch_id), "attempt": F.lit(uuid.uuid4().hex)}
        batch = ops.with_exact_json(batch).persist()
        status = ops.reply_status(batch)
        rejected = status.filter(F.col("status") == "rejected").select("response_id", "reason")
        outputs = {
            "status": status,
            "insights": ops.extract_insights(batch),
            "minutes": ops.extract_minutes(batch),
            "action_items": ops.extract_action_items(batch),
            "sentiment": ops.extract_sentiment(batch),
            "bullets": ops.extract_digest(batch),
            "quarantine": batch.join(rejected, "response_id").select("response_id", "task", "raw_json", "reason"),
        }
        for name, rows in outputs.items():
            rows.withColumns(marks).write.mode("append").parquet(f"{store}/{name}")
        spark.range(1).select(*[value.alias(name) for name, value in marks.items()]) \
            .write.mode("append").parquet(f"{store}/attempts")
        batch.unpersist()

    writer = replies.writeStream.foreachBatch(validate).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def read_output(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One output table of the store, with the rows of each batch once."""
    complete = spark.read.parquet(f"{store}/attempts").groupBy("micro_batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{store}/{name}").join(complete, ["micro_batch", "attempt"]).drop("micro_batch", "attempt")


def read_status(spark: SparkSession, store: str) -> DataFrame:
    """One status row per response ID from the store."""
    s = read_output(spark, store, "status")
    one = s.groupBy("response_id").agg(F.min(F.struct("task", "status", "reason")).alias("s"))
    return one.select("response_id", "s.task", "s.status", "s.reason")


def stream_response_validation(spark: SparkSession, data_dir: str, source: str | None = None,
                               store: str | None = None, checkpoint: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Validate all available replies and return each reply's task, status and reason."""
    run = config.new_run_dir(spark, "stream_response_validation")
    store = store or f"{run}/store"
    q = response_stream(spark, source or feed_path(data_dir, "model_responses"), store,
                        checkpoint or f"{run}/checkpoint", files_per_batch)
    run_to_end(q)
    return read_status(spark, store)
