"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_run_dir, table_path, write_table
from ledgerlens.llm.automata import remove_repeated_passages
from ledgerlens.llm.decontaminate import remove_benchmark_words
from ledgerlens.llm.near_copies import near_copy_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.pieces import tokenizer_file
from ledgerlens.llm.quality import judge_quality

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give every row a ``doc_id`` of its own, since the stages tell documents apart by it.

    Rows without an id get new ones above the largest. Of rows with the same id, one keeps it and the others get
    new ones too: copies among them then go with the near copies, and different documents stay.
    """
    root = new_run_dir(spark, "ids")
    unclear = write_table(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("id")),
                          os.path.join(root, "unclear"))
    if unclear.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    rows = write_table(docs.join(unclear, same, "left_semi").withColumn("_row", F.monotonically_increasing_id()), os.path.join(root, "rows"))
    keepers = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_keeps"))
    above = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    numbered = rows.join(keepers, "_row", "left").withColumn("doc_id", F.when(F.col("_keeps"), F.col("doc_id")).otherwise(F.col("_row") + above))
    return docs.join(unclear, same, "left_anti").unionByName(numbered.drop("_row", "_keeps"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = with_own_ids(spark, docs)
    rejected = judge_quality(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = near_copy_groups(docs, shingle=3, radius=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters brought up to date."""
    return changed.selectExpr(*["char_length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns]).to(docs.schema)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has too."""
    return _as_documents(remove_repeated_passages(docs), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in a benchmark item."""
    return _as_documents(remove_benchmark_words(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=2048)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is stored and read again by the next."""
    root = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), os.path.join(root, str(number)))
    return docs
