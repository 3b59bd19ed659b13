"""The operators as jobs over the tables of a data folder, each with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_run_dir, table_path
from ledgerlens.llm.automata import remove_repeated_passages
from ledgerlens.llm.decontaminate import count_benchmark_words
from ledgerlens.llm.infilling import make_infilling, restore_texts
from ledgerlens.llm.language import learn_and_predict
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.near_copies import near_copy_groups
from ledgerlens.llm.ngram_join import similar_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.pieces import tokenizer_file
from ledgerlens.llm.quality import judge_quality
from ledgerlens.llm.suffixes import remove_repeated_spans
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.warc import read_archives, write_archives
from ledgerlens.llm.whitening import whiten, whole_steps


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by fixed minimums and as outliers of their language and source."""
    return judge_quality(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in two bits at most."""
    return near_copy_groups(_table(spark, data_dir, "documents"), shingle=3, radius=2)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def _left_over(text: Column) -> Column:
    """Checksum of a text's words, joined by single spaces."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.btrim(words, F.lit(" ")).cast("binary"), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 words or more of an earlier one, by suffix automata."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _left_over(F.col("text")).alias("kept_sha256"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 words or more of an earlier one, by sorted suffixes."""
    cut = remove_repeated_spans(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _left_over(F.col("text")).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte-level BPE tokens of each document, and whether they are over 512."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), length=2048)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, with repeated content stored once, and list the records read back."""
    path = new_run_dir(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    return read_archives(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language as predicted from its text, with a quarter of the documents held out."""
    return learn_and_predict(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that also stand in a benchmark item, as ten-word windows."""
    items = F.coalesce("items", F.array())
    return count_benchmark_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 uncorrelated components of every embedding, in steps of 1/64. A deviation beyond a long's range is null."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("steps"))
    return whiten(vectors, components=16).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have at least 85 % of their distinct four-word shingles in common."""
    return similar_groups(_table(spark, data_dir, "documents"), shingle=4, percent=85)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as checksums, with those of the texts rebuilt from them."""
    checksum = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return restore_texts(make_infilling(_table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", checksum("output").alias("output_sha256"), checksum("text").alias("restored_sha256"))
