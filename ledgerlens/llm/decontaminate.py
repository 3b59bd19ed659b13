"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import kept, scratch_tables
from ledgerlens.llm.words import LOWER, NOT_ALNUM, Words, runs, span_hashes, split_words, window_hashes, within_text

WINDOW = 10
#: Distinct benchmark windows that are sent to all tasks at a time. More of them take more passes over the documents.
BLOCK = 200_000
_BITS = 22

def _lower_words(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALNUM, LOWER)


def _phrase(words: Words, first: int, count: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first : first + count], words.ends[first : first + count]))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct ``phrase`` of ``window`` consecutive words of an item, with its number of words
    (``size``), a hash of them (``code``) and the item (``item``, as text).

    An item of fewer words is one shorter phrase; items without words or without an ``item_id`` have none.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                words = _lower_words(run.column("text"))
                codes = span_hashes(words.data, words.starts, words.ends)
                rows = []
                for item, a, b in zip(run.column("item").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
                    size = min(window, b - a)
                    for at, code in enumerate(window_hashes(codes[a:b], size).view(np.int64).tolist() if size else ()):
                        rows.append((item, size, code, _phrase(words, a + at, size)))
                if rows:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["item", "size", "code", "phrase"])

    types = [pa.string(), pa.int32(), pa.int64(), pa.binary()]
    return benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null").mapInArrow(
        work, "item string, size int, code long, phrase binary").distinct()


class _Lookup(NamedTuple):
    """Windows of one size: a filter over the top bits of their hashes, then the phrases by hash."""

    size: int
    filled: np.ndarray
    phrases: dict[int, list[tuple[bytes, int]]]


def _lookups(rows: list) -> list[_Lookup]:
    found: dict[int, _Lookup] = {}
    for number, size, code, phrase in rows:
        lookup = found.setdefault(size, _Lookup(size, np.zeros(1 << _BITS, bool), {}))
        code %= 1 << 64
        lookup.filled[code >> (64 - _BITS)] = True
        lookup.phrases.setdefault(code, []).append((bytes(phrase), number))
    return list(found.values())


def _run_hits(words: Words, lookups: list[_Lookup]) -> Iterator[tuple[int, int, int]]:
    """First and last word (in the run) of every benchmark phrase, with its number."""
    codes = span_hashes(words.data, words.starts, words.ends)
    for size, filled, phrases in lookups:
        windows = window_hashes(codes, size)
        likely = np.flatnonzero(filled[windows >> np.uint64(64 - _BITS)] & within_text(words.first, size))
        for at, code in zip(likely.tolist(), windows[likely].tolist()):
            if code in phrases:
                phrase = _phrase(words, at, size)
                yield from ((at, at + size - 1, number) for known, number in phrases[code] if known == phrase)


#: Makes columns of a run of documents from its words and its hits, a list for each document.
Finish = Callable[[pa.RecordBatch, Words, list[list[dict]]], list[pa.Array]]


def _scan(docs: DataFrame, windows: DataFrame, finish: Finish, schema: T.StructType, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Find all windows in the documents and return what ``finish`` makes of them.

    ``windows`` are numbered phrases, each there once. They are sent to the tasks about ``BLOCK`` at a time, so what is sent is
    bounded however large the benchmark is. The last pass also finishes, in the same Python workers.
    """
    spark = docs.sparkSession
    earlier = "_".join(["hits", *docs.columns])  # a name that no column has
    docs = docs.withColumn(earlier, F.array().cast("array<struct<first:int,last:int,phrase:long>>"))
    text_at = docs.columns.index("text")

    def scanned(docs: DataFrame, shared: Broadcast, finish: Finish, schema: T.StructType) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run in runs(batch, text_at):
                    hits, words = run.column(earlier).to_pylist(), _lower_words(run.column(text_at))
                    for first, last, phrase in _run_hits(words, shared.value):
                        text = int(np.searchsorted(words.first, first, "right")) - 1
                        before = int(words.first[text])
                        hits[text].append({"first": first - before, "last": last - before, "phrase": phrase})
                    yield pa.record_batch(finish(run, words, hits), schema.names)

        return docs.mapInArrow(work, schema)

    blocks = max(1, -(-windows.count() // BLOCK))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).select("number", "size", "code", "phrase").collect()
        shared = spark.sparkContext.broadcast(_lookups(rows))
        if block < blocks - 1:
            docs = store(scanned(docs, shared, lambda run, _, hits: [*run.columns[:-1], pa.array(hits, run.schema.types[-1])], docs.schema))
    return scanned(docs, shared, finish, schema)


def _phrases(windows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each phrase once, however many items have it, with a ``number``."""
    return store(store(windows.select("size", "code", "phrase").distinct()).withColumn("number", F.monotonically_increasing_id()))


def _hit_words(hits: list[dict], total: int) -> np.ndarray:
    """Whether each of ``total`` words lies in a hit."""
    change = np.zeros(total + 1, np.int64)
    for hit in hits:
        change[hit["first"]] += 1
        change[hit["last"] + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def count_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count the words of each document that lie in a window of a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z as a-z. A null text has none.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        benchmark: ``item_id`` and ``text`` (see ``item_windows``).
        window: words per window.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (their ids, sorted as text; null if there are none).
        Items are looked up once for all documents that have the same windows.
    """

    def finish(run: pa.RecordBatch, words: Words, hits: list[list[dict]]) -> list[pa.Array]:
        totals = np.diff(words.first).tolist()
        n_hit = [int(_hit_words(h, n).sum()) if h else 0 for h, n in zip(hits, totals)]
        phrases = [sorted({x["phrase"] for x in h}) for h in hits]
        return [run.column("doc_id"), pa.array(totals, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(phrases, pa.list_(pa.int64()))]

    with scratch_tables(docs.sparkSession, "decontaminate") as store:
        windows = store(item_windows(benchmark, window))
        phrases = _phrases(windows, store)
        schema = T.StructType.fromDDL("doc_id long, n_words long, n_hit long, phrases array<long>")
        counted = store(_scan(docs.select(F.col("doc_id").cast("long"), "text"), phrases, finish, schema, store))
        together = counted.where("n_hit > 0").select("phrases").distinct()
        items = store(together.select("phrases", F.explode("phrases").alias("number"))
                      .join(phrases, "number").join(windows.select("size", "phrase", "item"), ["size", "phrase"])
                      .groupBy("phrases").agg(F.sort_array(F.collect_set("item")).alias("items")))
        return kept(counted.where("n_hit > 0").join(items, "phrases").select("doc_id", "n_words", "n_hit", "items").union(
            counted.where("n_hit = 0").select("doc_id", "n_words", "n_hit", F.lit(None))))


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of the documents: all from a passage's first to its last word.

    Rows and other columns stay as they are, and so does every text without a passage. The arguments are those of ``count_benchmark_words``.
    """
    names = docs.columns

    def finish(run: pa.RecordBatch, words: Words, hits: list[list[dict]]) -> list[pa.Array]:
        text_at = names.index("text")
        texts = run.column(text_at).to_pylist()
        for row, found in enumerate(hits):
            if found:
                at = slice(words.first[row], words.first[row + 1])
                starts, ends = words.starts[at] - words.offsets[row], words.ends[at] - words.offsets[row]
                edges = np.flatnonzero(np.diff(_hit_words(found, len(starts)), prepend=False, append=False))
                whole, parts, kept_to = texts[row].encode(), [], 0
                for first, after in edges.reshape(-1, 2).tolist():
                    parts.append(whole[kept_to : starts[first]])
                    kept_to = int(ends[after - 1])
                texts[row] = b"".join([*parts, whole[kept_to:]]).decode()
        columns = run.columns[: len(names)]
        columns[text_at] = pa.array(texts, run.schema.field(text_at).type)
        return columns

    with scratch_tables(docs.sparkSession, "decontaminate") as store:
        phrases = _phrases(store(item_windows(benchmark, window)), store)
        return _scan(docs, phrases, finish, docs.schema, kept)
