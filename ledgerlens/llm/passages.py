"""Find passages that documents share, without comparing documents pairwise.

A window is ``WINDOW`` consecutive words. Its anchor is the run of ``ANCHOR`` words in it with the smallest
hash, so equal windows have equal anchors wherever they stand. Consecutive windows with the same anchor form
a segment, about a third of whose words are new. Only segments whose anchor occurs in several documents can
repeat anything; just those are fetched as text and compared, and only with segments of the same anchor.

A common sentence can be the anchor of any number of segments. Those are compared only with the earliest
segments that have a window of theirs, so no group of segments grows with the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept, scratch_tables
from ledgerlens.llm.words import range_hashes, runs, span_hashes, split_words, window_hashes, within_text

WINDOW = 50
ANCHOR = 10
#: Segments that are compared in one go, about. An anchor with more of them is dealt out over several groups.
SEGMENTS_PER_GROUP = 1000

_KEYS = ["anchor", "content", "windows"]
RANGES = "array<struct<first:int,last:int>>"


def smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in each window of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        near, far = at[: len(at) - step], at[step:]
        at = np.where(values[far] < values[near], far, near)
        size += step
    return at


def segments(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut documents into segments: ``first`` word, number of ``windows``, place of the anchor (``lead``), and
    hashes of the anchor and of the whole segment's words (``content``). Shorter documents have none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                words = split_words(run.column("text"))
                codes = span_hashes(words.data, words.starts, words.ends)
                anchors = window_hashes(codes, ANCHOR)
                found = []
                for doc_id, a, b in zip(run.column("doc_id").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
                    if b - a >= window and doc_id is not None:
                        at = smallest_at(anchors[a : b - ANCHOR + 1], window - ANCHOR + 1)
                        first = np.flatnonzero(np.diff(at, prepend=-1))
                        windows = np.diff(first, append=len(at))
                        content = range_hashes(codes, a + first, a + first + windows + window - 1)
                        found.append((np.full(len(first), doc_id), first, windows, at[first] - first, anchors[a + at[first]], content))
                if found:
                    columns = [np.concatenate(x) for x in zip(*found)]
                    yield pa.record_batch([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x).cast(t)
                                           for x, t in zip(columns, types)], names)

    names = ["doc_id", "first", "windows", "lead", "anchor", "content"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, first int, windows int, lead int, anchor long, content long")


def _segment_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Fetch the words of the wanted segments, joined by single spaces."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                words = text.encode().split()
                rows = [(doc_id, *(x[k] for k in (*_KEYS, "lead")), b" ".join(words[x["first"] : x["first"] + x["windows"] + window - 1]))
                        for x in places]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", *_KEYS, "lead", "words"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*_KEYS, "lead", "first")).alias("places"))
    return docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id").mapInArrow(
        work, "doc_id long, anchor long, content long, windows int, lead int, words binary")


def _window_codes(segment_words: DataFrame, window: int) -> DataFrame:
    """A row for each window of the segments, with a hash of its words (``code``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "words"):
                words = split_words(run.column("words"))
                first = np.flatnonzero(within_text(words.first, window))
                codes = range_hashes(span_hashes(words.data, words.starts, words.ends), first, first + window)
                rows = run.select(names).take(pa.array(words.text_of()[first]))
                yield pa.record_batch([*rows.columns, pa.array(codes.view(np.int64))], [*names, "code"])

    names = ["doc_id", *_KEYS]
    return segment_words.mapInArrow(work, "doc_id long, anchor long, content long, windows int, code long")


def _with_earliest(segment_words: DataFrame, window: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Deal segments out to groups (``part``, below 0) together with the earliest segment for each of their windows.

    A segment is ``asked`` about in one group and may stand in others for comparison. Segments whose windows are
    all new are in no group, unless others repeat them.
    """
    codes = store(_window_codes(segment_words, window))
    earliest = store(codes.groupBy("anchor", "code")
                     .agg(F.min(F.struct("doc_id", "content", "windows")).alias("source"), F.max("doc_id").alias("high"))
                     .where("source.doc_id < high").drop("high"))
    pairs = store(codes.join(earliest, ["anchor", "code"]).where("doc_id > source.doc_id").select(*_KEYS, "source").distinct())
    groups = 1 + pairs.count() // SEGMENTS_PER_GROUP
    both = F.array(F.struct("content", "windows", F.lit(True).alias("asked")),
                   F.struct("source.content", "source.windows", F.lit(False).alias("asked")))
    members = store(pairs.select("anchor", (-1 - F.pmod("content", F.lit(groups))).alias("part"), F.inline(both))
                    .groupBy("part", *_KEYS).agg(F.max("asked").alias("asked")))
    return segment_words.join(members, _KEYS)


def repeated_ranges(docs: DataFrame, compare: Callable[[pd.DataFrame, int], list[np.ndarray]], window: int = WINDOW) -> DataFrame:
    """Find the words of each document that lie in a window which a document with a smaller id has too.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        compare: gets segments (``doc_id``, ``anchor``, ``lead``, ``windows`` and ``words``), sorted by ``doc_id``, and
            the window length. It returns for each segment which of its windows are in a segment of a smaller
            ``doc_id``. Windows can only be equal where anchors are.
        window: words per window.

    Returns:
        ``doc_id`` and ``ranges`` (first and last word, in any order and overlapping) for each document with
        such words.

    Equal segments are combined before anything is compared, so copies of a text cost little however many
    there are.
    """

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "anchor", "content"], ignore_index=True)
        own = []
        for repeats in compare(frame, window):
            edges = np.flatnonzero(np.diff(repeats, prepend=False, append=False)).reshape(-1, 2)
            own.append([{"first": a, "last": b + window - 2} for a, b in edges.tolist()])
        return frame[_KEYS].assign(own=own)[frame["asked"]]

    with scratch_tables(docs.sparkSession, "passages") as store:
        places = store(segments(docs, window))
        # Each side of a join is a stored table: then Spark can split an anchor that very many segments have.
        shared = store(places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                       .where("low < high").select("anchor"))
        wanted = store(places.join(shared, "anchor", "left_semi"))
        distinct = store(wanted.groupBy(*_KEYS).agg(F.min(F.struct("doc_id", "first", "lead")).alias("x")).select(*_KEYS, "x.*"))
        several = store(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
        crowded = store(several.where(F.col("n") > SEGMENTS_PER_GROUP).select("anchor"))
        words = store(_segment_words(docs, distinct.join(several, "anchor", "left_semi"), window))
        groups = 1 + words.count() // SEGMENTS_PER_GROUP
        dealt = words.join(crowded, "anchor", "left_anti").withColumns({"part": F.pmod("anchor", F.lit(groups)), "asked": F.lit(True)})
        own = store(dealt.unionByName(_with_earliest(words.join(crowded, "anchor", "left_semi"), window, store))
                    .groupBy("part").applyInPandas(solve, f"anchor long, content long, windows int, own {RANGES}"))
        first_seen = store(distinct.select(*_KEYS, F.col("doc_id").alias("low")).join(own, _KEYS, "left"))
        whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") + (window - 2)).alias("last")))
        found = wanted.join(first_seen, _KEYS).select("doc_id", F.transform(
            F.when(F.col("doc_id") > F.col("low"), whole).otherwise(F.col("own")),
            lambda x: F.struct((x["first"] + F.col("first")).alias("first"), (x["last"] + F.col("first")).alias("last"))).alias("r"))
        return kept(found.where("size(r) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("r")).alias("ranges")))


def removed_words(ranges: list[dict] | None, total: int) -> np.ndarray:
    """Whether each of ``total`` words lies in one of the ranges."""
    gone = np.zeros(total, bool)
    for x in ranges or ():
        gone[x["first"] : x["last"] + 1] = True
    return gone


def cut_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cut word ranges out of documents and add ``n_words`` and ``n_removed`` (replaced if there are any).

    Rows with the same ``doc_id`` must be copies. What is left of a text that loses words is joined by single spaces. Other texts stay as they are.
    """
    docs = docs.drop("n_words", "n_removed")
    cuts = "_".join(["cuts", *docs.columns])  # a name that no column has
    joined = docs.join(ranges.withColumnRenamed("ranges", cuts), "doc_id", "left")
    columns = [c for c in joined.columns if c != cuts]
    schema = joined.drop(cuts).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                texts, totals, removed = run.column("text").to_pylist(), [], []
                for row, cut in enumerate(run.column(cuts).to_pylist()):
                    words = (texts[row] or "").encode().split()
                    gone = removed_words(cut, len(words)) if cut else np.zeros(0, bool)
                    totals.append(len(words))
                    removed.append(int(gone.sum()))
                    if removed[-1]:
                        texts[row] = b" ".join(w for w, x in zip(words, gone.tolist()) if not x).decode()
                kept_columns = [pa.array(texts, run.schema.field(c).type) if c == "text" else run.column(c) for c in columns]
                yield pa.record_batch([*kept_columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                                      [*columns, "n_words", "n_removed"])

    return joined.mapInArrow(work, schema)
