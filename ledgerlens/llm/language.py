"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER, runs, text_bytes

#: Preceding bytes that a prediction can rest on, at most.
ORDER = 3
#: Texts per language that the context trees are grown from, about; chosen by a hash of their id.
TRAINING_TEXTS = 3000
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, as one number, and where each text's begin.

    A-Z count as a-z, and spaces stand before a text.
    """
    data, offsets = text_bytes(texts)
    shifted = offsets + ORDER * np.arange(len(offsets))
    padded = np.full(shifted[-1], 0x20, np.uint8)
    inside = np.ones(len(padded), bool)
    inside[(shifted[:-1, None] + np.arange(ORDER)).ravel()] = False
    padded[inside] = LOWER[data]
    grams = np.zeros(len(padded), np.uint32)
    for back in range(ORDER + 1):
        grams[back:] |= padded[: len(padded) - back].astype(np.uint32) << np.uint32(8 * back)
    return grams[inside], offsets


class ContextTree:
    """One language's frozen byte statistics, for contexts of up to ``ORDER`` bytes.

    A byte never seen after a context is coded by an escape, then by the next shorter context; below the
    empty context all bytes cost the same. The escape is as likely as the context's distinct
    successors make it.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self._levels = []
        for order in range(ORDER + 1):
            kept = grams & np.uint64((1 << 8 * (order + 1)) - 1)
            keys, place = np.unique(kept, return_inverse=True)
            seen = np.bincount(place, counts, len(keys))
            contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
            self._levels.append((keys, seen, contexts, np.bincount(place, seen), np.bincount(place)))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """The bits that each gram's last byte costs after the bytes before it."""
        bits = np.full(len(grams), 8.0)
        for order, (keys, seen, contexts, total, distinct) in enumerate(self._levels):
            own = grams & np.uint64((1 << 8 * (order + 1)) - 1)
            at, found = _find(contexts, own >> np.uint64(8))
            room = np.where(found, total[at] + distinct[at], 1.0)
            bits = np.where(found, bits + np.log2(room / np.where(found, distinct[at], 1)), bits)
            at, found = _find(keys, own)
            bits = np.where(found, np.log2(room / np.where(found, seen[at], 1)), bits)
        return bits


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def grow_trees(docs: DataFrame) -> dict[str, ContextTree]:
    """Grow a context tree for each non-null ``lang``, from about ``TRAINING_TEXTS`` whole texts of it.

    Spark counts the grams. What reaches the driver is bounded by the sample, whatever the table's size.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in pd.unique(langs):
                for run in runs(batch.filter(pa.array(langs == lang)), "text"):
                    grams, counts = np.unique(_grams(run.column("text"))[0], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                           pa.array(counts)], ["lang", "gram", "n"])

    usable = docs.where("lang is not null and text is not null")
    sizes = [F.lit(x) for row in usable.groupBy("lang").count().collect() for x in row]
    if not sizes:
        return {}
    sample = usable.select("lang", "text").where(
        F.pmod(F.xxhash64("doc_id"), F.create_map(*sizes)[F.col("lang")]) < TRAINING_TEXTS)
    counts = sample.mapInArrow(work, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return {lang: ContextTree(part["gram"].to_numpy(np.uint64), part["n"].to_numpy(float))
            for lang, part in counts.toPandas().groupby("lang")}


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_language(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Predict each document's language as the one whose tree codes its whole text in the fewest bits.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        trees: the context tree of each language.

    Returns:
        One row per input row: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language if
        all are equally likely beforehand. A text that is null or has no letter is ``und`` with score
        0, and so is every text if there are no trees. Ties go to the first language by name.
    """
    names = sorted(trees)
    shared = docs.sparkSession.sparkContext.broadcast([trees[x] for x in names])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                known = np.array([bool(names) and _has_letter(x) for x in run.column("text").to_pylist()], bool)
                best, score = np.full(len(run), UNKNOWN, object), np.zeros(len(run))
                if known.any():
                    grams, offsets = _grams(run.column("text").filter(pa.array(known)))
                    places, distinct = pd.factorize(grams)
                    costs = np.stack([tree.code_lengths(distinct.astype(np.uint64)) for tree in shared.value], 1)
                    bits = np.add.reduceat(costs.astype(np.float32)[places], offsets[:-1], axis=0, dtype=np.float64)
                    best[known] = np.array(names, object)[bits.argmin(1)]
                    score[known] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                yield pa.record_batch([run.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                      ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, lang_pred string, score double")


def learn_and_predict(docs: DataFrame) -> DataFrame:
    """Hold out a quarter of the documents by a checksum of their id, learn from the rest, predict all.

    Returns the columns of ``predict_language`` and ``held_out``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    trees = grow_trees(docs.where(~held_out))
    return predict_language(docs, trees).withColumn("held_out", held_out)
