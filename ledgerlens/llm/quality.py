"""Quality rules: fixed minimums, then robust multivariate outliers per language and source."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept, scratch_tables
from ledgerlens.llm.words import covered, mixed, runs, span_hashes, split_words, sums_per_text, window_hashes, within_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Characters that prose rarely has in numbers.
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True
_CONTINUES = np.zeros(256, bool)  # later bytes of a character
_CONTINUES[0x80:0xC0] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_words(texts, separators=_NEWLINE)
    n_words = np.diff(words.first)
    characters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(~_CONTINUES[words.data], out=characters[1:])
    word_chars = sums_per_text(characters[words.ends] - characters[words.starts], words.first)
    n_symbols = sums_per_text(SYMBOLS[words.data], words.offsets)

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    own = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))
    line_keys = pd.Series(span_hashes(lines.data, lines.starts, lines.ends) ^ own[lines.text_of()])
    n_dup_lines = sums_per_text(line_keys.duplicated().to_numpy() & has_word, lines.first)

    triples = np.flatnonzero(within_text(words.first, 3))
    keys = window_hashes(span_hashes(words.data, words.starts, words.ends), 3)[triples] ^ own[words.text_of()[triples]]
    repeated = triples[pd.Series(keys).duplicated(keep=False).to_numpy()]
    n_repeat_words = sums_per_text(covered(repeated, 3, len(words.starts)), words.first)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, sums_per_text(has_word, lines.first)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of ``STATISTICS`` of each row's whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                counts = [pa.array(x.astype(np.int64)) for x in _text_statistics(run.column("text"))]
                yield pa.record_batch([*(run.column(c) for c in keys), *counts], [*keys, *STATISTICS])

    keys = ["doc_id", "lang", "source"]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(work, schema)


#: How many texts of a group weigh as much as what is known of its language (and those of a language as much as
#: what is known of all texts).
PRIOR_TEXTS = 150
#: The share of a group's texts that its estimate rests on.
CORE_SHARE = 0.75
#: Makes the spread of the closest 75 % of five normal variables that of all: 0.75 / P(chi2_7 < q),
#: where q is the 75 % quantile of chi2_5.
CORE_SPREAD = 1.413
#: Rounds of "estimate, then keep the closest"; the estimate hardly moves after three or four.
ROUNDS = 5
#: Texts further than this many joint standard deviations go. A normal vector is that far out less than
#: once in a hundred million.
MAX_DISTANCE = 7.0

#: The transformed statistics, and the standard deviation that each has at least. Without it, a
#: statistic that is 0 in nearly every text of a group would make the rest outliers.
FEATURES: dict[str, tuple[str, float]] = {
    "length": ("ln(1 + n_words)", 0.3),
    "word_length": ("word_chars / n_words", 0.3),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.15),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
_SIZE = len(FEATURES)


def _estimates(sums: DataFrame, spread: float) -> DataFrame:
    """Turn each part's count, sums and sums of products into its centre, covariance and the inverse of that."""
    floors = np.diag([floor**2 for _, floor in FEATURES.values()])

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for part, n, total, products in frame.itertuples(index=False):
                centre = np.asarray(total) / n
                covariance = (np.asarray(products).reshape(_SIZE, _SIZE) / n - np.outer(centre, centre)) * spread + floors
                rows.append((part, n, centre.tolist(), covariance.ravel().tolist(), np.linalg.inv(covariance).ravel().tolist()))
            yield pd.DataFrame(rows, columns=["part", "n", "centre", "covariance", "inverse"])

    return sums.mapInPandas(work, "part string, n long, centre array<double>, covariance array<double>, inverse array<double>")


def _squared_distance() -> Column:
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    terms = [F.col("inverse")[i * _SIZE + j] * a * b for i, a in enumerate(apart) for j, b in enumerate(apart)]
    return sum(terms[1:], terms[0])


def core_estimates(vectors: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``part``, from all its rows.

    It starts from medians and quartiles. Each round then takes the closest ``CORE_SHARE`` of the part and
    estimates centre and covariance from those, which never raises the determinant. Only sums
    and quantile sketches of a part are gathered, so a part may hold any share of the rows. ``store`` keeps
    each round's small tables, whose known size lets Spark join them without moving the rows.
    """
    quartiles = vectors.groupBy("part").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in FEATURES])
    variances = [F.pow((F.col(name)[2] - F.col(name)[0]) / 1.349, 2) + floor**2 for name, (_, floor) in FEATURES.items()]
    found = store(quartiles.select(
        "part", F.array(*[F.col(name)[1] for name in FEATURES]).alias("centre"),
        F.array(*[1 / variances[i] if i == j else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)]).alias("inverse")))
    for step in range(ROUNDS):
        placed = vectors.join(found, "part").withColumn("distance", _squared_distance())
        limits = store(placed.groupBy("part").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit")))
        sums = placed.join(limits, "part").where("distance <= limit").groupBy("part").agg(
            F.count("*").alias("n"), F.array(*[F.sum(a) for a in FEATURES]).alias("total"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]).alias("products"))
        found = store(_estimates(sums, CORE_SPREAD if step == ROUNDS - 1 else 1.0))
    return found


def blend(levels: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Mix estimates (``n``, ``centre``, ``covariance``), the most general first, into one centre and covariance.

    Each further one weighs as much as ``n`` texts against ``PRIOR_TEXTS``. The distance between two centres adds nothing
    to the covariance: a few bad texts with a source of their own would hide behind it.
    """
    centre, covariance = np.zeros(_SIZE), np.zeros((_SIZE, _SIZE))
    for level, x in enumerate(levels):
        weight = x["n"] / (x["n"] + PRIOR_TEXTS) if level else 1.0
        covariance = weight * np.reshape(x["covariance"], (_SIZE, _SIZE)) + (1 - weight) * covariance
        centre = weight * np.asarray(x["centre"]) + (1 - weight) * centre
    return centre, covariance


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """The centre and inverse covariance of each group (``levels``: the parts that it belongs to, itself last)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed_levels = [blend(sorted(x, key=lambda y: y["level"])) for x in batch.column("found").to_pylist()]
            yield pa.record_batch([batch.column("own"), pa.array([c.tolist() for c, _ in mixed_levels], pa.list_(pa.float64())),
                                   pa.array([np.linalg.inv(v).ravel().tolist() for _, v in mixed_levels], pa.list_(pa.float64()))],
                                  ["own", "centre", "inverse"])

    return (groups.select("own", F.posexplode("levels").alias("level", "part")).join(estimates, "part")
            .groupBy("own").agg(F.collect_list(F.struct("level", "n", "centre", "covariance")).alias("found"))
            .mapInArrow(work, "own string, centre array<double>, inverse array<double>"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge each document by fixed minimums and against the others of its language and source.

    The estimate of every group is blended with those of its language and of all texts, by the number of its texts.

    Args:
        docs: ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.

    Returns:
        One row per input row: ``doc_id``, the counts of ``STATISTICS``, ``base_failed`` (under
        ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows),
        ``distance`` (from the group's robust centre, in joint standard deviations; null if
        ``base_failed``) and ``kept``. A null text has no words and fails; a null language or source is a
        value of its own. Documents that fail don't count in the estimates.
    """
    with scratch_tables(docs.sparkSession, "quality") as store:
        failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        judged = store(text_statistics(docs).withColumn("base_failed", failed))
        own = F.to_json(F.array("lang", "source"))
        vectors = store(judged.where("not base_failed").select(
            "doc_id", *STATISTICS, own.alias("own"), F.array(F.lit("[]"), F.to_json(F.array("lang")), own).alias("levels"),
            *[F.expr(how).cast("double").alias(name) for name, (how, _) in FEATURES.items()]))
        estimates = core_estimates(vectors.select(F.explode("levels").alias("part"), *FEATURES), store)
        groups = store(_blended(vectors.select("own", "levels").distinct(), estimates))
        placed = vectors.join(groups, "own").select(
            "doc_id", *STATISTICS, F.lit(False).alias("base_failed"), F.sqrt(_squared_distance()).alias("distance"))
        return kept(placed.unionByName(judged.where("base_failed").drop("lang", "source"), allowMissingColumns=True)
                    .withColumn("kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False))))
