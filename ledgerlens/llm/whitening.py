"""Whitening of embedding vectors: uncorrelated components of equal variance, from exact sums.

Vectors are whole numbers of steps, so counts, sums and the covariance are exact and don't depend on how Spark
deals out the rows. Only the covariance matrix comes to the driver. Its eigenvectors start in 32-bit precision and are
corrected by matrix multiplications (Ogita and Aishima), first in double and then in extended precision.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept, scratch_tables

_EXACT = 1 << 53  # whole numbers up to here are exact as doubles
_CLUSTER = 1e-6  # gaps between eigenvalues that count as none, as a share of the matrix's norm


def whole_steps(vector: Column, per_unit: int = 64, origin: int = 1_000_000) -> Column:
    """Vectors as whole numbers of steps, counted from ``-origin`` steps; null if an entry is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit) + origin))


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Each round measures how far the vectors are from being orthogonal and from making the matrix diagonal, and
    corrects both at once, which squares the error. The correction divides by gaps between eigenvalues. Where a
    gap is tiny or smaller than the error, the vectors of that cluster are found anew by solving the matrix
    within the space they span, shifted by their mean eigenvalue.
    """
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    size = np.linalg.norm(matrix)
    kind = np.float64
    for _ in range(rounds):
        a, x = matrix.astype(kind), vectors.astype(kind)
        skew = np.eye(len(a), dtype=kind) - x.T @ x
        image = x.T @ (a @ x)
        values = np.diag(image) / (1 - np.diag(skew))
        error = 2 * (np.sqrt(((image - np.diag(values)) ** 2).sum()) + size * np.sqrt((skew**2).sum())) + _CLUSTER * size
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= error
        change = np.where(close, skew / 2, (image + values * skew) / np.where(close, 1, gaps))
        vectors = x + x @ change

        order = np.argsort(values, kind="stable")
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
            if len(cluster) > 1:
                space = vectors[:, cluster]
                inner = space.T @ (a @ space - values[cluster].mean() * space)
                vectors[:, cluster] = space @ np.linalg.eigh(inner.astype(np.float64))[1].astype(kind)
        step = float(np.abs(change).max(initial=0))
        if kind is np.longdouble and step < 1e-15:
            break
        if step < 1e-8:
            kind = np.longdouble
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order].astype(np.float64)
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(vectors))])
    return values[order].astype(np.float64), vectors * signs


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up an array that ``measure`` makes of each batch of vectors. A task sends one array, and Spark adds these by position."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.ravel()])], ["sums"])

    sums = rows.select("steps").mapInArrow(work, f"sums array<{kind}>")
    added = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos")
    return np.array([x["sum"] for x in added.collect()])


def _products(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact sums of products of centred whole numbers, by floating-point multiplication of blocks small enough for it."""
    x = (x - centre).astype(np.float64)
    rows = max(1, min(len(x), _EXACT // max(1, int(np.abs(x).max(initial=0)) ** 2)))
    return sum((x[i : i + rows].T @ x[i : i + rows]).astype(np.int64) for i in range(0, len(x), rows))


def _moments(x: np.ndarray, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    y = np.column_stack([np.ones(len(x)), project(x)])
    return y.T @ y


def _project(x: np.ndarray, centre: np.ndarray, rest: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return ((x - centre) - rest) @ weights


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten vectors by the covariance of the distinct ones.

    Args:
        vectors: ``vec_id`` and ``steps``, an array of whole numbers as ``whole_steps`` makes them; other columns are ignored.
        components: how many components to return, those of largest variance first.

    Returns:
        A row per vector and component: ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the exact
        squared distance from the mean, times ``n`` squared), ``whitened``, ``explained`` (the component's share of the variance) and
        ``identity_error`` (the largest entry of the whitened vectors' covariance minus the identity, measured over all distinct vectors).

    Rows without ``steps`` are dropped, and so are vectors of another length than most distinct ones have (of equally common lengths, the
    longer). Repeated vectors count once in the covariance and each get their rows. A component without variance has a null
    ``whitened`` and is left out of ``identity_error``. Entries should lie within 90 million steps of their mean to stay exact.
    """
    with scratch_tables(vectors.sparkSession, "whitening") as store:
        usable = store(vectors.select("vec_id", "steps").where("size(steps) > 0"))
        distinct = store(usable.select("steps").distinct())
        lengths = distinct.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length, n = lengths or (0, 0)
        distinct, usable = (x.where(F.size("steps") == length) for x in (distinct, usable))
        if n == 0:
            return _rows(vectors.select("vec_id", F.lit(None).cast("decimal(38,0)").alias("deviation"),
                                        F.array().cast("array<double>").alias("whitened")).where("false"), 0, [], 0.0)

        sums = [int(x) for x in _summed(distinct, lambda x: x.sum(0), "bigint")]
        centre = np.array([round(x / n) for x in sums])
        rest = [x - n * int(c) for x, c in zip(sums, centre)]  # what the whole-numbered centre leaves of the sums
        products = _summed(distinct, functools.partial(_products, centre=centre), "bigint").reshape(length, length)
        covariance = np.array([[(n * int(p) - a * b) / n**2 for p, b in zip(row, rest)] for row, a in zip(products, rest)])

        values, axes = refined_eigenvectors(covariance)
        variance = float(np.trace(covariance))
        varied = int((values[:components] > variance * length * np.finfo(float).eps).sum())
        shown = min(components, length)
        project = functools.partial(_project, centre=centre, rest=np.array([x / n for x in rest]),
                                    weights=axes[:, :varied] / np.sqrt(values[:varied]))
        moments = _summed(distinct, functools.partial(_moments, project=project), "double").reshape(varied + 1, -1) / n
        spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        error = float(np.abs(spread - np.eye(varied)).max(initial=0))

        rest_squares = sum(x * x for x in rest)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column("steps"))
                if not len(x):
                    continue
                near = x - centre
                squares = (near * near).sum(1).tolist()
                along = [sum(map(int.__mul__, row, rest)) for row in near.tolist()]
                deviation = [Decimal(n * n * s - 2 * n * a + rest_squares) for s, a in zip(squares, along)]
                whitened = [[*row, *[None] * (shown - varied)] for row in project(x).tolist()]
                yield pa.record_batch([batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(whitened, pa.list_(pa.float64()))],
                                      ["vec_id", "deviation", "whitened"])

        kind = usable.schema["vec_id"].dataType.simpleString()
        projected = usable.mapInArrow(work, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
        shares = [float(x / variance) if variance else None for x in values[:shown]]
        return _rows(kept(projected), n, shares, error)


def _rows(projected: DataFrame, n: int, explained: list[float | None], error: float) -> DataFrame:
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
