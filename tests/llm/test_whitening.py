"""Whitened vectors against exact arithmetic and against matrices with known eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.whitening import refined_eigenvectors, whiten, whole_steps


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, steps string").select(
        "vec_id", whole_steps(F.col("embedding")).alias("steps"), F.lit("x").alias("whitened"), F.lit(1).alias("n"))


def whitened(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["vec_id"], {})[r["component"]] = r
    return out


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 12), [5.0] * 4 + [1.0] * 8, [3 + 1e-9, 3, 3 - 1e-9, 3 - 2e-9, 1, 1 + 1e-13, 1e-8, 0, 0, 7, 7, 7 + 1e-6], [0.0] * 12])
def test_refined_eigenvectors(values):
    rnd = np.random.default_rng(11)
    values = np.sort(np.array(values))[::-1]
    axes = np.linalg.qr(rnd.normal(size=(12, 12)))[0]
    matrix = axes @ np.diag(values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 4e-15
    alone = [i for i in range(12) if np.sort(np.abs(values - values[i]))[1] > 0.1]
    for i in alone:
        assert min(np.abs(vectors[:, i] - axes[:, i]).max(), np.abs(vectors[:, i] + axes[:, i]).max()) < 1e-14


def test_whitening_is_exact(spark):
    rnd = np.random.default_rng(4)
    data = (rnd.normal(size=(300, 5)) @ rnd.normal(size=(5, 5)) / 3).astype(np.float32).tolist()
    rows = [(i, x, "") for i, x in enumerate(data + data[:1] * 150)]
    odd = [(900, None, ""), (901, [None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 5, ""), (903, [float("inf")] * 5, ""), (904, [], ""), (905, [1.0], "")]
    got = whitened(whiten(table(spark, rows + odd).repartition(7), components=3))
    assert set(got) == set(range(450)) and all(set(x) == {1, 2, 3} for x in got.values())

    steps = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in x] for _, x, _ in rows])
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(0)
    spread = np.array([[float(Fraction(int(((n * fit[:, i] - total[i]) * (n * fit[:, j] - total[j])).sum()), n**3)) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1], axes[:, ::-1]
    expected = ((n * steps - total) / n) @ axes / np.sqrt(values)
    for c in range(3):
        column = np.array([got[i][c + 1]["whitened"] for i in range(450)])
        assert min(np.abs(column - expected[:, c]).max(), np.abs(column + expected[:, c]).max()) < 1e-11
    for i in range(450):
        one = got[i][1]
        assert one["n"] == n and one["deviation"] == int(((n * steps[i] - total) ** 2).sum())
        assert abs(one["explained"] - values[0] / values.sum()) < 1e-12 and one["identity_error"] < 1e-12


def test_little_to_whiten(spark):
    assert whiten(table(spark, [(1, None, "")])).collect() == []
    assert whiten(table(spark, [(1, [1.0, 2.0], "")]).limit(0)).collect() == []
    same = whitened(whiten(table(spark, [(i, [1.0, 2.0], "") for i in (1, 2, None)])))
    assert {x["whitened"] for v in same.values() for x in v.values()} == {None} and same[1][1]["deviation"] == 0
    flat = whitened(whiten(table(spark, [(i, [float(i), 2.0], "") for i in range(4)])))
    assert flat[0][1]["identity_error"] < 1e-12 and flat[0][2]["whitened"] is None and flat[0][1]["explained"] == 1
