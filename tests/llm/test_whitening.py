"""Whitening against a dense eigenvalue solver, on vectors made up for the tests."""

import numpy as np
import pytest

from cinelake.llm.whitening import bidiagonalise, whiten_embeddings

KIND = "vec_id long, embedding array<float>, component string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "c", "n") for i, v in enumerate(vectors)], KIND).repartition(3)


def compare(spark, vectors, width):
    """The result equals the plain calculation for all usable vectors."""
    usable = {i: v for i, v in enumerate(vectors) if v is not None and len(v) == width and None not in v and np.isfinite(v).all()}
    x = np.floor(256 * np.array([np.float32(v) for v in usable.values()], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:4] > 1e-9 * max(values[0], 1)).sum())
    want = (x - sums / n) @ directions[:, :kept] / np.sqrt(values[:kept])
    rows = whiten_embeddings(table(spark, vectors)).collect()
    assert len(rows) == len(usable) * kept
    found = {(r["vec_id"], r["component"]): r for r in rows}
    for c in range(kept):
        got = np.array([found[i, c + 1]["whitened"] for i in usable])
        assert min(np.abs(got - want[:, c]).max(), np.abs(got + want[:, c]).max()) < 1e-8
    for place, i in enumerate(usable):
        row = found[i, kept]
        assert row["n"] == n and int(row["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place], sums))
        assert row["explained"] == pytest.approx(values[kept - 1] / values.sum(), rel=1e-9) and row["identity_error"] < 1e-9


def test_equals_dense_solver_with_odd_rows(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).tolist()
    odd = [None, [], [1.0], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [0.0] * 12, [-0.0] * 12]
    compare(spark, vectors + vectors[:40] + [vectors[5]] * 50 + odd, 12)


def test_fewer_directions_than_components(spark):
    compare(spark, [[1.0 * i, -2.0 * i, 0.5 * i * i] for i in range(9)], 3)
    compare(spark, [[1.0 * i, 2.0 * i] for i in range(5)], 2)


def test_tables_without_variance(spark):
    assert whiten_embeddings(table(spark, [])).collect() == []
    assert whiten_embeddings(table(spark, [None, [None]])).collect() == []
    assert whiten_embeddings(table(spark, [[1.0, 2.0]] * 4)).collect() == []


def leading(matrix, count, **settings):
    return bidiagonalise(lambda z: (float((matrix @ z) @ (matrix @ z)), matrix.T @ (matrix @ z)), matrix.shape[1], count, **settings)


def test_equal_singular_values_are_all_found():
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((30, 8)))[0]
    sizes = np.array([5.0, 5.0, 5.0, 2.0, 2.0, 1.0, 0.0, 0.0])
    vectors, found = leading(basis * sizes, 4)
    assert found == pytest.approx(sizes[:4])
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-12


def test_stops_before_the_whole_width_once_converged():
    random, passes = np.random.default_rng(2), []
    matrix = random.standard_normal((900, 200)) * 0.8 ** np.arange(200)

    def products(z):
        passes.append(1)
        y = matrix @ z
        return float(y @ y), matrix.T @ y

    vectors, sizes = bidiagonalise(products, 200, 4, least_steps=8)
    assert len(passes) < 60
    assert sizes == pytest.approx(np.linalg.svd(matrix, compute_uv=False)[:4], rel=1e-12)
