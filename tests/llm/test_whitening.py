import math

import numpy as np
import pytest

from haze.llm.rank_one import add_rank_one
from haze.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("kind", ["random", "few directions", "repeated", "scales"])
def test_updates_equal_a_full_decomposition(kind):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(300, 12))
    if kind == "few directions":
        rows[:, 3:] = 0
    elif kind == "repeated":
        rows = np.repeat(np.eye(12), 25, 0)
    elif kind == "scales":
        rows *= 10.0 ** np.arange(-6, 6)
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = add_rank_one(values, vectors, row, 0.5)
    full = rows.T @ rows / 2
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
    assert np.abs(vectors * values @ vectors.T - full).max() < 1e-12 * np.abs(full).max()
    assert np.allclose(values, np.linalg.eigvalsh(full), atol=1e-12 * full.max())


def test_whitened_rows_equal_numpy(spark):
    draw = np.random.default_rng(9)
    vectors = (draw.normal(size=(230, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 0.3).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 200 + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(20)
    got = {(r["vec_id"], r["component"]): r for r in whiten(df).collect()}
    assert len(got) == 4 * (len(rows) - len(odd))

    x = np.floor(256 * np.array(vectors, dtype=float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes / np.sqrt(values)
    for k in range(4):
        column = np.array([got[i, k + 1]["whitened"] for i in range(len(x))])
        assert np.allclose(column * np.sign(column @ want[:, k]), want[:, k], atol=1e-10)
    for (i, k), r in got.items():
        if i < len(x):
            assert (r["n"], r["deviation"]) == (n, int(((n * x[i] - sums) ** 2).sum()))
        assert math.isclose(r["explained"], values[k - 1] / values.sum(), rel_tol=1e-10)
        assert r["identity_error"] < 1e-10


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in whiten(df).collect()} == {
        (i, k, 0, None) for i in (1, 2, None) for k in (1, 2)}
    assert whiten(df.limit(0)).collect() == []


def test_spectra_of_many_partitions_combine(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-400, 400, (500, 5)) * [9, 5, 3, 2, 1]
    fit = spark.createDataFrame([(r,) for r in x.tolist()], "x array<long>").repartition(70)
    n, sums, values, vectors = principal_components(fit)
    assert n == 500 and sums.tolist() == x.sum(0).tolist()
    assert np.allclose(values, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1], rtol=1e-12)
