"""Whitened components against a dense eigendecomposition of made-up vectors."""

import numpy as np
import pytest

from claimframes.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int, x string"  # the last two clash with names in use


def made(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(3)


def test_components_equal_a_dense_decomposition(spark):
    chance = np.random.default_rng(1)
    vectors = (chance.normal(size=(80, 20)) * np.linspace(1, 4, 20)).tolist()
    vectors += [vectors[0]] * 40  # copies count once
    odd = [(900, None), (901, []), (902, [1.0] * 19 + [None]), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0] * 7)]
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    want = (n * x - sums) / n @ directions / np.sqrt(values)

    rows = whitening.whiten(made(spark, [*enumerate(vectors), *odd])).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(120) for c in range(1, 17)]
    got = np.array([r.whitened for r in rows]).reshape(120, 16)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert np.allclose([r.explained for r in rows[:16]], values / np.trace(centred.T @ centred / n))
    assert [int(r.deviation) for r in rows[::16]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_values_and_missing_ranks(spark):
    corners = [[float(a), float(b), 0.0, float(a)] for a in (-1, 1) for b in (-1, 1)]
    rows = whitening.whiten(made(spark, enumerate(corners))).collect()
    assert {r.component for r in rows} == {1, 2}
    assert np.allclose(sorted({round(r.explained, 9) for r in rows}), [1 / 3, 2 / 3])


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whitening.whiten(made(spark, vectors)).count() == 0


def test_directions_settle_before_all_steps_when_values_fall_fast():
    chance = np.random.default_rng(2)
    matrix = chance.normal(size=(300, 60)) * 0.5 ** np.arange(60)
    passes = []
    values, directions = whitening.bidiagonalise(lambda q: passes.append(1) or matrix.T @ (matrix @ q), 60, (matrix**2).sum(), 4)
    _, want, turned = np.linalg.svd(matrix)
    assert np.allclose(values, want[:4], rtol=1e-12) and len(passes) < 40
    assert np.allclose(np.abs((directions * turned[:4]).sum(axis=1)), 1)


def test_large_numbers_stay_exact():
    x = np.array([[2**45, 5], [7, -(2**45)], [0, 1]])
    centre = whitening.Centre(3, x.sum(axis=0))
    sums = x.sum(axis=0).tolist()
    assert centre.deviation(x) == [sum((3 * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
