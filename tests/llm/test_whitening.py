"""Whitened coordinates against an eigendecomposition of the whole covariance matrix."""

import numpy as np
import pytest

from starloom.llm.whitening import fit_whitening, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def rows_of(matrix, first=0):
    return [(first + i, [float(v) for v in row], "other", None) for i, row in enumerate(matrix)]


def on_grid(matrix):
    return np.floor(1024 * matrix.astype(np.float32).astype(np.float64)).astype(np.int64) + 100_000


def test_coordinates_match_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((400, 40)) * np.geomspace(2, 0.5, 40) + 3
    # Made up for the test: vectors that don't count.
    odd = [(-1, None, "", ""), (-2, [], "", ""), (-3, [None] + [1.0] * 39, "", ""), (-4, [float("nan")] * 40, "", ""),
           (-5, [float("inf")] * 40, "", ""), (-6, [1.0, 2.0], "", "")]
    repeated = rows_of(matrix[:3])
    table = spark.createDataFrame(rows_of(matrix) + odd + repeated, SCHEMA).repartition(5)
    got = whiten(table, components=8).toPandas().sort_values(["vec_id", "component"])
    entries = on_grid(np.vstack([matrix, matrix[:3]]))
    n, sums = len(entries), entries.sum(axis=0)
    centred = entries - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 8 * n and set(got["n"]) == {n}
    once = got.drop_duplicates(["vec_id", "component"])
    want = centred[:400] @ vectors[:, :8] / np.sqrt(values[:8])
    found = once["whitened"].to_numpy().reshape(-1, 8)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert once["deviation"].to_numpy()[::8].tolist() == ((n * entries - sums) ** 2).sum(axis=1)[:400].tolist()
    assert np.allclose(once["explained"][:8], values[:8] / values.sum(), rtol=1e-10)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-10


@pytest.mark.parametrize("values", [
    np.ones(90), np.r_[5.0, np.ones(89)], np.r_[np.full(40, 2.0), np.ones(50)], np.r_[3.0, 2.0, np.zeros(88)],
    np.geomspace(1, 1e-9, 90), np.linspace(1, 0.99, 90),
], ids=["equal", "one above equals", "two sizes", "two alone", "falling fast", "close together"])
def test_components_of_hard_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    vectors, found, total = leading_components(lambda q: np.column_stack([matrix @ q, np.diag(matrix)]), 90, 6)
    assert np.allclose(found, np.sort(values)[::-1][:6], atol=1e-11) and np.isclose(total, values.sum())
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-11


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None
    assert whiten(empty).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten(spark.createDataFrame([(1, None, "", "")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(4)], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "", "") for i in (None, 0, 1, 2) if i is not None] + [(None, [3.0, 6.0], "", "")], SCHEMA))
    assert [(r.vec_id, r.component, round(abs(r.whitened), 6)) for r in line.orderBy("vec_id").collect()] == [
        (None, 1, 1.341641), (0, 1, 1.341641), (1, 1, 0.447214), (2, 1, 0.447214)]
