"""Whitening and nearest neighbours against numpy, with rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from jobpulse.llm.projection_forest import nearest_neighbours
from jobpulse.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, principal_components, whiten

COLUMNS = "vec_id long, vector array<double>, whitened string, place int, query string"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Clusters with copies, a constant dimension and one that repeats another."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8)) * 3
    rows = centres[random.integers(0, 6, 900)] + random.normal(size=(900, 8)) * np.geomspace(1, 1e-3, 8)
    rows[:, 7], rows[:, 6] = rows[:, 0], 4.0
    rows[300:500] = rows[7]
    return rows + 1e5


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors among rows that take no part, with columns that clash with those the operators add."""
    rows = [(i, v.tolist(), "old", -1, "old") for i, v in enumerate(vectors)]
    unusable = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows += [(10_000 + i, v, None, None, None) for i, v in enumerate(unusable)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def test_whitened_vectors_have_unit_covariance(table, vectors):
    fitted = fit_whitening(table, "vector")
    distinct = np.unique(vectors, axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1][:6]
    assert fitted.count == len(distinct) and len(fitted.variances) == 6
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-6)
    found = {r.vec_id: r.whitened for r in whiten(table, "vector", fitted).collect()}
    assert found.keys() == set(range(len(vectors)))
    _, one_of_each = np.unique(vectors, axis=0, return_index=True)
    covariance = np.cov(np.array([found[i] for i in one_of_each]).T, bias=True)
    assert np.abs(covariance - np.eye(6)).max() < 1e-4 and fitted.identity_error < 1e-4


def test_nothing_varies_nothing_is_whitened(table):
    assert len(fit_whitening(table.limit(0), "vector").variances) == 0
    same = table.where("vec_id between 300 and 310")
    fitted = fit_whitening(same, "vector")
    assert fitted.count == 1 and [r.whitened for r in whiten(same, "vector", fitted).collect()] == [[]] * 11


@pytest.mark.parametrize("size", [1, 2, 7, 12])
def test_components_are_eigenvectors(size):
    rows = np.random.default_rng(size).normal(size=(size + 3, size)) * np.geomspace(1, 1e-5, size)
    matrix = rows.T @ rows
    components, values = principal_components(matrix)
    np.testing.assert_allclose(matrix @ components, components * values, atol=1e-12 * values[0])
    np.testing.assert_allclose(components.T @ components, np.eye(size), atol=1e-9)
    factor, order = pivoted_cholesky(matrix)
    np.testing.assert_allclose(factor @ factor.T, matrix[order][:, order], atol=1e-12 * values[0])
    turned = orthogonal_columns(factor)
    np.testing.assert_allclose(turned @ turned.T, factor @ factor.T, atol=1e-12 * values[0])


def nearest(vectors: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[tuple[float, int]]:
    apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    return sorted((float(d), int(i)) for d, i in zip(apart, ids, strict=True) if i != ids[query])[:k]


def test_most_true_neighbours_are_found(table, vectors):
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), "vec_id", "vector", k=5, leaf_rows=20).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    ids = np.arange(len(vectors))
    hits = 0
    for query in range(0, len(vectors), 20):
        true = nearest(vectors, ids, query, 5)
        assert len(by_query[query]) == 5 and by_query[query] == sorted(by_query[query])
        hits += len({i for _, i in true} & {i for _, i in by_query[query]})
        if 300 <= query < 500:  # copies of one vector: the smallest other ids, at no distance
            assert by_query[query] == [(0.0, i) for i in (7, 300, 301, 302, 303, 304) if i != query][:5]
    assert hits >= 0.9 * 5 * len(by_query) and by_query.keys() == set(range(0, len(vectors), 20))


def test_few_rows_give_all_others(spark, table):
    few = table.where("vec_id < 4 or vec_id > 9999").unionByName(spark.createDataFrame([(9, [0.0] * 8, "", 0, "")], COLUMNS))
    found = nearest_neighbours(few, few, "vec_id", "vector").collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert nearest_neighbours(few.limit(0), few.limit(0), "vec_id", "vector").count() == 0
