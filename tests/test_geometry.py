"""Check the NumPy routines against exhaustive search, including under worst-case rounding."""

from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    uniform_by_id,
)
from centroidal.operators.matching import max_weight_matching
from tests.brute_force import all_sq_distances


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_points=st.sampled_from([1, 50, 500]),
    dimensions=st.sampled_from([1, 2, 8, 64]),
    k=st.sampled_from([2, 3, 10, 40, 300]),
    scale=st.sampled_from([1e-30, 1e-21, 1e-3, 0.1, 1.0, 1e12, 1e19, 1e30]),
    offset=st.sampled_from([0.0, 1e3, 1e7]),
    dtype=st.sampled_from([np.float32, np.float64]),
)
def test_nearest_and_second_nearest_on_grid_with_ties(
    seed, n_points, dimensions, k, scale, offset, dtype
):
    rng = np.random.default_rng(seed)
    points = ((rng.integers(-3, 4, (n_points, dimensions)) + offset) * scale).astype(
        dtype
    )
    centroids = (rng.integers(-3, 4, (k, dimensions)) + offset) * scale
    expected = all_sq_distances(points, centroids).argsort(axis=1, kind="stable")
    nearest = find_nearest_centroids(points, centroids)
    assert nearest.tolist() == expected[:, 0].tolist()
    assert (
        find_nearest_centroids(points, centroids, excluded=nearest).tolist()
        == expected[:, 1].tolist()
    )


def test_nearest_with_extreme_outliers_and_distant_centroid():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(70_000, 4)).astype(np.float32)
    points[::1000] *= 1e37
    centroids = np.vstack([rng.normal(size=(9, 4)), np.full(4, 1e12)])
    assert (
        find_nearest_centroids(points, centroids)
        == all_sq_distances(points, centroids).argmin(axis=1)
    ).all()


def test_close_centroids_tie_in_float32_but_not_float64():
    point = np.array([[0.0, 0.0]], dtype=np.float32)
    centroids = np.array([[1.0, 1e-5], [1.0, 0.0]])
    assert find_nearest_centroids(point, centroids).tolist() == [1]
    assert find_nearest_centroids(point, centroids.astype(np.float32)).tolist() == [0]


@pytest.mark.parametrize(
    ("n_points", "dimensions", "k"),
    [(5, 2, 7), (3000, 64, 10), (3000, 4, 5), (900, 32, 300)],
)
def test_cluster_sums(n_points, dimensions, k):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_points, dimensions)).astype(np.float32)
    labels = rng.integers(1, k, n_points)
    counts, sums = cluster_sums(points, labels, k)
    assert counts.tolist() == [(labels == cluster).sum() for cluster in range(k)]
    np.testing.assert_allclose(
        sums,
        [points[labels == cluster].sum(axis=0, dtype=float) for cluster in range(k)],
        atol=1e-12,
    )


def test_uniform_by_id_is_uniform_and_independent_between_seeds():
    ids = np.arange(-50_000, 50_000)
    first = uniform_by_id(ids, 42)
    second = uniform_by_id(ids, 43)
    assert 0 < first.min() and first.max() < 1
    assert np.abs(np.histogram(first, 10, (0, 1))[0] - 10_000).max() < 400
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    assert (uniform_by_id(ids[::-1], 42) == first[::-1]).all()


@pytest.mark.parametrize("seed", range(30))
def test_max_weight_matching_is_optimal(seed):
    size = seed % 6 + 1
    overlap = np.random.default_rng(seed).integers(0, 8, (size, size))
    matched = max_weight_matching(
        [{column: row[column] for column in np.flatnonzero(row)} for row in overlap]
    ).columns
    assert sorted(matched) == list(range(size))
    assert overlap[range(size), matched].sum() == max(
        overlap[range(size), permutation].sum()
        for permutation in permutations(range(size))
    )


@pytest.mark.parametrize("count", [10, 20_000])
def test_float32_distance_overflow_is_handled_consistently_across_batch_sizes(count):
    points = np.full((count, 1), 2e20, np.float32)
    centroids = np.array([[0], [1e20], [1e20]], np.float32)
    assert set(find_nearest_centroids(points, centroids)) == {1}
