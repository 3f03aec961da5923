"""Tests for empty-cluster relocation and variance-based convergence on every execution path."""

import numpy as np
import pytest

from centroidal.operators import centroids
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.library_fit import fit_with_relocation
from centroidal.operators.lloyd import RELOCATING, Fit, converge_in_task
from centroidal.plans import fitting
from tests import brute_force
from tests.support import points_frame


def run_relocating_fit(spark, vectors, initial_centroids, max_passes: int = 20):
    with PointBlocks(points_frame(spark, vectors).repartition(3)) as blocks:
        return fit_with_relocation(
            blocks, Centroids.numbered(np.array(initial_centroids)), max_passes
        )


def test_empty_clusters_relocate_to_farthest_points_in_order_with_ties_broken_by_lowest_id(
    spark,
):
    model = run_relocating_fit(
        spark, [[0], [1], [-7], [7], [9]], [[0], [0], [500]], max_passes=1
    )
    assert model.centroids.vectors.ravel().tolist() == [8 / 3, 9, -7]
    assert model.relocations.tolist() == [0, 1, 1]
    assert sorted(model.relocated_points(spark).collect()) == [
        (1, 1, 4, 0, 81.0),
        (1, 2, 2, 0, 49.0),
    ]


def test_cluster_emptied_by_relocation_keeps_its_centroid(spark):
    model = run_relocating_fit(
        spark, [[0], [1], [30]], [[0], [20], [-50]], max_passes=1
    )
    assert model.centroids.vectors.ravel().tolist() == [0.5, 20, 30]


def test_reassigning_extreme_outlier_preserves_source_centroid_precision(spark):
    model = run_relocating_fit(spark, [[1], [1e30], [2], [3]], [[0], [0]], max_passes=1)
    assert model.centroids.vectors.ravel().tolist() == [2, 1e30]


@pytest.mark.parametrize("seed", range(40))
def test_single_task_fit_matches_brute_force_with_duplicate_and_distant_initial_centroids(
    seed,
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-4, 5, (60, 2)) * 2.0 ** rng.integers(-20, 20)
    initial_centroids = np.vstack(
        [points[rng.integers(5, size=rng.integers(1, 25))], 50 * points[:2]]
    )
    expected, relocations, iterations = brute_force.relocating_lloyd(
        points, initial_centroids
    )
    fit = converge_in_task(points, Fit(initial_centroids, RELOCATING))
    assert (
        fit.iterations,
        (fit.relocations + np.zeros(len(initial_centroids))).tolist(),
    ) == (iterations, relocations)
    np.testing.assert_allclose(fit.centroids, expected)


@pytest.mark.parametrize("scale, offset", [(1e-9, 0), (1, 1e9)])
def test_convergence_is_invariant_to_scale_and_offset(spark, scale, offset):
    points = np.sort(np.random.default_rng(1).uniform(size=(3000, 1)), axis=0)
    iterations = brute_force.relocating_lloyd(points, points[:2])[2]
    assert 2 < iterations < brute_force.lloyd(points, points[:2])[1]
    transformed = points * scale + offset
    with PointBlocks(points_frame(spark, transformed)) as blocks:
        assert (
            fit_with_relocation(blocks, Centroids.numbered(transformed[:2])).iterations
            == iterations
        )


@pytest.mark.parametrize("max_cells", [centroids.MAX_BROADCAST_CELLS, 30])
def test_more_empty_clusters_than_candidates_below_and_above_broadcast_limit(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(centroids, "MAX_BROADCAST_CELLS", max_cells)
    points = np.random.default_rng(2).normal(size=(90, 2))
    expected, relocations, _ = brute_force.relocating_lloyd(
        points, points[[0] * 20], max_passes=2
    )
    model = run_relocating_fit(spark, points, points[[0] * 20], max_passes=2)
    assert model.relocations.tolist() == relocations
    np.testing.assert_allclose(model.centroids.vectors, expected)


@pytest.mark.parametrize("plusplus", [False, True])
def test_job_leaves_no_cluster_empty(spark, medium_data, plusplus):
    _, points, _ = brute_force.stored_points(medium_data)
    initial_centroids = brute_force.read_centroid_set(medium_data, "candidate")
    if plusplus:
        initial_centroids = [
            row.centroid for row in fitting.init_plusplus(spark, medium_data).collect()
        ]
    expected, relocations, iterations = brute_force.relocating_lloyd(
        points, initial_centroids
    )
    rows = sorted(
        fitting.kmeans_relocate_empty(spark, medium_data, plusplus=plusplus).collect()
    )
    sizes = brute_force.sizes_and_costs(points, expected)[0]
    assert [row.coord for row in rows] == pytest.approx(expected.ravel(), abs=1e-12)
    assert [row[3:] for row in rows[::64]] == [
        (*pair, iterations) for pair in zip(sizes, relocations)
    ]
    assert min(sizes) > 0 and (plusplus or sum(relocations) >= 2)


def test_fewer_points_than_clusters_raises(spark):
    with pytest.raises(ValueError, match="3 clusters from 2"):
        run_relocating_fit(spark, [[0], [1]], [[0], [1], [2]])
