"""A fit that tracks per-point assignments and bounds matches standard k-means despite pruning or state loss."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from centroidal.functions.bounds import Step, update_point_state, initial_state
from centroidal.operators.kmeans import VARIANTS
from centroidal.operators.lloyd import Fit, converge_in_task
from centroidal.operators.tiles import PointTiles
from centroidal.operators.tracked import TrackedFit
from centroidal.plans.fitting import (
    kmeans_float32,
    kmeans_tracked_assignments,
    kmeans_tracked_float32,
)
from centroidal.plans.fitting_sql import POINT_SWITCHES
from centroidal.sources.store import Table
from tests import brute_force
from tests.support import assert_same_rows, points_frame, run_sql

VECTORS = np.random.default_rng(0).normal(size=(600, 3)) + 4 * np.random.default_rng(
    1
).integers(2, size=(600, 3))


@pytest.fixture(scope="module")
def tiles(spark):
    with PointTiles(points_frame(spark, VECTORS), tile_cells=200) as cached:
        yield cached


@pytest.mark.parametrize("k", [1, 2, 9])
@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-170, 0), (1e160, 0), (1, 1e12)])
def test_pruning_preserves_labels_with_ties_and_extreme_values(k, scale, offset):
    rng = np.random.default_rng(k)
    points = rng.integers(-6, 7, (400, 2)) * float(scale) + offset
    step = Step(points[:k])
    state = initial_state(len(points), -1)
    with np.errstate(all="ignore"):
        for iteration in range(1, 30):
            state = update_point_state(points, state, step, iteration)
            assert np.array_equal(
                state["label"],
                brute_force.all_sq_distances(points, step.centroids).argmin(axis=1),
            )
            shifts = rng.integers(-1, 2, (k, 2)) * (rng.random((k, 1)) < 0.3)
            step = Step.between(step.centroids, step.centroids + scale * shifts)


@pytest.mark.parametrize(
    "scale, height", [(1, 0), (1, 3e4), (1e-23, 0), (1e-3, 30), (1e14, 3e18)]
)
def test_pruning_preserves_float32_rounding_ties(scale, height):
    # Far from the centroids' plane, or at a tiny scale, distinct distances round to the same float32 value.
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.uniform(-9, 9, (500, 2)) * scale, np.full(500, height)]
    ).astype(np.float32)
    step = Step(points[:7] * np.float32([1, 1, 0]))
    state = initial_state(len(points), -1)
    for iteration in range(1, 30):
        state = update_point_state(points, state, step, iteration)
        expected = brute_force.all_sq_distances(
            points, step.centroids, np.float32
        ).argmin(axis=1)
        assert np.array_equal(state["label"], expected)
        shifts = (
            rng.normal(size=(7, 3)) * [scale, scale, 0] * (rng.random((7, 1)) < 0.2)
        )
        step = Step.between(
            step.centroids, (step.centroids + shifts).astype(np.float32)
        )


@pytest.mark.parametrize("precision", ["float64", "float32"])
@pytest.mark.parametrize("initial_cluster", [0, -1])
def test_switches_and_centroids_match_brute_force(tiles, initial_cluster, precision):
    label_history, centroids = brute_force.label_history(
        VECTORS, VECTORS[:8], initial_cluster, 6, precision
    )
    switched = label_history[1:] != label_history[:-1]
    with TrackedFit(
        tiles, VECTORS[:8], initial_cluster, max_passes=6, precision=precision
    ) as fit:
        fit.converge()
        rows = sorted(fit.assignments().collect())
        flows = fit.flows().collect()
    assert {row[1:3]: row.n_points for row in flows} == Counter(
        zip(*label_history[-2:, switched[-1]].tolist())
    )
    last_switches = [
        max(np.flatnonzero(point_switches) + 1, default=None)
        for point_switches in switched.T
    ]
    assert [row[1:4] for row in rows] == list(
        zip(label_history[-1], switched.sum(axis=0), last_switches)
    )
    assert [record.n_switched for record in fit.history] == switched.sum(
        axis=1
    ).tolist()
    np.testing.assert_allclose(fit.centroids, centroids)
    skip_rates = [record.skipped_share for record in fit.history]
    assert skip_rates[0] == 0 and skip_rates[-1] > 0.5
    assert np.mean([row.skipped_share for row in rows]) == pytest.approx(
        np.mean(skip_rates)
    )


def test_results_are_unaffected_by_pruning_or_state_and_cache_loss(spark, tiles):
    def run_fit(drop_state_after: set[int], skip: bool = True) -> tuple:
        with TrackedFit(tiles, VECTORS[:8], max_passes=4, skip=skip) as fit:
            while not fit.finished:
                if fit.make_pass().iteration in drop_state_after:
                    spark.catalog.clearCache()
                    for file in fit.state.inputFiles():
                        Path(unquote(urlparse(file).path)).unlink()
            return fit.centroids.tolist(), sorted(fit.assignments().collect())

    (centroids, rows), (unpruned_centroids, unpruned_rows) = run_fit(set()), run_fit(
        set(), skip=False
    )
    assert unpruned_centroids == centroids and unpruned_rows == [
        (*row[:-1], 0.0) for row in rows
    ]
    assert run_fit({2, 4}) == (centroids, rows)


def test_iteration_shuffles_state_but_not_points(spark, capsys):
    with PointTiles(points_frame(spark, VECTORS)) as tiles, TrackedFit(
        tiles, VECTORS[:2]
    ) as fit:
        fit.make_pass()
        fit.assignments().explain()
    above_scan, below_scan = capsys.readouterr().out.split("InMemoryTableScan", 1)
    assert (
        "Exchange" not in above_scan
        and "ShuffledHashJoin" in above_scan
        and "Exchange" in below_scan
    )


def test_initial_cluster_controls_first_iteration_convergence(spark):
    duplicates = np.ones((4, 2))
    with PointTiles(points_frame(spark, duplicates)) as tiles:
        for initial_cluster, name, iterations in [
            (0, "random_start", 1),
            (-1, "float32", 2),
        ]:
            with TrackedFit(tiles, duplicates[:2], initial_cluster) as fit:
                fit.converge()
            assert len(fit.history) == iterations
            assert (
                converge_in_task(
                    duplicates, Fit(duplicates[:2], VARIANTS[name].rules)
                ).iterations
                == iterations
            )
        with pytest.raises(ValueError, match="initial cluster"):
            TrackedFit(tiles, duplicates[:2], 2)


def test_tracked_job_matches_sql_and_writes_centroids_and_report(
    spark, any_data, tmp_path
):
    result = kmeans_tracked_assignments(spark, any_data, str(tmp_path))
    assert_same_rows(result.drop("skipped_share"), run_sql(POINT_SWITCHES, any_data))
    _, points, labels = brute_force.stored_points(any_data)
    label_history, centroids = brute_force.label_history(
        points, points[: len(set(labels) - {None})], 0
    )
    stored = sorted(Table(spark, tmp_path / "tracked_centroids").read().collect())
    np.testing.assert_allclose([row.centroid for row in stored], centroids, atol=1e-12)
    skip_rates = [
        row.skipped_share
        for row in Table(spark, tmp_path / "tracked_passes").read().collect()
    ]
    assert len(skip_rates) == len(label_history) - 1 and np.mean(skip_rates) >= 0.1


def test_float32_job_matches_brute_force_and_untracked_fit(spark, any_data, tmp_path):
    passes = sorted(kmeans_tracked_float32(spark, any_data, str(tmp_path)).collect())
    ids, points, labels = brute_force.stored_points(any_data)
    label_history, _ = brute_force.label_history(
        points, points[: len(set(labels) - {None})], -1, precision=np.float32
    )
    assert [row.n_switched for row in passes] == (
        label_history[1:] != label_history[:-1]
    ).sum(axis=1).tolist()
    assigned = (
        Table(spark, tmp_path / "tracked_float32_assignments")
        .read()
        .select("point_id", "cluster_id")
    )
    assert sorted(assigned.collect()) == list(zip(ids, label_history[-1]))
    stored = sorted(
        Table(spark, tmp_path / "tracked_float32_centroids").read().collect()
    )
    untracked = sorted(kmeans_float32(spark, any_data).collect())
    np.testing.assert_allclose(
        [row.centroid for row in stored], [row.centroid for row in untracked], rtol=1e-6
    )


def test_random_init_starts_points_in_first_cluster(spark, small_data):
    switches = [
        row.n_switched
        for row in kmeans_tracked_float32(spark, small_data, k=1, seed=7).collect()
    ]
    assert switches == [0, 0]
