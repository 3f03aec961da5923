"""The partitioned fit matches the broadcast fit without collecting the model to the driver."""

import tracemalloc

import numpy as np
import pytest
from pyspark import SparkContext

from centroidal.catalog import JOBS
from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    sq_distances,
    to_matrix,
)
from centroidal.operators import centroids, partitioned
from centroidal.operators.blocks import Block, PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.kmeans import refine
from centroidal.operators.lloyd import RELOCATING
from centroidal.operators.partitioned import assign_partitioned, fit_partitioned
from centroidal.operators.tiles import PointTiles
from centroidal.plans import fitting
from centroidal.session import temporary_settings
from centroidal.sources.store import Table
from tests import brute_force
from tests.support import SQL, assert_same_rows, points_frame, collect_rows, run_sql


def forbid_fetching_vectors(patch: pytest.MonkeyPatch, dataframe_cls: type) -> None:
    original_collect = dataframe_cls.collect

    def collect_scalars_only(df):
        assert not any(dtype == "binary" or "array" in dtype for _, dtype in df.dtypes)
        return original_collect(df)

    patch.setattr(dataframe_cls, "collect", collect_scalars_only)
    patch.setattr(dataframe_cls, "toArrow", None)
    patch.setattr(SparkContext, "broadcast", None)


def test_matches_broadcast_fit_across_ranges_and_tiles_with_ties_and_empty_cluster(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-2, 3, (150, 2)) + 20 * rng.integers(3, size=(150, 2))
    points_df = points_frame(spark, vectors)
    initial_centroids = Centroids(
        np.arange(-6, 6) * 2**40,
        np.vstack([vectors[:9], [[900, 900]], vectors[:2]]).astype(float),
    )
    with PointBlocks(points_df) as blocks:
        expected = refine(blocks, initial_centroids)
    centroids_df = initial_centroids.to_frame(spark)
    with PointTiles(points_df, tile_cells=60) as tiles:
        with monkeypatch.context() as patch:
            forbid_fetching_vectors(patch, type(points_df))
            clusters_df = fit_partitioned(tiles, centroids_df, range_cells=6).clusters
            assigned_df = assign_partitioned(tiles, clusters_df, range_cells=6)
        assert_same_rows(clusters_df, expected.clusters(spark))
        spark.catalog.clearCache()
        assert_same_rows(assigned_df, expected.assign(points_df))
    assert 0 in expected.sizes and 2 < expected.iterations < 20


def test_job_initialized_from_first_points_matches_baseline_fit(
    spark, odd_data, tmp_path
):
    result_df = fitting.kmeans_partitioned(
        spark, odd_data, str(tmp_path), k=4, max_passes=20, with_assignments=True
    )
    assert_same_rows(result_df, run_sql(SQL["kmeans_centroids"], odd_data))
    assignments = run_sql(
        f"FROM ({SQL['kmeans_assignments']}) WHERE cluster_id IS NOT NULL", odd_data
    )
    assert_same_rows(
        Table(spark, tmp_path / "partitioned_assignments").read(), assignments
    )


@pytest.mark.parametrize("rank_limit, max_passes", [(1000, 20), (2, 2)])
def test_relocation_of_many_empty_clusters_matches_broadcast_fit(
    spark, monkeypatch, rank_limit, max_passes
):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [rng.integers(-1, 2, (80, 2)) + 20 * rng.integers(3, size=(80, 2)), [[300, 0]]]
    )
    points_df = points_frame(spark, vectors)
    rules = RELOCATING.limited_to(max_passes)
    initial_centroids = Centroids(
        np.arange(-5, 5) * 7, vectors[[0, 1] * 5].astype(float)
    )
    with PointBlocks(points_df) as blocks:
        expected = refine(blocks, initial_centroids, rules)
    np.testing.assert_allclose(
        expected.centroids.vectors,
        brute_force.relocating_lloyd(vectors, initial_centroids.vectors, max_passes)[0],
    )
    centroids_df = initial_centroids.to_frame(spark)
    spark_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(rank_limit)}
    with PointTiles(points_df, tile_cells=60) as tiles, temporary_settings(
        spark, spark_conf
    ), monkeypatch.context() as patch:
        forbid_fetching_vectors(patch, type(points_df))
        clusters_df, relocations_df = fit_partitioned(
            tiles, centroids_df, rules, range_cells=6
        )
    assert_same_rows(clusters_df, expected.clusters(spark))
    assert_same_rows(relocations_df, expected.relocated_points(spark))
    assert len(expected.takeovers) >= 8


@pytest.mark.parametrize(
    "name, options",
    [
        ("kmeans_relocate_empty", {}),
        ("kmeans_warm_start", {}),
        ("kmeans_large_k", {"k": 3}),
    ],
)
def test_jobs_fall_back_to_partitioned_fit_for_oversized_model(
    spark, odd_data, monkeypatch, name, options
):
    expected = collect_rows(JOBS[name](spark, odd_data, max_passes=2, **options))
    with monkeypatch.context() as patch:
        patch.setattr(centroids, "MAX_MODEL_CELLS", 130)
        patch.setattr(SparkContext, "broadcast", None)
        result_df = JOBS[name](spark, odd_data, max_passes=2, **options)
    assert_same_rows(result_df, expected)


def test_search_and_aggregation_peak_memory_is_below_full_tile_size():
    points = (
        np.random.default_rng(6)
        .normal(size=(partitioned.LARGE_TILE_CELLS // 64, 64))
        .astype(np.float32)
    )
    vectors = points[:300].astype(np.float64)
    expected = find_nearest_centroids(points, vectors)
    tracemalloc.start()
    try:
        totals = partitioned._cluster_totals(
            Block(np.arange(len(points)), points), expected
        )
        assert tracemalloc.get_traced_memory()[1] < points.nbytes
        labels, distances = partitioned._nearest_in_range(points, vectors)
        assert tracemalloc.get_traced_memory()[1] < points.nbytes
    finally:
        tracemalloc.stop()
    counts, sums = cluster_sums(points, expected, len(vectors))
    assert np.array_equal(labels, expected) and np.array_equal(
        distances, sq_distances(points, vectors[expected])
    )
    assert np.array_equal(totals["n_points"], counts) and np.array_equal(
        to_matrix(totals["sums"]), sums
    )
