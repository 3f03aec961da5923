"""Check fits with implementation-specific initialization or rounding against brute force and cost bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from centroidal.operators import blocks as blocks_module
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.kmeans import VARIANTS, KMeansModel, Variant, kmeans
from centroidal.operators.library_fit import fit_mllib_centroids
from centroidal.operators.lloyd import Fit, Rules, converge, passes
from centroidal.operators.resumable import resume_fit
from centroidal.plans import fitting
from centroidal.plans.inputs import read_valid_points
from centroidal.session import create_local_dataframe
from centroidal.sources.store import Table, filter_quarantined
from tests import brute_force
from tests.odd_tables import INVALID_VECTORS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    points_frame,
    collect_rows,
)


def verify_total_cost(result, points) -> float:
    """Check the reported cluster sizes and costs against brute force and return the total cost."""
    clusters = sorted(collect_rows(result), key=lambda row: row["cluster_id"])
    sizes, costs = brute_force.sizes_and_costs(
        points, [row["centroid"] for row in clusters]
    )
    assert [row["n_points"] for row in clusters] == sizes
    assert [row["cost"] for row in clusters] == pytest.approx(costs)
    return sum(costs)


def test_small_fit_matches_hand_computed_result(spark):
    model = kmeans(
        points_frame(spark, [[0], [1], [10], [11]]),
        1,
        k=2,
        variant=Variant(rules=Rules(trace=True)),
    )
    assert model.centroids.vectors.tolist() == [[0.5], [10.5]]
    assert (model.sizes.tolist(), model.cost) == ([2, 2], 1.0)
    assert [(record.n_changed, record.moved) for record in model.history] == [
        (4, True),
        (1, True),
        (0, False),
    ]


def test_cluster_with_duplicate_initial_centroid_starts_empty_then_gains_points(spark):
    model = kmeans(
        points_frame(spark, [[1], [1], [9], [9]]),
        1,
        k=2,
        variant=Variant(rules=Rules(trace=True)),
    )
    assert [record.n_empty for record in model.history] == [1, 0, 0]
    assert model.centroids.vectors.tolist() == [[9.0], [1.0]]


def test_boundary_values_of_k_and_max_passes(spark):
    points_df = points_frame(spark, [[0], [2], [4], [6], [8], [math.nan], [1, 2]])
    assert kmeans(points_df, 1, k=1).centroids.vectors.tolist() == [[4.0]]
    unlabelled = kmeans(points_df, 1, k=0)
    assert (unlabelled.k, unlabelled.iterations, unlabelled.cost) == (5, 1, 0.0)
    unfitted = kmeans(points_df, 1, k=2, variant=Variant().limited_to(0))
    assert (unfitted.iterations, unfitted.centroids.vectors.tolist()) == (
        0,
        [[0.0], [2.0]],
    )
    with pytest.raises(ValueError, match="6 clusters from 5"):
        kmeans(points_df, 1, k=6)


def test_integer_features_and_string_labels(spark):
    rows = [(1, [0], "low"), (2, [9], "high"), (3, [1], None), (4, [10], "high")]
    model = kmeans(
        create_local_dataframe(
            spark, rows, "point_id int, features array<int>, label string"
        ),
        1,
    )
    assert model.centroids.vectors.tolist() == [[0.5], [9.5]]
    large_df = spark.range(40_000).select(array(col("id") % 10).alias("features"))
    assert (
        model.assign(large_df.coalesce(1), keep=[]).agg(F.sum("cluster_id")).first()[0]
        == 16_000
    )


def test_mllib_fit_is_independent_of_input_partitioning(spark, small_data):
    points_df = read_valid_points(spark, small_data)
    original, repartitioned = (
        fit_mllib_centroids(df, max_passes=2, partitions=3)[0]
        for df in (points_df, points_df.repartition(4))
    )
    np.testing.assert_allclose(original.vectors, repartitioned.vectors, atol=1e-9)


@pytest.mark.parametrize("name", VARIANTS)
def test_fit_is_independent_of_row_order_and_partitioning(spark, small_data, name):
    points_df = read_valid_points(spark, small_data)
    original = kmeans(points_df, 64, variant=VARIANTS[name])
    shuffled = kmeans(
        points_df.repartition(7).sortWithinPartitions(desc("point_id")),
        64,
        variant=VARIANTS[name],
    )
    assert (original.start_ids.tolist(), original.iterations) == (
        shuffled.start_ids.tolist(),
        shuffled.iterations,
    )
    np.testing.assert_allclose(
        original.centroids.vectors, shuffled.centroids.vectors, atol=1e-12
    )


def test_multi_stage_aggregation_matches_direct_aggregation(
    spark, small_data, monkeypatch
):
    points_df = read_valid_points(spark, small_data).repartition(9)
    variant = VARIANTS["plusplus"].limited_to(2)
    direct = kmeans(points_df, 64, variant=variant)
    monkeypatch.setattr(blocks_module, "_MAX_COLLECTED_BYTES", 1)
    monkeypatch.setattr(blocks_module, "_MAX_FAN_IN", 3)
    staged = kmeans(points_df, 64, variant=variant)
    assert staged.start_ids.tolist() == direct.start_ids.tolist()
    np.testing.assert_allclose(
        staged.centroids.vectors, direct.centroids.vectors, atol=1e-12
    )


def test_fit_continues_after_cache_eviction(spark, small_data):
    _, vectors, _ = brute_force.stored_points(small_data)
    with PointBlocks(read_valid_points(spark, small_data).repartition(3)) as blocks:
        fits = next(passes(blocks, [Fit(vectors[:10])]))
        spark.catalog.clearCache()
        (fit,) = converge(blocks, fits)
    expected, iterations = brute_force.lloyd(vectors, vectors[:10])
    assert fit.iterations == iterations
    np.testing.assert_allclose(fit.centroids, expected, atol=1e-12)


def test_float32_fit_cost_is_close_to_float64(spark, any_data):
    _, vectors, labels = brute_force.stored_points(any_data)
    expected, _ = brute_force.lloyd(vectors, vectors[: len(set(labels) - {None})])
    clusters = collect_rows(fitting.kmeans_float32(spark, any_data))
    assert verify_total_cost(clusters, vectors) == pytest.approx(
        brute_force.cost(vectors, expected), rel=1e-3
    )
    assert 2 <= clusters[0]["iterations"] <= 20


def test_plusplus_init_selects_well_spread_points(spark, any_data):
    ids, vectors, labels = brute_force.stored_points(any_data)
    initial_clusters = collect_rows(fitting.init_plusplus(spark, any_data))
    assert len({tuple(row["centroid"]) for row in initial_clusters}) == len(
        set(labels) - {None}
    )
    assert all(
        row["centroid"] == vectors[ids.index(row["point_id"])].tolist()
        for row in initial_clusters
    )
    assert verify_total_cost(
        initial_clusters, vectors
    ) <= 3.5 * brute_force.label_mean_cost(vectors, labels)


def test_plusplus_init_selects_all_distinct_vectors_before_duplicates(spark):
    points_df = points_frame(
        spark, [[0]] * 500 + [[1e6]] * 500 + [[1e3]] * 200 + [[1], [1e-3]]
    )
    init_only = Variant("plusplus").limited_to(0)
    assert sorted(kmeans(points_df, 1, 5, init_only).centroids.vectors[:, 0]) == [
        0,
        1e-3,
        1,
        1e3,
        1e6,
    ]
    larger_model = kmeans(points_df, 1, 8, init_only)
    assert (len(set(larger_model.start_ids)), larger_model.cost) == (8, 0.0)


def test_plusplus_fit_is_low_cost_deterministic_and_saved(spark, any_data, tmp_path):
    _, vectors, labels = brute_force.stored_points(any_data)
    clusters = collect_rows(fitting.kmeans_plusplus(spark, any_data, str(tmp_path)))
    assert verify_total_cost(clusters, vectors) <= 1.5 * brute_force.label_mean_cost(
        vectors, labels
    )
    assert collect_rows(fitting.kmeans_plusplus(spark, any_data)) == clusters
    assert (
        collect_rows(
            KMeansModel.load(Table(spark, tmp_path / "plusplus_model")).clusters(spark)
        )
        == clusters
    )


def test_mllib_fit(spark, any_data):
    _, vectors, labels = brute_force.stored_points(any_data)
    clusters_df = fitting.kmeans_mllib(spark, any_data)
    assert verify_total_cost(clusters_df, vectors) <= 1.5 * brute_force.label_mean_cost(
        vectors, labels
    )
    (single_cluster,) = collect_rows(fitting.kmeans_mllib(spark, any_data, k=1))
    assert single_cluster["centroid"] == pytest.approx(vectors.mean(axis=0))


def test_random_restarts_report_each_fit_and_save_best_model(spark, any_data, tmp_path):
    ids, vectors, _ = brute_force.stored_points(any_data)
    fits = collect_rows(fitting.kmeans_random_restarts(spark, any_data, str(tmp_path)))
    assert [row["seed"] for row in fits] == [42, 43, 44, 45, 46]
    assert len({tuple(row["start_ids"]) for row in fits}) == 5
    for row in fits:
        assert len(set(row["start_ids"])) == len(row["start_ids"])
        centroids, iterations = brute_force.lloyd(
            vectors, vectors[[ids.index(point_id) for point_id in row["start_ids"]]]
        )
        assert (row["iterations"], row["cost"]) == (
            iterations,
            pytest.approx(brute_force.cost(vectors, centroids)),
        )
    best = min(fits, key=lambda row: (row["cost"], row["seed"]))
    assert [row for row in fits if row["is_best"]] == [best]
    assert KMeansModel.load(
        Table(spark, tmp_path / "best_model")
    ).cost == pytest.approx(best["cost"])


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
@pytest.mark.parametrize("job", [fitting.kmeans_minibatch, fitting.kmeans_sample_fit])
def test_approximate_fit_cost_is_close_to_full_batch(spark, request, data, job):
    data_dir = request.getfixturevalue(data)
    _, vectors, _ = brute_force.stored_points(data_dir)
    full_batch_centroids, _ = brute_force.lloyd(
        vectors, brute_force.read_centroid_set(data_dir, "serving")
    )
    clusters = collect_rows(job(spark, data_dir))
    assert verify_total_cost(clusters, vectors) <= 1.05 * brute_force.cost(
        vectors, full_batch_centroids
    )
    assert_same_rows(job(spark, data_dir), clusters)
    if "n_sampled" in clusters[0]:
        fraction = min(1, max(0.1, 1000 / len(vectors)))
        assert abs(clusters[0]["n_sampled"] - len(vectors) * fraction) <= 6 * math.sqrt(
            len(vectors) * fraction * (1 - fraction)
        )


@pytest.mark.parametrize("job", [fitting.kmeans_minibatch, fitting.kmeans_sample_fit])
def test_approximate_fits_preserve_ids_and_empty_clusters(spark, odd_data, job):
    clusters = {row["cluster_id"]: row for row in collect_rows(job(spark, odd_data))}
    verify_total_cost(list(clusters.values()), brute_force.stored_points(odd_data)[1])
    assert sorted(clusters) == [-2, 7, 9, 11, 40]
    assert (clusters[40]["n_points"], clusters[40]["centroid"][0]) == (0, -900)


def test_variant_agreement_counts_points_under_optimal_matching(spark, any_data):
    _, vectors, _ = brute_force.stored_points(any_data)
    labels = {}
    for name, variant in VARIANTS.items():
        model = kmeans(read_valid_points(spark, any_data), 64, variant=variant)
        labels[name] = brute_force.all_sq_distances(
            vectors, model.centroids.vectors
        ).argmin(axis=1)
    rows = collect_rows(fitting.variant_agreement(spark, any_data))
    assert len({(row["variant"], row["matched_cluster_id"]) for row in rows}) == len(
        rows
    )
    for row in rows:
        in_cluster = labels["baseline"] == row["cluster_id"]
        assert row["n_points"] == in_cluster.sum()
        assert (
            row["n_differing"]
            == (labels[row["variant"]][in_cluster] != row["matched_cluster_id"]).sum()
        )
    assert {row["agreement"] for row in rows if row["variant"] == "float32"} == {1.0}


@pytest.mark.parametrize("name", ["baseline", "float32"])
def test_resumed_fit_ignores_partial_checkpoint_and_skips_completed_iterations(
    spark, small_data, tmp_path, name
):
    state = Table(spark, tmp_path)
    variant = VARIANTS[name]
    with PointBlocks(read_valid_points(spark, small_data)) as blocks:
        resume_fit(blocks, state, variant=variant, pass_budget=2)
        # Simulate the files left by an interrupted write.
        partial_commit_dir = tmp_path / "commit=0000000003-part-0badc0de"
        partial_commit_dir.mkdir()
        (partial_commit_dir / "part-00000.parquet").write_bytes(
            b"PAR1 made-up remains of a stopped write"
        )
        history = collect_rows(resume_fit(blocks, state, variant=variant))
        commits = state.commits()
        assert_same_rows(resume_fit(blocks, state, variant=variant), history)
    uninterrupted = kmeans(read_valid_points(spark, small_data), 64, variant=variant)
    assert state.commits() == commits
    assert {(row["iteration"], row["attempt"]) for row in history} == {
        (iteration, 1 + (iteration > 2))
        for iteration in range(1, uninterrupted.iterations + 1)
    }
    final_clusters = sorted(
        (row["cluster_id"], row["centroid"])
        for row in history
        if row["iteration"] == uninterrupted.iterations
    )
    assert [
        centroid for _, centroid in final_clusters
    ] == uninterrupted.centroids.vectors.tolist()


def test_jobs_write_output_tables(spark, odd_data, tmp_path):
    assert_matches_sql(spark, "fit_save_score", odd_data, output_dir=str(tmp_path))
    assert filter_quarantined(
        Table(spark, tmp_path / "scored_events").read()
    ).count() == len(INVALID_VECTORS)
    assert {
        (row.k, row.dimensions)
        for row in Table(spark, tmp_path / "model").read().collect()
    } == {(4, 64)}

    fitting.kmeans_assignments(spark, odd_data, str(tmp_path))
    assert len(list(tmp_path.glob("assignments/*/cluster_id=[0-9]"))) == 4

    fitting.kmeans_warm_start(spark, odd_data, str(tmp_path))
    refined = (
        Table(spark, tmp_path / "refined_centroid_set")
        .read()
        .orderBy("cluster_id")
        .collect()
    )
    assert [(row.set_name, row.cluster_id) for row in refined] == [
        ("candidate_refined", cluster_id) for cluster_id in (-2, 0, 7, 8)
    ]
