"""Models that exceed the broadcast limit are processed in chunks and produce the same results."""

from itertools import permutations

import numpy as np
import pytest

from centroidal.catalog import JOBS
from centroidal.operators import centroids
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.evaluation import assign_to_sets
from centroidal.operators.kmeans import Variant, fit_models
from centroidal.operators.lloyd import Rules
from centroidal.operators.matching import compute_cluster_agreement, match_table
from centroidal.session import create_local_dataframe
from tests import odd_tables
from tests.support import (
    SQL,
    assert_same_rows,
    points_frame,
    collect_rows,
    run_sql,
    write_table,
)


def test_fits_and_cluster_agreement_are_unchanged_above_broadcast_limit(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(40, 2)).tolist()
    points_df = create_local_dataframe(
        spark, list(enumerate(vectors)), "point_id bigint, features array<double>"
    ).coalesce(2)
    fit_specs = [
        (7, Variant("first", Rules(max_passes=2, trace=True))),
        (2, Variant("plusplus", Rules(max_passes=2))),
    ]
    with PointBlocks(points_df) as blocks:
        expected_models = fit_models(blocks, fit_specs)
        shifted = {
            "shifted": centroids.Centroids.numbered(
                expected_models[0].centroids.vectors[::-1] + 0.2
            )
        }
        expected_agreement = collect_rows(
            compute_cluster_agreement(blocks, expected_models[0].centroids, shifted)
        )
        monkeypatch.setattr(centroids, "MAX_BROADCAST_CELLS", 12)
        for model, expected in zip(fit_models(blocks, fit_specs), expected_models):
            assert np.array_equal(
                model.start_ids, expected.start_ids
            ) and np.array_equal(model.sizes, expected.sizes)
            np.testing.assert_allclose(
                model.centroids.vectors, expected.centroids.vectors
            )
            np.testing.assert_allclose(model.history, expected.history)
        assert_same_rows(
            compute_cluster_agreement(blocks, expected_models[0].centroids, shifted),
            expected_agreement,
        )


@pytest.mark.parametrize(
    "name",
    [
        "centroid_distances",
        "assignment_changes",
        "cluster_silhouette",
        "assign_codebook_approx",
        "stream_assign",
    ],
)
def test_scoring_jobs_collect_centroids_in_chunks_and_match_sql(
    spark, tmp_path, monkeypatch, name
):
    centroid_rows = [
        {
            "set_name": set_name,
            "cluster_id": 9 - index,
            "centroid": odd_tables.padded_vector(step * (index % 3)),
        }
        for set_name, step in [("serving", 2), ("candidate", 3), ("codebook", 1)]
        for index in range(4)
    ]
    write_table(tmp_path, "centroid_sets", centroid_rows)
    write_table(tmp_path, "points", odd_tables.points())
    write_table(tmp_path, "point_feed", odd_tables.point_feed())
    monkeypatch.setattr(centroids, "MAX_BROADCAST_CELLS", 130)
    expected = run_sql(SQL[name.removesuffix("_approx")], tmp_path)
    dataframe_cls = type(spark.range(0))
    collected_tables = []
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
        result_df = JOBS[name](spark, str(tmp_path))
    assert_same_rows(result_df, expected)
    assert expected.num_rows
    assert (
        max(
            len(table) for table in collected_tables if "centroid" in table.column_names
        )
        < 4
    )


def test_small_centroid_sets_share_scans(spark):
    sizes = {**{f"small {number:02}": 1 for number in range(12)}, "large": 9, "tail": 2}
    rows = [
        (name, cluster_id, [cluster_id - 0.25])
        for name, size in sizes.items()
        for cluster_id in range(size)
    ]
    centroid_sets_df = create_local_dataframe(
        spark, rows, "set_name string, cluster_id bigint, centroid array<double>"
    )
    assigned_df = assign_to_sets(
        points_frame(spark, [[7]]), centroid_sets_df, 1, max_cells=8
    )
    nearest = {name: min(size - 1, 7) for name, size in sizes.items()}
    assert sorted(assigned_df.select("set_name", "cluster_id").collect()) == sorted(
        nearest.items()
    )
    assert (
        assigned_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        <= 6
    )


@pytest.mark.parametrize("seed", range(3))
def test_matching_is_optimal_when_fetching_one_pair_per_row_at_a_time(spark, seed):
    rng = np.random.default_rng(seed)
    weights = (
        rng.integers(0, 9, (6, 6)) * (rng.random((6, 6)) < 0.6) * [9, 3, 1, 1, 1, 0]
    )
    cells = [
        (int(row), int(column), int(weights[row, column]))
        for row, column in np.argwhere(weights)
    ]
    columns, matched_weights = match_table(
        create_local_dataframe(
            spark, cells, "row bigint, column bigint, weight bigint"
        ),
        6,
        per_row=1,
    )
    assert (
        sorted(columns) == list(range(6))
        and matched_weights == weights[range(6), columns].tolist()
    )
    assert sum(matched_weights) == max(
        weights[range(6), permutation].sum() for permutation in permutations(range(6))
    )


@pytest.mark.parametrize("name", ["kmeans_history", "kmeans_minibatch"])
def test_in_memory_fits_reject_oversized_model(spark, odd_data, monkeypatch, name):
    monkeypatch.setattr(centroids, "MAX_MODEL_CELLS", 130)
    with pytest.raises(centroids.ModelTooLargeError):
        JOBS[name](spark, odd_data)
