"""Scoring beyond the broadcast limit, approximate scoring, and merging a feed more than once."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from centroidal.operators.assign import assign_from_centroid_table
from centroidal.operators.evaluation import (
    assign_to_sets,
    with_cluster_stats,
    compute_centroid_updates,
)
from centroidal.operators.feed import assignment_table, current_assignments
from centroidal.operators.lloyd import DOUBLE_PRECISION
from centroidal.plans import scoring
from centroidal.plans.inputs import (
    read_centroid_set,
    centroid_sets,
    load_centroids,
    read_valid_points,
)
from centroidal.sources.store import Table
from tests import brute_force, odd_tables
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    parquet_files,
    collect_rows,
    run_sql,
    write_table,
)


def test_centroids_beyond_the_broadcast_limit_are_taken_in_parts(spark, odd_data):
    points = read_valid_points(spark, odd_data)
    codebook = read_centroid_set(spark, odd_data, "codebook")
    in_parts = assign_from_centroid_table(
        points, codebook, 64, ["point_id"], runner_up=True, max_cells=64 * 20
    )
    assert_same_rows(
        in_parts,
        assign_from_centroid_table(points, codebook, 64, ["point_id"], runner_up=True),
    )


@pytest.mark.parametrize("max_cells", [64 * 11, 64 * 100])
def test_update_step_on_both_sides_of_the_broadcast_limit(spark, small_data, max_cells):
    points = read_valid_points(spark, small_data)
    centroids = read_centroid_set(spark, small_data, "candidate")
    moves = compute_centroid_updates(
        points, centroids, 64, DOUBLE_PRECISION.tolerance, max_cells
    )
    assert_same_rows(moves, run_sql(SQL["centroid_update_step"], small_data))


def test_sets_beyond_the_broadcast_limit_are_scored_one_by_one(spark, odd_data):
    sets = centroid_sets(spark, odd_data)
    assigned = assign_to_sets(
        read_valid_points(spark, odd_data), sets, 64, max_cells=64 * 30
    )
    extents = with_cluster_stats(
        assigned, sets.drop("centroid"), ["set_name", "cluster_id"]
    )
    assert_same_rows(extents, run_sql(SQL["cluster_sizes"], odd_data))


@pytest.mark.parametrize(
    "name",
    ["assign_nearest", "assignment_changes", "cluster_silhouette", "assign_codebook"],
)
def test_sets_of_one_centroid_or_none(spark, tmp_path, name):
    write_table(tmp_path, "points", odd_tables.points())
    only = {"cluster_id": 3, "centroid": odd_tables.padded_vector(1)}
    write_table(
        tmp_path,
        "centroid_sets",
        [{"set_name": "serving", **only}, {"set_name": "candidate", **only}],
    )
    assert_matches_sql(spark, name, tmp_path)


def test_approximate_assignment_is_nearly_always_exact(spark, any_data):
    ids, vectors, _ = brute_force.stored_points(any_data)
    codebook = load_centroids(spark, any_data, "codebook")
    distances = np.sqrt(brute_force.all_sq_distances(vectors, codebook.vectors))
    rows = scoring.assign_codebook_approx(spark, any_data).orderBy("point_id").collect()
    assert [row.point_id for row in rows] == ids
    found = distances[
        np.arange(len(ids)),
        np.searchsorted(codebook.ids, [row.cluster_id for row in rows]),
    ]
    assert [row.distance for row in rows] == pytest.approx(found)
    assert np.mean(found == distances.min(axis=1)) >= 0.95
    assert found.sum() <= 1.01 * distances.min(axis=1).sum()
    assert len(
        {(tuple(vector), row.cluster_id) for vector, row in zip(vectors, rows)}
    ) == len(set(map(tuple, vectors)))


def test_distance_quantiles(spark, any_data):
    centroids = load_centroids(spark, any_data, "serving")
    distances = np.sqrt(
        brute_force.all_sq_distances(
            brute_force.stored_points(any_data)[1], centroids.vectors
        )
    )
    rows = scoring.distance_quantiles(spark, any_data).collect()
    assert sum(row.n_points for row in rows) == len(distances)
    for row in rows:
        values = np.sort(
            distances.min(axis=1)[
                centroids.ids[distances.argmin(axis=1)] == row.cluster_id
            ]
        )
        assert (row.n_points, row.max_distance) == (
            len(values),
            pytest.approx(values[-1]),
        )
        assert brute_force.quantiles_match(row, values)


def test_merging_a_feed_in_any_parts_or_twice_gives_the_same_assignments(
    spark, odd_data, tmp_path
):
    events = odd_tables.point_feed()
    for name, part in {
        "later": events[9:],
        "earlier": events[:9],
        "again": events[::2],
    }.items():
        write_table(tmp_path / name, "point_feed", part)
        write_table(tmp_path / name, "points", odd_tables.points())
        write_table(tmp_path / name, "centroid_sets", odd_tables.centroid_sets())
        written = parquet_files(tmp_path / "out")
        changes = scoring.assignments_upsert(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
    assert_same_rows(changes, run_sql(SQL["assignments_upsert"], odd_data))
    assert parquet_files(tmp_path / "out") == written
    table = current_assignments(
        assignment_table(spark, str(tmp_path / "out" / "current_assignments")).read()
    )
    expected_ids = {
        *brute_force.stored_points(odd_data)[0],
        *(row["point_id"] for row in collect_rows(changes)),
    }
    assert sorted(row.point_id for row in table.collect()) == sorted(expected_ids)


def test_merging_points_again_leaves_the_same_points(spark, odd_data, tmp_path):
    merged = assert_matches_sql(
        spark, "points_upsert", odd_data, output_dir=str(tmp_path / "out")
    )
    invalid = Table(spark, tmp_path / "out" / "invalid_events").read()
    assert invalid.filter(col("reason").isNotNull()).count() == len(
        odd_tables.INVALID_VECTORS
    )
    write_table(tmp_path / "next", "points", merged)
    write_table(tmp_path / "next", "point_feed", odd_tables.point_feed())
    again = assert_matches_sql(spark, "points_upsert", tmp_path / "next")
    assert_same_rows(
        [row | {"outcome": ""} for row in again],
        [row | {"outcome": ""} for row in merged],
    )
