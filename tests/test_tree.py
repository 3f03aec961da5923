"""A k-means tree matches recursive k-means, and leaf assignment matches a reference tree traversal."""

import numpy as np
import pytest

from centroidal.operators.kmeans import Variant
from centroidal.operators.tree import ROOT, find_leaves, fit_tree
from centroidal.plans import fitting
from tests import brute_force
from tests.support import assert_same_rows, points_frame, collect_rows, read_table_rows

BRANCHING, DEPTH, MIN_POINTS, PASSES = 3, 3, 12, 4

_RANDOM = np.random.default_rng(6)

# The first two points are equal and the next two are outliers. A third duplicate two vectors, leaving a cluster empty.
_COPIES = np.repeat([[40, 40], [40, 41]], [100, 15], axis=0)
VECTORS = np.vstack(
    [np.ones((2, 2)), [[500, 0], [501, 3]], _RANDOM.normal(size=(200, 2)), _COPIES]
)


def build_reference_tree(
    points: np.ndarray, parent_id: int = ROOT, level: int = 1
) -> list[dict]:
    centroids = brute_force.lloyd(points, points[:BRANCHING], PASSES)[0]
    labels = brute_force.all_sq_distances(points, centroids).argmin(axis=1)
    nodes = []
    for cluster, (size, cost) in enumerate(
        zip(*brute_force.sizes_and_costs(points, centroids))
    ):
        node_id = parent_id * BRANCHING + cluster + 1
        is_leaf = level == DEPTH or size < MIN_POINTS or cost == 0
        node = {
            "level": level,
            "node_id": node_id,
            "parent_id": parent_id,
            "centroid": centroids[cluster].tolist(),
        }
        nodes += (
            [node | {"n_points": size, "cost": cost, "is_leaf": is_leaf}]
            if size
            else []
        )
        nodes += (
            []
            if is_leaf
            else build_reference_tree(points[labels == cluster], node_id, level + 1)
        )
    return nodes


def find_leaf(nodes: list[dict], vector: np.ndarray) -> dict:
    node_id = ROOT
    while children := [child for child in nodes if child["parent_id"] == node_id]:
        sq_distance, node_id = min(
            (float(((vector - child["centroid"]) ** 2).sum()), child["node_id"])
            for child in children
        )
    return {"node_id": node_id, "sq_distance": sq_distance}


@pytest.fixture(scope="module")
def tree(spark):
    points = points_frame(spark, VECTORS).repartition(3)
    return fit_tree(points, BRANCHING, DEPTH, MIN_POINTS, Variant().limited_to(PASSES))


def test_tree_matches_recursive_kmeans_and_leaves_cover_all_points(tree):
    assert_same_rows(tree, build_reference_tree(VECTORS))
    leaves = [node for node in collect_rows(tree) if node["is_leaf"]]
    assert sum(leaf["n_points"] for leaf in leaves) == len(VECTORS)
    assert {leaf["level"] for leaf in leaves} >= {1, DEPTH}
    assert any(leaf["n_points"] == 100 and leaf["level"] < DEPTH for leaf in leaves)


def test_find_leaves_matches_reference_traversal(spark, tree):
    vectors = np.vstack(
        [VECTORS[::5], 30 * np.random.default_rng(7).normal(size=(60, 2))]
    )
    nodes = collect_rows(tree)
    expected = [
        {"point_id": point_id, **find_leaf(nodes, vector)}
        for point_id, vector in enumerate(vectors)
    ]
    assert_same_rows(
        find_leaves(points_frame(spark, vectors), tree, ["point_id"]), expected
    )
    assert find_leaves(points_frame(spark, []), tree, ["point_id"]).isEmpty()


def test_feed_is_scored_with_saved_tree(spark, odd_data, tmp_path):
    nodes = collect_rows(
        fitting.kmeans_tree(
            spark, odd_data, str(tmp_path), branching=4, depth=1, start="plusplus"
        )
    )
    events = {row["event_id"]: row for row in read_table_rows(odd_data, "point_feed")}
    expected = [
        {
            "event_id": event_id,
            "point_id": event["point_id"],
            **find_leaf(nodes, np.array(event["features"])),
        }
        for event_id, event in events.items()
        if brute_force.is_valid_vector(event["features"])
    ]
    assert_same_rows(fitting.tree_score_feed(spark, odd_data, str(tmp_path)), expected)
    assert len(nodes) == 4


@pytest.mark.parametrize("branching, depth", [(1, 3), (2, 0), (1000, 7), (400, 1)])
def test_rejects_invalid_branching_or_depth(spark, branching, depth):
    with pytest.raises(ValueError, match="Cannot"):
        fit_tree(points_frame(spark, VECTORS), branching, depth)
