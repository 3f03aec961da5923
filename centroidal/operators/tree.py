"""Hierarchical k-means: build a tree by recursively splitting clusters (Fukunaga and Narendra, 1975).

Flat k-means compares every point with every centroid, which does not scale to millions of centroids. A tree of depth d
and branching factor b has up to b^d leaves, and finding a point's leaf takes b * d distance computations. Each level is
trained in one grouped fit, so centroids stay in a DataFrame, large nodes are sharded, and shuffle volume per level
scales only with the points. The trade-off is that a point's assigned leaf is not always its nearest leaf.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from centroidal.operators.grouped import assign_groups, fit_groups
from centroidal.operators.kmeans import VARIANTS, Variant
from centroidal.operators.relational import lookup_join
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import Scratch, materialize

ROOT = 0


def _assign_to_root(points: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    columns = dict.fromkeys([*keep_cols, "point_id", "features"])
    return points.select(lit(ROOT).cast("bigint").alias("node_id"), *columns)


def _assign_to_nearest_child(
    members: DataFrame, children: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Assign points to the nearest child of their `node_id` and add `sq_distance`. Drop points already in a leaf."""
    members = members.drop("sq_distance").withColumnRenamed("node_id", "parent_id")
    keep_cols = members.drop("parent_id").columns
    clusters = children.withColumnRenamed("node_id", "cluster_id")
    assigned = assign_groups(members, clusters, "parent_id", keep_cols, sizes=sizes)
    return assigned.drop("parent_id").withColumnRenamed("cluster_id", "node_id")


def fit_tree(
    points: DataFrame,
    branching: int,
    depth: int,
    min_points: int = 0,
    variant: Variant = VARIANTS["baseline"],
) -> DataFrame:
    """Fit a tree on valid points with a unique `point_id` and return one row per non-root node.

    The columns are `level` (1-based), `node_id`, `parent_id`, `centroid`, `n_points`, `cost` and `is_leaf`.
    Cluster c of node p becomes node `p * branching + c + 1`; empty clusters are dropped. A node is not split if it
    has fewer than `max(min_points, branching)` points or if all its points are identical. The root is always split,
    so an input with fewer than `branching` points raises a ValueError.
    """
    if branching < 2 or depth < 1 or branching**depth >= 1 << 62:
        raise ValueError(
            f"Cannot number a tree of depth {depth} with {branching} children per node"
        )
    n_points, dimensions = points.agg(count("*"), F.max(size("features"))).first()
    if n_points < branching:
        raise ValueError(
            f"Cannot form {branching} clusters from {n_points} usable points"
        )
    members, levels = _assign_to_root(points), []
    root = [(ROOT, n_points, False)]
    parents = create_local_dataframe(
        points.sparkSession, root, "node_id bigint, n_points bigint, is_leaf boolean"
    )
    is_unsplittable = (col("n_points") < max(min_points, branching)) | (
        col("cost") == 0
    )
    with Scratch() as scratch:
        while True:
            shapes = parents.withColumns(
                {"dimensions": lit(dimensions), "k": when(~col("is_leaf"), branching)}
            )
            nodes = fit_groups(members, shapes, "node_id", variant).withColumnRenamed(
                "node_id", "parent_id"
            )
            nodes = nodes.filter(col("n_points") > 0).select(
                lit(len(levels) + 1).alias("level"),
                (col("parent_id") * branching + col("cluster_id") + 1).alias("node_id"),
                "parent_id",
                "centroid",
                "n_points",
                "cost",
                (is_unsplittable | lit(len(levels) + 1 == depth)).alias("is_leaf"),
            )
            levels.append(parents := materialize(nodes))
            if parents.filter(~col("is_leaf")).isEmpty():
                return reduce(DataFrame.union, levels)
            prev_members, members = members, scratch.write(
                _assign_to_nearest_child(members, parents)
            )
            scratch.release(prev_members)


def find_leaves(
    points: DataFrame, tree: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Assign each valid point to a leaf and return its `keep_cols` with the leaf's `node_id` and `sq_distance`.

    Points descend to the nearest child at each node, with ties broken by lowest id. Node sizes are recomputed at each
    level, so the input may be much larger than the training data or distributed differently.
    """
    members = _assign_to_root(points, keep_cols)
    leaf_assignments = []
    with Scratch() as scratch:
        for level in range(
            1, tree.agg(coalesce(F.max("level"), lit(1))).first()[0] + 1
        ):
            nodes = tree.filter(col("level") == level)
            sizes = members.groupBy(col("node_id").alias("parent_id")).agg(
                F.sum(size("features")).alias("cells")
            )
            prev_members, members = members, scratch.write(
                _assign_to_nearest_child(members, nodes, scratch.write(sizes))
            )
            scratch.release(prev_members)
            assigned, leaves = members.select(
                *keep_cols, "node_id", "sq_distance"
            ), nodes.filter("is_leaf").select("node_id")
            leaf_assignments.append(
                materialize(lookup_join(assigned, leaves, ["node_id"], "left_semi"))
            )
    return reduce(DataFrame.union, leaf_assignments)
