"""Local (per-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from centroidal.operators.relational import broadcast_if_small, lookup_join
from centroidal.sources.paths import Scratch


def compute_local_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges (`node`, `root`) with node > root.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star,
    which takes few iterations even for long chains. Each step only computes minima, which are aggregated
    map-side, and joins them back in a way that lets Spark split skewed, high-degree nodes. The edges of
    each iteration, including the final result, are written to `scratch`.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    edges = scratch.write(edges.distinct())
    while True:
        symmetric_edges = edges.union(edges.select(root, node))
        neighbours = scratch.write(
            symmetric_edges.groupBy("node")
            .agg(F.min("root").alias("least"), count("*").alias("degree"))
            .filter((min_neighbour < node) & (col("degree") > 1))
            .select(node.alias("root"), "least")
        )
        n_unconverged = neighbours.count()
        if not n_unconverged:
            return edges
        # Large star: redirect each node's incoming edges to its smallest neighbour.
        large_star = edges.join(
            broadcast_if_small(neighbours, 24, n_unconverged), "root", "left"
        )
        large_star = large_star.select(
            "node", coalesce(min_neighbour, root).alias("root")
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = broadcast_if_small(
            large_star.groupBy("node").agg(F.min("root").alias("least")),
            40,
            edges.count(),
        )
        small_star = lookup_join(large_star, min_roots, ["node"], "inner")
        small_star = small_star.select(
            when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )
        previous_edges = edges
        edges = scratch.write(small_star.distinct())
        scratch.release(previous_edges, neighbours)
