"""Library-style k-means: empty-cluster relocation with a relative tolerance, or Spark MLlib's implementation."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, size

from centroidal.functions.vectors import resolve_cluster_count
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids, explode_vector
from centroidal.operators.kmeans import (
    KMeansModel,
    Variant,
    choose_k,
    fit_models,
    refine,
)
from centroidal.operators.lloyd import MAX_PASSES, RELOCATING
from centroidal.operators.seeding import SEED

_PARTITION_CELLS = 1 << 23


def fit_with_relocation(
    blocks: PointBlocks,
    centroids_or_k: Centroids | int | None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> KMeansModel:
    """Fit with the `RELOCATING` rules, initializing from the given centroids or with k-means++.

    For k-means++, pass k, or None to infer k from the labels. Raises ValueError if k exceeds the number of points.
    """
    rules = RELOCATING.limited_to(max_passes)
    if not isinstance(centroids_or_k, Centroids):
        return fit_models(
            blocks,
            [(choose_k(blocks, centroids_or_k), Variant("plusplus", rules, seed))],
        )[0]
    if len(centroids_or_k):
        choose_k(blocks, len(centroids_or_k))
    return refine(blocks, centroids_or_k, rules)


def fit_mllib_centroids(
    points: DataFrame,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
    partitions: int | None = None,
) -> tuple[Centroids, int]:
    """Fit MLlib k-means on valid, labelled points and return the centroids and the number of passes.

    MLlib's initialization depends on input partitioning and order, so the points are first repartitioned and
    sorted by id. By default, `partitions` is derived from the total number of coordinates. MLlib returns
    fewer than k centroids if there are fewer than k distinct vectors.
    """
    stats_df = points.agg(
        count("*"),
        F.max(size("features")),
        resolve_cluster_count(count_distinct("label"), k),
    )
    n_points, dimensions, k = stats_df.collect()[0]
    if k > n_points:
        raise ValueError(f"Cannot form {k} clusters from {n_points} usable points")
    if k == 1:
        # MLlib does not support k=1. The centroid of a single cluster is the mean of all points.
        coordinates_df = explode_vector(points.select("features"), "features", "value")
        means_df = coordinates_df.groupBy("dim").agg(avg("value").alias("mean"))
        return (
            Centroids.numbered(
                means_df.toArrow().sort_by("dim")["mean"].to_numpy()[None, :]
            ),
            1,
        )
    df = points.repartition(
        partitions or math.ceil(n_points * dimensions / _PARTITION_CELLS), "point_id"
    )
    vectors_df = df.sortWithinPartitions("point_id").select(
        array_to_vector(col("features")).alias("features")
    )
    model = KMeans(k=k, maxIter=max_passes, seed=seed).fit(vectors_df)
    return Centroids.numbered(np.array(model.clusterCenters())), model.summary.numIter
