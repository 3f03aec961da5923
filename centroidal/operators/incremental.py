"""Approximate k-means fits that need fewer scans: mini-batch training and fitting on a sample."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from centroidal.functions.numbers import uniform_by_key
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.kmeans import KMeansModel, refine
from centroidal.operators.lloyd import (
    DOUBLE_PRECISION,
    Fit,
    Rules,
    cluster_means,
    converge,
    evaluate,
)
from centroidal.operators.seeding import SEED

# In mini-batch training an initial centroid is weighted as this many points, so that a first batch with
# only one or two points in its cluster cannot shift it too far.
_INITIAL_CENTROID_WEIGHT = 3


@dataclass(frozen=True)
class RunningMeans:
    """Centroids that are the mean of all points ever assigned to them; points are never reassigned."""

    centroids: Centroids
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def starting_at(cls, centroids: Centroids, weight: int = 0) -> "RunningMeans":
        return cls(
            centroids,
            np.full(len(centroids), weight, np.int64),
            centroids.vectors * weight,
        )

    def learn(self, blocks: PointBlocks, group: int) -> "RunningMeans":
        """Assign one group of points to the current centroids and return the updated running means."""
        if not len(self.centroids):
            return self
        (batch_stats,) = evaluate(blocks, [self.centroids.vectors], [group])
        counts = self.counts + batch_stats.counts
        sums = self.sums + batch_stats.sums
        means = cluster_means(counts, sums, self.centroids.vectors)
        return RunningMeans(Centroids(self.centroids.ids, means), counts, sums)


def minibatch_fit(
    points: DataFrame, initial: Centroids, n_batches: int = 8, seed: int = SEED
) -> KMeansModel:
    """Refine centroids on disjoint random batches of valid points (Sculley, 2010), at the cost of one pass."""
    state = RunningMeans.starting_at(initial, _INITIAL_CENTROID_WEIGHT)
    batch_id = (uniform_by_key("point_id", seed) * n_batches).cast("int")
    with PointBlocks(points.select(batch_id.alias("group"), "features")) as blocks:
        for batch in range(n_batches):
            state = state.learn(blocks, batch)
        return refine(blocks, state.centroids, Rules(max_passes=0))


def sample_fit(
    points: DataFrame,
    initial: Centroids,
    fraction: float = 0.1,
    min_points: int = 1000,
    rules: Rules = DOUBLE_PRECISION,
    seed: int = SEED,
) -> tuple[Centroids, int]:
    """Refine centroids on a uniform sample of valid points, and return them with the sample size.

    `fraction` is increased if the expected sample size would be below `min_points`.
    """
    fraction = max(fraction, min_points / max(points.count(), 1))
    with PointBlocks(
        points.filter(uniform_by_key("point_id", seed) < fraction).select("features")
    ) as blocks:
        vectors = (
            converge(blocks, [Fit(initial.vectors, rules)])[0].centroids
            if len(initial)
            else initial.vectors
        )
        return Centroids(initial.ids, vectors), blocks.n_points
