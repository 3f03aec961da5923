"""Relocate empty clusters to the points that are farthest from their assigned centroids.

Each task tracks its top-N farthest points during an iteration, and merging keeps the overall top N. These outliers
are excluded from the cluster sums until their final assignment is known, because subtracting an extreme outlier
afterwards would cause catastrophic cancellation in its cluster's sum.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from centroidal.functions.geometry import cluster_sums


class Outliers(NamedTuple):
    """Up to `limit` points, sorted by descending distance then ascending id, and the cluster sums of all others."""

    limit: int
    other_sums: np.ndarray
    sq_distances: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


def select_outliers(limit: int, sums: np.ndarray, *candidates: np.ndarray) -> tuple:
    """Select up to `limit` farthest points and add the rest to `sums`, returning `Outliers` as a plain tuple.

    `candidates` holds the arrays for the last four fields of `Outliers`.
    """
    sq_dists, ids, labels, points = candidates
    candidate_rows = np.arange(len(ids))
    if len(ids) > limit:
        candidate_rows = np.flatnonzero(
            sq_dists >= np.partition(sq_dists, -limit)[-limit]
        )
    outlier_rows = candidate_rows[
        np.lexsort((ids[candidate_rows], -sq_dists[candidate_rows]))[:limit]
    ]
    masked_labels = labels.copy()
    masked_labels[outlier_rows] = len(sums)
    return (
        limit,
        sums + cluster_sums(points, masked_labels, len(sums) + 1)[1][:-1],
        *(values[outlier_rows] for values in candidates),
    )


def merge_outliers(left: tuple, right: tuple) -> tuple:
    return select_outliers(
        left[0], left[1] + right[1], *map(np.concatenate, zip(left[2:], right[2:]))
    )


def iter_relocations(counts: np.ndarray, outliers: Outliers) -> Iterator[tuple]:
    """Iterate over the relocations as (empty cluster, point id, previous cluster, squared distance) tuples."""
    columns = (
        np.flatnonzero(counts == 0),
        outliers.ids,
        outliers.labels,
        outliers.sq_distances,
    )
    return zip(*(values.tolist() for values in columns))


def apply_relocations(
    counts: np.ndarray, outliers: Outliers
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign one outlier to each empty cluster, in ascending cluster order, and return the new counts and sums."""
    empty_clusters = np.flatnonzero(counts == 0)[: len(outliers.ids)]
    new_labels = np.append(empty_clusters, outliers.labels[len(empty_clusters) :])
    outlier_counts, outlier_sums = cluster_sums(
        outliers.points, new_labels, len(counts)
    )
    return (
        counts - np.bincount(outliers.labels, minlength=len(counts)) + outlier_counts,
        outliers.other_sums + outlier_sums,
    )
