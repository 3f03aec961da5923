"""An approximate nearest neighbour index over centroids that avoids computing the distance to most of them.

This is an inverted file (IVF) index (Jegou et al., 2011). Centroids are grouped into about sqrt(k) cells. A search

1. scores the centroids in the point's nearest cells in single precision, using one matrix product per cell for
   all the points that probe it and keeping only each cell's best score; and
2. re-ranks, by exact distance, the cells (usually just one) that score within rounding error of the overall best.

Rounding error in the scores never decides between two centroids, so results do not depend on how vectors are batched.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    sq_distances,
)

_COARSE_KMEANS_ITERATIONS = 5
_MAX_CHUNK_ELEMENTS = 1 << 17


def _iter_row_chunks(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    """Split the rows into chunks small enough that a matrix with `n_columns` columns fits in the CPU cache."""
    chunk_size = max(16, _MAX_CHUNK_ELEMENTS // n_columns)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _distance_scores(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute squared distances minus each point's squared norm, with one row per point."""
    return points @ (-2 * targets.T) + np.einsum("ij,ij->i", targets, targets)


def _partition_into_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a few k-means iterations and return the centres of the non-empty cells and each vector's cell label."""
    centres = vectors[
        np.linspace(0, len(vectors) - 1, math.isqrt(len(vectors))).astype(int)
    ]
    for _ in range(_COARSE_KMEANS_ITERATIONS):
        non_empty_cells, cell_labels = np.unique(
            find_nearest_centroids(vectors, centres), return_inverse=True
        )
        counts, sums = cluster_sums(vectors, cell_labels, len(non_empty_cells))
        centres = sums / counts[:, None]
    return centres, cell_labels


class CodebookIndex(NamedTuple):
    """An IVF index over deduplicated centroids, keeping the lowest id. Cell coordinates are relative to `origin`."""

    ids: np.ndarray
    vectors: np.ndarray
    origin: np.ndarray
    centres: np.ndarray
    members: list[np.ndarray]
    weights: list[
        np.ndarray
    ]  # one matrix per cell, one row per member: [-2 * centred vector, its squared norm]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "CodebookIndex":
        """Build an index from centroids sorted by ascending id. The index is less than twice their size."""
        row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        unique_rows = np.sort(np.unique(row_bytes, return_index=True)[1])
        ids = ids[unique_rows]
        vectors = vectors[unique_rows]
        origin = np.median(vectors, axis=0)
        with np.errstate(all="ignore"):
            centred = vectors - origin
            centres, cell_labels = _partition_into_cells(centred)
            order = np.argsort(cell_labels, kind="stable")
            offsets = [0, *np.cumsum(np.bincount(cell_labels))]
            members = [order[start:stop] for start, stop in pairwise(offsets)]
            weights = np.column_stack(
                [-2 * centred, np.einsum("ij,ij->i", centred, centred)]
            ).astype(np.float32)
        return cls(
            ids, vectors, origin, centres, members, [weights[rows] for rows in members]
        )

    def _contending_cells(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return a (cell, point) mask of the probed cells that may contain the point's nearest probed centroid."""
        centred = points - self.origin
        centre_scores = _distance_scores(centred, self.centres)
        is_probed = (
            ~(
                centre_scores
                > np.partition(centre_scores, n_probes - 1, axis=1)[:, [n_probes - 1]]
            )
        ).T.copy()
        if n_probes == 1:
            return is_probed
        augmented = np.column_stack([centred, np.ones(len(points))]).astype(np.float32)
        best_scores = np.full(is_probed.shape, np.inf, np.float32)
        for cell, weights in enumerate(self.weights):
            for rows in _iter_row_chunks(np.flatnonzero(is_probed[cell]), len(weights)):
                best_scores[cell, rows] = (
                    weights @ augmented.take(rows, axis=0).T
                ).min(axis=0)
        finfo = np.finfo(np.float32)
        max_sq_norms = np.array([weights[:, -1].max() for weights in self.weights])[
            :, None
        ]
        tolerance = (
            4
            * (points.shape[1] + 4)
            * finfo.eps
            * (max_sq_norms + np.square(augmented[:, :-1]).sum(axis=1))
        )
        return is_probed & ~(
            best_scores - tolerance > (best_scores + tolerance).min(axis=0) + finfo.tiny
        )

    def search(
        self, points: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each point's nearest centroid within its probed cells, and the squared distance to it."""
        labels = np.full(len(points), len(self.ids))
        min_sq_dists = np.full(len(points), np.inf)
        with np.errstate(all="ignore"):
            for members, is_candidate in zip(
                self.members, self._contending_cells(points, n_probes)
            ):
                if len(rows := np.flatnonzero(is_candidate)):
                    candidates = members[
                        find_nearest_centroids(points[rows], self.vectors[members])
                    ]
                    sq_dists = sq_distances(points[rows], self.vectors[candidates])
                    is_better = (sq_dists < min_sq_dists[rows]) | (
                        (sq_dists == min_sq_dists[rows]) & (candidates < labels[rows])
                    )
                    labels[rows[is_better]], min_sq_dists[rows[is_better]] = (
                        candidates[is_better],
                        sq_dists[is_better],
                    )
        return self.ids[labels], min_sq_dists

    def probes_needed(
        self, sample: np.ndarray, target_recall: float, max_relative_error: float
    ) -> int:
        """Return the number of cells to probe for the sample to meet both the recall and the distance target.

        At least a `target_recall` fraction of points must find a true nearest centroid, and the total distance may
        exceed the exact total by at most `max_relative_error`. The probe count for the recall target comes from the
        distance rank of the cell that holds each point's nearest centroid. It is then increased by a third at a
        time until the distance target is also met.
        """
        if not len(sample):
            return 1
        labels = find_nearest_centroids(sample, self.vectors)
        centroid_to_cell = np.empty(len(self.ids), np.intp)
        for cell, members in enumerate(self.members):
            centroid_to_cell[members] = cell
        with np.errstate(all="ignore"):
            centre_scores = _distance_scores(sample - self.origin, self.centres)
        cell_ranks = (
            ~(
                centre_scores
                > np.take_along_axis(
                    centre_scores, centroid_to_cell[labels, None], axis=1
                )
            )
        ).sum(axis=1)
        n_probes = int(np.quantile(cell_ranks, target_recall, method="higher"))
        max_total_distance = (1 + max_relative_error) * np.sqrt(
            sq_distances(sample, self.vectors[labels])
        ).sum()
        while (
            n_probes < len(self.centres)
            and np.sqrt(self.search(sample, n_probes)[1]).sum() > max_total_distance
        ):
            n_probes = math.ceil(n_probes * 4 / 3)
        return min(n_probes, len(self.centres))
