"""Numpy routines that tasks apply to one batch of points at a time."""

import numpy as np
import pyarrow as pa

# Maximum number of elements in a temporary matrix, sized to fit in the CPU cache.
_MAX_CHUNK_ELEMENTS = 1 << 18
_MAX_BRUTE_FORCE_ELEMENTS = 1 << 15


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )


def sq_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the float64 squared distance from each point to the matching target row, or to a single vector."""
    difference = np.subtract(points, targets, dtype=np.float64)
    return np.einsum("ij,ij->i", difference, difference)


def sq_distance_matrix(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, with one row per point and one column per centroid."""
    return np.stack([sq_distances(points, centroid) for centroid in centroids], axis=1)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, excluded: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index.

    `excluded` gives one centroid index to skip per point. The result matches a brute-force search that sums
    squared differences in dimension order at the centroids' precision, falling back to double precision when
    all of a point's sums overflow single precision. Only very small inputs actually use brute force.
    """
    with np.errstate(all="ignore"):
        if (
            points.size * len(centroids) <= _MAX_BRUTE_FORCE_ELEMENTS
            and excluded is None
        ):
            transposed_points = np.ascontiguousarray(points.T, dtype=centroids.dtype)
            difference = np.subtract(
                transposed_points[:, None, :], centroids.T[:, :, None], order="C"
            )
            sq_dists = np.square(difference, out=difference).sum(axis=0)
            if sq_dists.max() < np.inf:
                return sq_dists.argmin(axis=0)
        return _search_and_refine(points, centroids, excluded)


def _search_and_refine(
    points: np.ndarray, centroids: np.ndarray, excluded: np.ndarray | None
) -> np.ndarray:
    """Rank the centroids with one matrix product, then compute exact distances only for near ties.

    A score is a squared distance minus the point's squared norm. Its rounding error is at most `relative_error`
    times the sum of the two squared norms. A centroid remains a candidate unless the lower bound on its score
    exceeds the upper bound on another centroid's score.
    """
    dtype = (
        np.float32
        if points.dtype == np.float32 and np.abs(centroids).max() < 1e15
        else np.float64
    )
    finfo = np.finfo(dtype)
    relative_error = (
        2 * (points.shape[1] + 4) * float(max(finfo.eps, np.finfo(centroids.dtype).eps))
    )
    sq_norms = np.einsum("ij,ij->i", centroids, centroids, dtype=np.float64)[
        :, None
    ].astype(dtype)
    weights = (-2 * centroids).astype(dtype)
    centroid_indices = np.arange(
        len(centroids), dtype=np.min_scalar_type(len(centroids))
    )[:, None]
    labels = np.empty(len(points), dtype=np.intp)
    chunk_size = max(16, _MAX_CHUNK_ELEMENTS // len(centroids))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size].astype(dtype, copy=False)
        excluded_pairs = (
            slice(0)
            if excluded is None
            else (excluded[start : start + chunk_size], np.arange(len(chunk)))
        )
        scores = weights @ chunk.T
        scores += (1 + relative_error) * sq_norms
        scores[excluded_pairs] = np.inf
        upper_bound = scores.min(axis=0) + (
            2 * relative_error * np.einsum("ij,ij->i", chunk, chunk) + finfo.tiny
        )
        scores -= 2 * relative_error * sq_norms
        is_candidate = ~(scores > upper_bound)
        is_candidate[excluded_pairs] = False
        chunk_labels = (is_candidate * centroid_indices).max(axis=0)
        ambiguous = np.flatnonzero(
            is_candidate.sum(axis=0, dtype=centroid_indices.dtype) > 1
        )
        if len(ambiguous):
            chunk_labels[ambiguous] = _find_nearest_candidate(
                chunk[ambiguous], centroids, is_candidate[:, ambiguous].T
            )
        labels[start : start + chunk_size] = chunk_labels
    return labels


def _find_nearest_candidate(
    points: np.ndarray, centroids: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Find each point's nearest candidate centroid, summing squared differences in dimension order."""
    point_indices, centroid_indices = np.nonzero(is_candidate)
    sq_dists = np.empty(len(point_indices))
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // points.shape[1])
    for start in range(0, len(point_indices), chunk_size):
        pairs = slice(start, start + chunk_size)
        difference = (
            points[point_indices[pairs]].astype(centroids.dtype)
            - centroids[centroid_indices[pairs]]
        )
        sq_dists[pairs] = np.cumsum(difference * difference, axis=1)[:, -1]
        overflowed = start + np.flatnonzero(sq_dists[pairs] == np.inf)
        sq_dists[overflowed] = sq_distances(
            points[point_indices[overflowed]], centroids[centroid_indices[overflowed]]
        )
    order = np.lexsort((centroid_indices, sq_dists, point_indices))
    return centroid_indices[
        order[np.searchsorted(point_indices, np.arange(len(points)))]
    ]


def cluster_sums(
    points: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's point count and coordinate sums, accumulated in row order in double precision."""
    dimensions = points.shape[1]
    counts = np.bincount(labels, minlength=k)
    if k > 255 or dimensions < 16 or len(points) < 64 * k:
        flat_indices = (labels[:, None] * dimensions + np.arange(dimensions)).ravel()
        return counts, np.bincount(
            flat_indices, points.ravel(), k * dimensions
        ).reshape(k, dimensions)
    # With few clusters and many dimensions, summing contiguous groups of rows is twice as fast as a scatter-add.
    sorted_points = points.take(
        np.argsort(labels.astype(np.uint8), kind="stable"), axis=0
    )
    groups = np.split(sorted_points, np.cumsum(counts)[:-1])
    return counts, np.stack([group.sum(axis=0, dtype=np.float64) for group in groups])


def uniform_by_id(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each id to a uniform value in (0, 1) that depends only on the id and the seeds (SplitMix64 mixing)."""
    state = ids.astype(np.uint64)
    for seed in seeds:
        state = state + np.uint64((int(seed) + 1) * 0x9E3779B97F4A7C15 % 2**64)
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state = state ^ (state >> np.uint64(31))
    return ((state >> np.uint64(12)) + 0.5) / 2**52
