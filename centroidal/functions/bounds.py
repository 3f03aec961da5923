"""Reassign points after a centroid update, using distance bounds to skip unnecessary computations.

Each point stores an upper bound on the distance to its assigned centroid and a lower bound on the distance to any
other (Hamerly, 2010). When the centroids move, both bounds are loosened using the triangle inequality. A point
cannot change cluster while its upper bound is below its lower bound, or below half the distance from its centroid
to the nearest other centroid. Every bound is padded by more than the rounding error at the centroids' precision,
and ties always trigger a full search, so the labels match `geometry.find_nearest_centroids` in both single and
double precision.
"""

from typing import NamedTuple

import numpy as np

from centroidal.functions.geometry import find_nearest_centroids, sq_distances

# Per-point state. `last_switch` is 0 until the point first changes cluster.
POINT_STATE = np.dtype(
    [
        ("label", "<i4"),
        ("n_switches", "<i4"),
        ("last_switch", "<i4"),
        ("n_computed", "<i8"),
        ("upper", "<f8"),
        ("lower", "<f8"),
    ]
)

_MIN_MARGIN = 1e-9
_MAX_CHUNK_ELEMENTS = 1 << 18

# Above this many operations, skip the pairwise centroid distances and prune with the lower bounds only.
_MAX_SEPARATION_OPS = 1 << 33


class Step(NamedTuple):
    """The centroids for one iteration. `drifts` holds how far each one moved; without it, pruning is disabled."""

    centroids: np.ndarray
    drifts: np.ndarray | None = None
    clearances: np.ndarray | None = None

    @classmethod
    def between(cls, prev_centroids: np.ndarray, centroids: np.ndarray) -> "Step":
        half_separations = np.zeros(len(centroids))
        if 1 < len(centroids) <= _MAX_SEPARATION_OPS // centroids.size:
            neighbours = find_nearest_centroids(
                centroids, centroids, excluded=np.arange(len(centroids))
            )
            half_separations = (
                _distance_lower_bound(
                    sq_distances(centroids, centroids[neighbours]), centroids
                )
                / 2
            )
        return cls(
            centroids,
            _distance_upper_bound(sq_distances(centroids, prev_centroids), centroids),
            half_separations,
        )


def _relative_error_margin(centroids: np.ndarray) -> float:
    """Return a relative margin that exceeds the rounding error of a distance at the centroids' precision."""
    return max(
        _MIN_MARGIN, (centroids.shape[1] + 4) * float(np.finfo(centroids.dtype).eps)
    )


def _distance_upper_bound(sq_dists: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    underflow_margin = np.sqrt(
        centroids.shape[1] * float(np.finfo(centroids.dtype).tiny)
    )
    return (1 + _relative_error_margin(centroids)) * np.sqrt(
        sq_dists
    ) + underflow_margin


def _distance_lower_bound(sq_dists: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (1 - _relative_error_margin(centroids)) * np.sqrt(
        np.clip(sq_dists, 0, 1e300)
    )


def _search(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's nearest centroid and recompute its upper and lower bounds using one matrix product."""
    shrink_factor = 1 - 4 * (points.shape[1] + 4) * np.finfo(np.float64).eps
    centroids_f64 = centroids.astype(np.float64, copy=False)
    scores = points @ (-2 * centroids_f64.T) + shrink_factor * np.einsum(
        "ij,ij->i", centroids_f64, centroids_f64
    )
    labels = scores.argmin(axis=1)
    scores[np.arange(len(points)), labels] = np.inf
    upper = _distance_upper_bound(sq_distances(points, centroids[labels]), centroids)
    lower = _distance_lower_bound(
        scores.min(axis=1)
        + shrink_factor * np.einsum("ij,ij->i", points, points, dtype=np.float64),
        centroids,
    )
    ambiguous = np.flatnonzero(~(upper < lower))
    if len(ambiguous):
        labels[ambiguous], lower[ambiguous] = (
            find_nearest_centroids(points[ambiguous], centroids),
            0,
        )
        upper[ambiguous] = _distance_upper_bound(
            sq_distances(points[ambiguous], centroids[labels[ambiguous]]), centroids
        )
    return labels, upper, lower


def _find_reassignment_candidates(
    points: np.ndarray, state: np.ndarray, step: Step
) -> np.ndarray:
    """Loosen the bounds in place and return the rows that may still change cluster after tightening the upper bound."""
    labels = state["label"]
    second_max_drift, max_drift = np.sort(np.append(step.drifts, 0))[-2:]
    state["upper"] += step.drifts[labels]
    state["lower"] -= np.where(
        labels == step.drifts.argmax(), second_max_drift, max_drift
    )
    prune_thresholds = np.maximum(state["lower"], step.clearances[labels])
    candidates = np.flatnonzero(~(state["upper"] < prune_thresholds))
    assigned_sq_dists = sq_distances(
        points[candidates], step.centroids[labels[candidates]]
    )
    state["upper"][candidates] = _distance_upper_bound(
        assigned_sq_dists, step.centroids
    )
    is_pruned = state["upper"][candidates] < prune_thresholds[candidates]
    state["n_computed"][candidates[is_pruned]] += 1
    return candidates[~is_pruned]


def initial_state(n_points: int, initial_cluster: int) -> np.ndarray:
    state = np.zeros(n_points, POINT_STATE)
    state["label"] = initial_cluster
    return state


def update_point_state(
    points: np.ndarray, state: np.ndarray, step: Step, iteration: int
) -> np.ndarray:
    """Return the point state after one iteration. Points are downcast to float32 if the centroids are float32."""
    state, k = state.copy(), len(step.centroids)
    with np.errstate(all="ignore"):
        if points.itemsize > step.centroids.itemsize:
            points = points.astype(step.centroids.dtype)
        candidates = (
            np.arange(len(points))
            if step.drifts is None
            else _find_reassignment_candidates(points, state, step)
        )
        chunk_size = max(16, _MAX_CHUNK_ELEMENTS // k)
        for start in range(0, len(candidates), chunk_size):
            rows = candidates[start : start + chunk_size]
            labels, state["upper"][rows], state["lower"][rows] = _search(
                points[rows], step.centroids
            )
            reassigned_rows = rows[labels != state["label"][rows]]
            state["label"][rows] = labels
            state["n_switches"][reassigned_rows] += 1
            state["last_switch"][reassigned_rows] = iteration
    state["n_computed"][candidates] += k
    return state
