"""Centroid initialization using the first k points, k random points or k-means++.

Each selection is a distributed top-k by score. Random scores are hashes of the point ID and the
seed, so sampling is deterministic regardless of input order, partitioning and task retries.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, lit

from centroidal.functions.geometry import (
    find_nearest_centroids,
    sq_distances,
    uniform_by_id,
)
from centroidal.operators.assign import assign_nearest
from centroidal.operators.blocks import Block, PointBlocks, BlockRequest
from centroidal.operators.centroids import Centroids, ModelTooLargeError, fits_memory
from centroidal.sources.paths import Scratch

SEED = 42
METHODS = ("first", "random", "plusplus")

_SAMPLING_STEPS = 3
_OVERSAMPLING = 2

# Size of the k-means++ candidate set as a multiple of the model size.
CANDIDATE_FACTOR = 1 + _SAMPLING_STEPS * _OVERSAMPLING


class SeedingRequest(NamedTuple):
    """A request for k initial centroids from one group, or from all points."""

    k: int
    dimensions: int
    method: str = "first"
    seed: int = SEED
    group: int | None = None


def _select_lowest_scores(
    count: int, scores: np.ndarray, ids: np.ndarray, points: np.ndarray
) -> tuple:
    """Select the `count` points with the lowest finite scores, breaking ties by lowest ID."""
    candidates = np.flatnonzero(scores < np.inf)
    if len(candidates) > count:
        candidates = np.flatnonzero(
            scores <= np.partition(scores, count - 1)[count - 1]
        )
    selected = candidates[np.lexsort((ids[candidates], scores[candidates]))[:count]]
    return count, scores[selected], ids[selected], points[selected]


def _select_candidates(
    block: Block, count: int, seeds: tuple, weights: np.ndarray | float = 1.0
) -> tuple:
    """Select points by weighted random sampling, or by lowest ID if `seeds` is empty.

    Dividing exponential scores by the weights gives a weighted sample without replacement
    (Efraimidis and Spirakis, 2006).
    """
    with np.errstate(divide="ignore", over="ignore"):
        scores = (
            -np.log(uniform_by_id(block.ids, *seeds)) / weights
            if seeds
            else np.zeros(len(block.ids))
        )
    return _select_lowest_scores(count, scores, block.ids, block.points)


def survey(block: Block, order: tuple) -> tuple:
    """Sample new candidates from a block or compute weights for the existing ones.

    `order` is `(count, seeds, candidates)`. Selects `count` points, weighted by squared distance to the nearest
    candidate if there are any. If `count` is 0, counts the points nearest to each candidate instead.
    """
    count, seeds, candidates = order
    if candidates is None:
        return _select_candidates(block, count, seeds)
    labels = find_nearest_centroids(block.points, candidates)
    if not count:
        return 0, np.bincount(labels, minlength=len(candidates))
    return _select_candidates(
        block, count, seeds, sq_distances(block.points, candidates[labels])
    )


def merge_surveys(left: tuple, right: tuple) -> tuple:
    if not left[0]:
        return 0, left[1] + right[1]
    return _select_lowest_scores(
        left[0], *(np.concatenate(pair) for pair in zip(left[1:], right[1:]))
    )


def _select_weighted_candidates(block: Block, order: tuple) -> tuple:
    """Apply `_select_candidates` to points whose last coordinate is their sampling weight."""
    return _select_candidates(
        Block(block.ids, block.points[:, :-1]), *order, block.points[:, -1]
    )


def _scan_candidates_chunked(points: DataFrame, order: tuple) -> tuple:
    """Run the equivalent of `survey` when the candidate set is too large for a single broadcast."""
    count, seeds, candidates = order
    with Scratch() as scratch:
        df = points.withColumn("sq_distance", lit(1.0))
        if candidates is not None:
            df = assign_nearest(
                points, Centroids.numbered(candidates), points.columns, scratch=scratch
            )
        if not count:
            labels, cluster_sizes = np.array(
                df.groupBy("cluster_id").count().collect()
            ).T
            return 0, np.bincount(labels, cluster_sizes, len(candidates))
        features_with_weight = array_append(
            col("features").cast("array<double>"), col("sq_distance")
        )
        with PointBlocks(df.withColumn("features", features_with_weight)) as blocks:
            result_bytes = 8 * count * (blocks.dimensions + 2)
            return blocks.aggregate(
                [BlockRequest(None, (count, seeds))],
                _select_weighted_candidates,
                merge_surveys,
                result_bytes,
            )[0]


class Seeding(NamedTuple):
    """State of one seeding request between scans. The result is independent of where and how the scans run.

    K-means++ initialization follows k-means|| (Bahmani et al., 2012): a few scans sample candidates with
    a probability that increases with squared distance to earlier candidates, a final scan weights each
    candidate by the number of points nearest to it, and k-means++ then runs on the weighted candidates.
    """

    draw: SeedingRequest
    ids: np.ndarray | None = None
    points: np.ndarray | None = None
    step: int = 0
    gathering: bool = True
    finished: bool = False

    def next_scan(self) -> tuple:
        """Return the `(count, seeds, candidates)` tuple for the next `survey` call."""
        request = self.draw
        if not self.step:
            return request.k, () if request.method == "first" else (request.seed,), None
        return (
            _OVERSAMPLING * request.k if self.gathering else 0,
            (request.seed, self.step),
            self.points,
        )

    def after(self, summary: tuple) -> "Seeding":
        request = self.draw
        if not self.gathering:
            return Seeding(
                request,
                *_greedy_plusplus(Block(self.ids, self.points), summary[1], request),
                finished=True,
            )
        ids = summary[2]
        points = summary[3].astype(np.float64)
        if not self.step:
            return Seeding(
                request, ids, points, step=1, finished=request.method != "plusplus"
            )
        # Deduplicate by vector so that a frequently repeated vector cannot inflate the candidate set.
        unique_indices = _unique_point_indices(points)
        ids = np.concatenate([self.ids, ids[unique_indices]])
        points = np.concatenate([self.points, points[unique_indices]])
        needs_more = (
            self.step < _SAMPLING_STEPS
            or len(_unique_point_indices(points)) < request.k
        )
        return Seeding(
            request,
            ids,
            points,
            self.step + 1,
            gathering=bool(len(unique_indices)) and needs_more,
        )


def _unique_point_indices(points: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(points, axis=0, return_index=True)[1])


def choose_initial_centroids(
    blocks: PointBlocks, requests: Sequence[SeedingRequest]
) -> list[Block]:
    """Return the initial centroids for each request, in cluster order. Scans are shared across requests."""
    if not all(fits_memory(request.k * request.dimensions) for request in requests):
        raise ModelTooLargeError
    states = [Seeding(request) for request in requests]
    while active := {
        index: state for index, state in enumerate(states) if not state.finished
    }:
        block_requests = [
            BlockRequest(state.draw.group, state.next_scan())
            for state in active.values()
        ]
        shapes = [
            (
                max(block_request.payload[0], len(state.ids) if state.step else 0),
                state.draw.dimensions,
            )
            for block_request, state in zip(block_requests, active.values())
        ]
        for index, summary in zip(
            active,
            blocks.answer(
                block_requests, shapes, survey, merge_surveys, _scan_candidates_chunked
            ),
        ):
            states[index] = states[index].after(summary)
    return [Block(state.ids, state.points) for state in states]


def choose_initial_centroids_in_task(block: Block, request: SeedingRequest) -> Block:
    """Return the same centroids as `choose_initial_centroids` for a group that fits in a single task."""
    state = Seeding(request)
    while not state.finished:
        state = state.after(survey(block, state.next_scan()))
    return Block(state.ids, state.points)


def _greedy_plusplus(
    block: Block, weights: np.ndarray, request: SeedingRequest
) -> Block:
    """Run weighted greedy k-means++: try several candidates per step and keep the one that reduces cost the most."""
    rng = np.random.default_rng(request.seed % 2**64)
    points = block.points.astype(np.float64)
    centred = points - points.mean(axis=0)
    sq_norms = np.einsum("ij,ij->i", centred, centred)
    n_trials = 8 + 2 * int(math.log(request.k))
    min_sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights.astype(np.float64)
    selected = []
    while (
        len(selected) < request.k
        and 0 < (cumulative := np.cumsum(sampling_weights))[-1] < np.inf
    ):
        trials = np.searchsorted(
            cumulative, (1 - rng.random(n_trials)) * cumulative[-1]
        )
        trial_sq_distances = (
            sq_norms[trials, None] - 2 * centred[trials] @ centred.T + sq_norms
        )
        selected.append(
            trials[
                np.argmin(np.minimum(min_sq_distances, trial_sq_distances) @ weights)
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, sq_distances(points, points[selected[-1]])
        )
        sampling_weights = min_sq_distances * weights
    if len(selected) < request.k:
        # There are fewer than k distinct vectors, so the remaining centroids have to be duplicates.
        selected.extend(
            np.setdiff1d(np.arange(len(points)), selected)[: request.k - len(selected)]
        )
    return Block(block.ids[selected], points[selected])
