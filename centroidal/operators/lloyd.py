"""Lloyd's k-means: assign each point to its nearest centroid, then update each centroid to its cluster's mean.

Each pass is one Spark job that does not shuffle the points: every task reduces its blocks to per-cluster
counts and sums. Any number of fits, on the same points or on different groups, share each scan.
"""

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, var_pop

from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    sq_distances,
    to_matrix,
)
from centroidal.functions.relocation import (
    Outliers,
    apply_relocations,
    iter_relocations,
    merge_outliers,
    select_outliers,
)
from centroidal.operators.assign import assign_nearest
from centroidal.operators.blocks import Block, PointBlocks, BlockRequest
from centroidal.operators.centroids import Centroids, explode_vector
from centroidal.sources.paths import Scratch

MAX_PASSES = 20
NO_CLUSTER = -1

# Number of farthest points a relocating fit retains in its first pass as candidates for empty clusters.
_INITIAL_RELOCATION_CANDIDATES = 16


@dataclass(frozen=True)
class Rules:
    """Computation settings and stopping criteria for a fit.

    A fit converges when a pass shifts no coordinate by more than `tolerance` and, if `settle_assignments` is set,
    changes no assignment. All points start in `initial_cluster`. If `variance_tolerance` is set, the fit instead
    converges when assignments are unchanged, or when the sum of squared shifts is at most that fraction of the
    points' mean per-dimension variance. `trace` records the cost and changes of every pass.

    Ties go to the lowest cluster id. An empty cluster keeps its centroid unless `relocate_empty` is set, in which
    case it receives the point farthest from its assigned centroid, with ties broken by lowest point id. A cluster
    emptied by such a relocation keeps its centroid.
    """

    max_passes: int = MAX_PASSES
    tolerance: float = 1e-12
    settle_assignments: bool = False
    precision: str = "float64"
    trace: bool = False
    initial_cluster: int = NO_CLUSTER
    variance_tolerance: float | None = None
    relocate_empty: bool = False

    def limited_to(self, max_passes: int) -> "Rules":
        return replace(self, max_passes=max_passes)

    def are_met(
        self,
        max_shift: float,
        sq_shift_sum: float,
        variance: float | None,
        repeats: bool,
    ) -> bool:
        """Return whether a pass meets the convergence criteria. `repeats` means its assignments are unchanged."""
        if self.variance_tolerance is None:
            return not max_shift > self.tolerance and (
                repeats or not self.settle_assignments
            )
        return repeats or bool(sq_shift_sum <= self.variance_tolerance * variance)


DOUBLE_PRECISION = Rules()
SINGLE_PRECISION = Rules(tolerance=1e-6, settle_assignments=True, precision="float32")
UNTIL_ASSIGNMENTS_STABLE = Rules(tolerance=math.inf, settle_assignments=True)
RELOCATING = Rules(variance_tolerance=1e-4, relocate_empty=True)


class ClusterStats(NamedTuple):
    """Aggregates from one pass over a set of points. `add_tallies` merges the aggregates of disjoint sets."""

    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray
    n_changed: int
    cpu_seconds: float
    scatter: float | None = (
        None  # Sum of squared distances from the points to their overall mean
    )
    outliers: tuple | None = None

    @property
    def cost(self) -> float:
        return math.fsum(self.costs)


class PassRecord(NamedTuple):
    iteration: int
    n_changed: int
    n_empty: int
    cost: float
    max_shift: float
    moved: bool


@dataclass(frozen=True)
class Fit:
    """The state of a fit between passes.

    Assignments are not stored, since that requires writing a label per point in every pass (see `tracked`).
    Changes are detected from the last pass's `counts` and `sums` instead: assignments with equal aggregates
    have equal cost, so they can differ only in ties, and tie-breaking is deterministic. The number of changes
    is computed only when tracing, using `previous`, the centroids before the last pass.

    `seconds` is the elapsed time of all passes. The time of a shared scan is split between fits by CPU time.

    `spares` is the number of relocation candidates to retain. Empty clusters are rare, so after the first pass it
    is only as large as the previous pass needed. A pass that finds more empty clusters is retried with enough
    candidates. `variance` is computed during the first pass. `takeovers` holds the pass number and the
    `iter_relocations` entry of every relocation so far.
    """

    centroids: np.ndarray
    rules: Rules = DOUBLE_PRECISION
    group: int | None = None
    previous: np.ndarray | None = None
    counts: np.ndarray | None = None
    sums: np.ndarray | None = None
    iterations: int = 0
    converged: bool = False
    seconds: float = 0.0
    cpu_seconds: float = 0.0
    history: tuple[PassRecord, ...] = ()
    spares: int = _INITIAL_RELOCATION_CANDIDATES
    variance: float | None = None
    takeovers: tuple[tuple, ...] = ()

    @property
    def relocations(self) -> np.ndarray:
        """The number of points relocated to each cluster."""
        target_clusters = np.array(
            [cluster for _, cluster, *_ in self.takeovers], np.intp
        )
        return np.bincount(target_clusters, minlength=len(self.centroids))

    @property
    def finished(self) -> bool:
        return self.converged or self.iterations >= self.rules.max_passes

    def next_pass(self) -> tuple:
        """Return the `compute_cluster_stats` arguments for the next pass."""
        rules = self.rules
        with_scatter = rules.variance_tolerance is not None and self.variance is None
        n_candidates = self.spares if rules.relocate_empty else 0
        return (
            self.centroids.astype(rules.precision),
            self.previous,
            rules.trace,
            with_scatter,
            n_candidates,
        )

    def after(self, stats: ClusterStats, seconds: float) -> "Fit":
        """Return the updated state after a pass with the given merged `stats`."""
        rules = self.rules
        n_relocations = (
            int(np.count_nonzero(stats.counts == 0)) if rules.relocate_empty else 0
        )
        updated = replace(
            self,
            seconds=self.seconds + seconds,
            cpu_seconds=self.cpu_seconds + stats.cpu_seconds,
            spares=n_relocations,
            variance=(
                self.variance
                if stats.scatter is None
                else stats.scatter / stats.counts.sum() / len(stats.sums.T)
            ),
        )
        if n_relocations > self.spares:
            return updated
        counts, sums, relocations = stats.counts, stats.sums, ()
        if n_relocations:
            outliers = Outliers(*stats.outliers)
            relocations, (counts, sums) = iter_relocations(
                counts, outliers
            ), apply_relocations(counts, outliers)
        previous = self.centroids.astype(rules.precision)
        centroids = cluster_means(counts, sums, previous)
        max_shift = float(np.abs(centroids - previous).max())
        sq_shift_sum = sq_distances(centroids, previous).sum()
        moved = max_shift > rules.tolerance
        return replace(
            updated,
            centroids=centroids,
            previous=previous if rules.trace else None,
            counts=stats.counts,
            sums=stats.sums,
            iterations=self.iterations + 1,
            converged=rules.are_met(
                max_shift, sq_shift_sum, updated.variance, self._repeats(stats)
            ),
            history=(
                (*self.history, self._record(stats, max_shift if moved else 0.0))
                if rules.trace
                else ()
            ),
            takeovers=(
                *self.takeovers,
                *((self.iterations + 1, *entry) for entry in relocations),
            ),
        )

    def _first_changes(self, stats: ClusterStats) -> int:
        initial_cluster = self.rules.initial_cluster
        return int(
            stats.counts.sum()
            - (0 if initial_cluster == NO_CLUSTER else stats.counts[initial_cluster])
        )

    def _repeats(self, stats: ClusterStats) -> bool:
        if self.counts is None:
            return not self._first_changes(stats)
        return np.array_equal(stats.counts, self.counts) and np.array_equal(
            stats.sums, self.sums
        )

    def _record(self, stats: ClusterStats, max_shift: float) -> PassRecord:
        n_changed = (
            self._first_changes(stats) if self.previous is None else stats.n_changed
        )
        n_empty = int(np.count_nonzero(stats.counts == 0))
        return PassRecord(
            self.iterations + 1,
            n_changed,
            n_empty,
            stats.cost,
            max_shift,
            max_shift > 0,
        )


def cluster_means(
    counts: np.ndarray, sums: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean in the dtype of `fallback`. Empty clusters use their `fallback` row."""
    non_empty = counts > 0
    means = fallback.copy()
    means[non_empty] = sums[non_empty] / counts[non_empty, None]
    return means


def compute_cluster_stats(
    points: np.ndarray,
    centroids: np.ndarray,
    previous: np.ndarray | None,
    with_costs: bool,
    with_scatter: bool = False,
    n_candidates: int = 0,
    ids: Sequence[int] = (),
    labels: np.ndarray | None = None,
) -> ClusterStats:
    """Assign a matrix of points to their nearest centroids and aggregate by cluster.

    `ids` defaults to the row positions. Pass `labels` to reuse precomputed nearest-centroid indices.
    """
    start_time = time.process_time()
    k = len(centroids)
    labels = find_nearest_centroids(points, centroids) if labels is None else labels
    counts, sums = cluster_sums(points, labels, k)
    distances = (
        sq_distances(points, centroids[labels]) if with_costs or n_candidates else None
    )
    costs = np.bincount(labels, distances, k) if with_costs else np.zeros(k)
    n_changed = (
        0
        if previous is None
        else int(np.count_nonzero(labels != find_nearest_centroids(points, previous)))
    )
    scatter = (
        float(sq_distances(points, sums.sum(axis=0) / len(points)).sum())
        if with_scatter
        else None
    )
    outliers = None
    if n_candidates:
        ids = ids if len(ids) else np.arange(len(points))
        outliers = select_outliers(
            n_candidates, np.zeros_like(sums), distances, ids, labels, points
        )
    return ClusterStats(
        counts,
        sums,
        costs,
        n_changed,
        time.process_time() - start_time,
        scatter,
        outliers,
    )


def tally_block(block: Block, arguments: tuple) -> ClusterStats:
    return compute_cluster_stats(block.points, *arguments, ids=block.ids)


def _between_group_scatter(counts: np.ndarray, sums: np.ndarray) -> float:
    """Return the between-group sum of squares, used to merge within-group scatter (Chan et al., 1979)."""
    counts, sums = counts[counts > 0], sums[counts > 0]
    return float(
        counts @ sq_distances(sums / counts[:, None], sums.sum(axis=0) / counts.sum())
    )


def add_tallies(left: tuple, right: tuple) -> tuple:
    left, right, scatter = ClusterStats(*left), ClusterStats(*right), None
    if left.scatter is not None:
        counts, sums = (
            np.array([a.sum(axis=0), b.sum(axis=0)])
            for a, b in zip(left[:2], right[:2])
        )
        scatter = left.scatter + right.scatter + _between_group_scatter(counts, sums)
    outliers = left.outliers and merge_outliers(left.outliers, right.outliers)
    return *(a + b for a, b in zip(left[:-2], right[:-2])), scatter, outliers


def _aggregate_coordinates(
    df: DataFrame, shape: tuple[int, int], *agg_exprs: Column
) -> np.ndarray:
    """Aggregate coordinates by cluster (`now`) and dimension, returning one matrix per expression."""
    table = (
        explode_vector(df, "features", "value")
        .groupBy("now", "dim")
        .agg(*agg_exprs)
        .toArrow()
    )
    matrices = np.zeros((len(agg_exprs), *shape))
    matrices[:, table["now"].to_numpy(), table["dim"].to_numpy() - 1] = [
        col.to_numpy() for col in table.columns[2:]
    ]
    return matrices


def _find_relocation_candidates(
    assigned_df: DataFrame, shape: tuple[int, int], n_candidates: int
) -> tuple:
    """Select the points farthest from their centroids. This is the DataFrame equivalent of `select_outliers`."""
    farthest_df = assigned_df.orderBy(desc("cost"), "point_id").limit(n_candidates)
    (remaining_sums,) = _aggregate_coordinates(
        assigned_df.exceptAll(farthest_df), shape, F.sum("value")
    )
    candidates = farthest_df.toArrow().sort_by(
        [("cost", "descending"), ("point_id", "ascending")]
    )
    columns = (candidates[name].to_numpy() for name in ("cost", "point_id", "now"))
    return n_candidates, remaining_sums, *columns, to_matrix(candidates["features"])


def _compute_stats_chunked(points: DataFrame, arguments: tuple) -> ClusterStats:
    """Compute cluster stats for centroid sets too large for one broadcast. Elapsed time is reported as CPU time."""
    (centroids, previous, _, with_scatter, n_candidates), start_time = (
        arguments,
        time.perf_counter(),
    )
    with Scratch() as scratch:
        df = assign_nearest(
            points, Centroids.numbered(centroids), points.columns, scratch=scratch
        )
        df = df.select(
            "*", F.col("cluster_id").alias("now"), F.col("sq_distance").alias("cost")
        )
        if previous is not None:
            df = assign_nearest(
                df,
                Centroids.numbered(previous),
                [*points.columns, "now", "cost"],
                scratch=scratch,
            )
        df = scratch.write(df) if n_candidates else df
        n_changed = count_if(F.col("cluster_id") != F.col("now"))
        agg_exprs = (
            count("*"),
            F.sum("value"),
            F.sum("cost"),
            n_changed,
            count("*") * var_pop("value"),
        )
        counts, sums, costs, change_counts, within_scatter = _aggregate_coordinates(
            df, centroids.shape, *agg_exprs
        )
        outliers = (
            _find_relocation_candidates(df, centroids.shape, n_candidates)
            if n_candidates
            else None
        )
    counts = counts[:, 0].astype(np.int64)
    n_changed = int(change_counts[:, 0].sum())
    scatter = (
        within_scatter.sum() + _between_group_scatter(counts, sums)
        if with_scatter
        else None
    )
    return ClusterStats(
        counts,
        sums,
        costs[:, 0],
        n_changed,
        time.perf_counter() - start_time,
        scatter,
        outliers,
    )


def _compute_stats_for_requests(
    blocks: PointBlocks, requests: Sequence[BlockRequest]
) -> list[ClusterStats]:
    shapes = [request.payload[0].shape for request in requests]
    results = blocks.answer(
        requests, shapes, tally_block, add_tallies, _compute_stats_chunked
    )
    return [
        (
            ClusterStats(*stats)
            if stats
            else ClusterStats(
                np.zeros(k, np.int64), np.zeros((k, dimensions)), np.zeros(k), 0, 0.0
            )
        )
        for stats, (k, dimensions) in zip(results, shapes)
    ]


def passes(blocks: PointBlocks, fits: Sequence[Fit]) -> Iterator[list[Fit]]:
    """Advance the unfinished fits one shared scan at a time, yielding all fits after each scan."""
    fits = list(fits)
    while active := [index for index, fit in enumerate(fits) if not fit.finished]:
        start_time = time.perf_counter()
        results = _compute_stats_for_requests(
            blocks,
            [
                BlockRequest(fits[index].group, fits[index].next_pass())
                for index in active
            ],
        )
        cpu_seconds = np.maximum([stats.cpu_seconds for stats in results], 1e-9)
        seconds_per_fit = (
            (time.perf_counter() - start_time) * cpu_seconds / cpu_seconds.sum()
        )
        for index, stats, seconds in zip(active, results, seconds_per_fit.tolist()):
            fits[index] = fits[index].after(stats, seconds)
        yield list(fits)


def converge(blocks: PointBlocks, fits: Sequence[Fit]) -> list[Fit]:
    """Run every fit until it converges or reaches its pass limit."""
    latest_fits = list(fits)
    for latest_fits in passes(blocks, fits):
        pass
    return latest_fits


def evaluate(
    blocks: PointBlocks,
    centroid_sets: Sequence[np.ndarray],
    groups: Sequence[int | None] = (),
) -> list[ClusterStats]:
    """Compute cluster sizes, sums and costs for every centroid set in one scan, using double precision."""
    groups = groups or [None] * len(centroid_sets)
    payloads = (
        Fit(vectors, Rules(trace=True)).next_pass() for vectors in centroid_sets
    )
    requests = list(map(BlockRequest, groups, payloads))
    return _compute_stats_for_requests(blocks, requests) if requests else []


def converge_in_task(points: np.ndarray, fit: Fit) -> Fit:
    """Run a fit to completion in memory, for a group small enough for a single task."""
    while not fit.finished:
        start_time = time.perf_counter()
        stats = compute_cluster_stats(points, *fit.next_pass())
        fit = fit.after(stats, time.perf_counter() - start_time)
    return fit
