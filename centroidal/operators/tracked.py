"""Lloyd's k-means that tracks each point's cluster assignment and distance bounds across passes.

The state has one row per tile and is a seventh of the size of the points at 64 dimensions. Each pass joins it to the
cached tiles, so only the state is shuffled, and writes the new state and each task's partial sums to shared storage.
Losing an executor therefore only reruns its tasks for one pass. The state is also a pure function of the points and
the centroid history, so a tile's missing state can be rebuilt exactly by replaying the earlier passes.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, nullif
from pyspark.sql.pandas.types import from_arrow_schema

from centroidal.functions.bounds import (
    POINT_STATE,
    Step,
    update_point_state,
    initial_state,
)
from centroidal.functions.geometry import cluster_sums
from centroidal.operators.blocks import Block, merge_partials
from centroidal.operators.centroids import fits_broadcast
from centroidal.operators.lloyd import MAX_PASSES, NO_CLUSTER, cluster_means
from centroidal.operators.tiles import PointTiles, read_blocks
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import Scratch

_TRANSITION_TYPE = pa.struct(
    {"from_cluster_id": pa.int64(), "to_cluster_id": pa.int64(), "n_points": pa.int64()}
)

# Each row holds either a tile's state (first three columns) or a task's summary (last two).
_STATE_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "state": pa.binary(),
        "flows": pa.list_(_TRANSITION_TYPE),
        "task": pa.int32(),
        "summary": pa.binary(),
    }
)


class TrackedPass(NamedTuple):
    iteration: int
    n_switched: int
    max_shift: float
    skipped_share: float


def _tile_states(
    batches: Iterator[pa.RecordBatch],
    dtype: np.dtype,
    steps: list[Broadcast],
    initial_cluster: int,
) -> Iterator[tuple[int, Block, np.ndarray]]:
    """Yield each tile's id, points and state after `steps`, replaying the steps if the state is missing."""
    for batch in batches:
        for tile, block, stored in zip(
            batch["tile"].to_pylist(),
            read_blocks(batch["block"], dtype),
            batch["state"],
        ):
            if stored.is_valid:
                state = np.frombuffer(stored.as_buffer(), POINT_STATE)
            else:
                state = initial_state(len(block.ids), initial_cluster)
                for iteration, step in enumerate(steps, 1):
                    state = update_point_state(
                        block.points, state, Step(*step.value), iteration
                    )
            yield tile, block, state


def _count_transitions(old_labels: np.ndarray, new_labels: np.ndarray) -> list[tuple]:
    """Count reassigned points by source and destination cluster."""
    pairs = (old_labels.astype(np.int64) << 32 | new_labels)[old_labels != new_labels]
    pairs, counts = np.unique(pairs, return_counts=True)
    return list(
        zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), counts.tolist())
    )


def _add_elementwise(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))


class TrackedFit:
    """A stateful fit that converges when a pass reassigns no points and shifts no coordinate by more than `tolerance`.

    All points start in `initial_cluster`, or unassigned if it is -1. Ties go to the lowest cluster id, and empty
    clusters keep their centroids. Distances and centroids use `precision`; sums always use float64. `skip=False`
    computes every distance and produces bitwise-identical centroids. Use as a context manager to clean up the
    state on exit.
    """

    def __init__(
        self,
        tiles: PointTiles,
        start: np.ndarray,
        initial_cluster: int = 0,
        max_passes: int = MAX_PASSES,
        tolerance: float = 1e-6,
        skip: bool = True,
        precision: str = "float64",
    ):
        if not NO_CLUSTER <= initial_cluster < len(start):
            raise ValueError(
                f"The initial cluster must be -1 or one of the {len(start)}, not {initial_cluster}"
            )
        if not fits_broadcast(start.size):
            raise ValueError(
                "A tracked fit broadcasts its centroids; use fit_partitioned for so large a model"
            )
        self.centroids = start.astype(precision)
        self.history: list[TrackedPass] = []
        self.state = create_local_dataframe(
            tiles.spark, [], from_arrow_schema(_STATE_SCHEMA)
        )
        self._tiles = tiles
        self._initial_cluster = initial_cluster
        self._skip = skip
        self._max_passes = max_passes
        self._tolerance = tolerance
        self._next = Step(self.centroids)
        self._steps = []
        self._scratch = Scratch()

    def __enter__(self) -> "TrackedFit":
        return self

    def __exit__(self, *_) -> None:
        self._scratch.release(self.state)
        for step in self._steps:
            step.destroy()

    @property
    def finished(self) -> bool:
        converged = any(
            not last.n_switched and last.max_shift <= self._tolerance
            for last in self.history[-1:]
        )
        return converged or len(self.history) >= self._max_passes

    def _map_tiles(
        self, func: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]], schema
    ) -> DataFrame:
        replay_args = self._tiles.record, list(self._steps), self._initial_cluster
        stored_state = self._tiles.alongside(
            self._scratch.surviving(self.state).select("tile", "state")
        )
        joined = self._tiles.rows.join(
            stored_state.hint("shuffle_hash"), "tile", "left"
        )
        return joined.mapInArrow(
            lambda batches: func(_tile_states(batches, *replay_args)), schema
        )

    def make_pass(self) -> TrackedPass:
        """Assign points, using their bounds to skip distance computations, and update the centroids."""
        broadcast_step = self._tiles.spark.sparkContext.broadcast(tuple(self._next))
        iteration = len(self.history) + 1

        def assign_points(tiles: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            step = Step(*broadcast_step.value)
            task_totals = (0, 0, 0, 0)
            for tile, block, prev_state in tiles:
                state = update_point_state(block.points, prev_state, step, iteration)
                sums = cluster_sums(
                    block.points, state["label"].astype(np.intp), len(step.centroids)
                )
                n_switched = np.count_nonzero(state["last_switch"] == iteration)
                task_totals = _add_elementwise(
                    task_totals,
                    (
                        *sums,
                        n_switched,
                        (state["n_computed"] - prev_state["n_computed"]).sum(),
                    ),
                )
                row = {
                    "tile": tile,
                    "state": state.tobytes(),
                    "flows": _count_transitions(prev_state["label"], state["label"]),
                }
                yield pa.RecordBatch.from_pylist([row], _STATE_SCHEMA)
            summary = {
                "task": TaskContext.get().partitionId(),
                "summary": pickle.dumps(task_totals),
            }
            yield pa.RecordBatch.from_pylist([summary], _STATE_SCHEMA)

        new_state = self._scratch.write(
            self._map_tiles(assign_points, self.state.schema)
        )
        partials = new_state.where(col("task").isNotNull()).select(
            lit(0).alias("request"), "task", "summary"
        )
        totals = merge_partials(
            partials, _add_elementwise, self._tiles.n_tasks, 2 * self.centroids.nbytes
        )
        counts, sums, n_switched, n_computed = totals[0]
        self._scratch.release(self.state)
        self._steps.append(broadcast_step)
        prev_centroids, self.centroids, self.state = (
            self.centroids,
            cluster_means(counts, sums, self.centroids),
            new_state,
        )
        self._next = (
            Step.between(prev_centroids, self.centroids)
            if self._skip
            else Step(self.centroids)
        )
        skipped_share = 1 - int(n_computed) / (
            len(prev_centroids) * self._tiles.n_points
        )
        self.history.append(
            TrackedPass(
                iteration,
                int(n_switched),
                float(abs(self.centroids - prev_centroids).max()),
                skipped_share,
            )
        )
        return self.history[-1]

    def converge(self) -> None:
        while not self.finished:
            self.make_pass()

    def passes(self) -> DataFrame:
        """Return per-pass metrics: reassigned points, maximum shift and fraction of distance computations skipped."""
        schema = (
            "iteration int, n_switched bigint, max_shift double, skipped_share double"
        )
        return create_local_dataframe(self._tiles.spark, self.history, schema)

    def flows(self) -> DataFrame:
        """Return the last pass's cluster transition counts. The source is null for previously unassigned points.

        This aggregates precomputed per-tile counts without scanning the points. Write the result before the next pass.
        """
        from_cluster = nullif("from_cluster_id", lit(NO_CLUSTER)).alias(
            "from_cluster_id"
        )
        return (
            self.state.select(inline("flows"))
            .groupBy(from_cluster, "to_cluster_id")
            .agg(F.sum("n_points").alias("n_points"))
            .select(lit(len(self.history)).alias("iteration"), "*")
        )

    def assignments(self) -> DataFrame:
        """Return each point's latest `cluster_id`, reassignment stats and fraction of distance computations skipped.

        The result reads the state lazily, so write it before the next pass or the end of the `with` block.
        """
        iterations = len(self.history)
        k = len(self.centroids)

        def unpack_state(tiles: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for _, block, state in tiles:
                label = state["label"].astype(np.int64)
                last_switch = state["last_switch"].copy()
                yield pa.record_batch(
                    {
                        "point_id": block.ids,
                        "cluster_id": pa.array(label, mask=label == NO_CLUSTER),
                        "n_switches": state["n_switches"].copy(),
                        "last_switch": pa.array(last_switch, mask=last_switch == 0),
                        "iterations": np.full(len(state), iterations, np.int32),
                        "skipped_share": (k * iterations - state["n_computed"])
                        / max(k * iterations, 1),
                    }
                )

        schema = "point_id long, cluster_id long, n_switches int, last_switch int, iterations int, skipped_share double"
        return self._map_tiles(unpack_state, schema)
