"""Points packed into dense matrices and cached, for jobs that scan them many times.

Spark transfers an array column to Python element by element, but a binary column in a single copy.
Packing the points once therefore removes most of the serialization overhead from later passes. The
cache keeps its lineage, so blocks that are lost with an executor are recomputed.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from centroidal.functions.geometry import to_matrix, to_vectors
from centroidal.operators.centroids import fits_broadcast
from centroidal.session import temporary_settings

_BLOCK_SCHEMA = (
    "group int, n_points int, labels array<string>, ids binary, coordinates binary"
)
_PARTIAL_SCHEMA = pa.schema(
    {"request": pa.int32(), "task": pa.int32(), "summary": pa.binary()}
)

PARTITION_CELLS = 1 << 24

_BLOCK_CELLS = 1 << 18
_MAX_COLLECTED_BYTES = 32 << 20
_MAX_COLLECTED_TASKS = 1024
_MAX_MERGED_BYTES = 256 << 20
_MAX_FAN_IN = 64

# One block per Arrow batch lets Python work on a block while Spark sends the next.
_BLOCK_TRANSFER = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


class Block(NamedTuple):
    ids: np.ndarray
    points: np.ndarray


class BlockRequest(NamedTuple):
    """An aggregation request for one group, or all groups if None. `payload` holds plain values and arrays."""

    group: int | None
    payload: Any


def choose_partition_count(n_cells: int, n_tasks: int) -> int:
    """Return a multiple of `n_tasks` that bounds partition size, limiting recomputation after executor loss."""
    return n_tasks * max(1, math.ceil(n_cells / (n_tasks * PARTITION_CELLS)))


@contextmanager
def computed_in_turns(rows: DataFrame, n_tasks: int) -> Iterator[DataFrame]:
    """Compute rows in waves of `n_tasks` partitions, and persist them until the `with` block exits.

    This limits parallelism like `coalesce`, but each task still reads only one partition.
    """
    spark = rows.sparkSession
    cached_rdd = rows.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partitions = list(range(cached_rdd.getNumPartitions()))
        for start in partitions[::n_tasks]:
            spark.sparkContext.runJob(
                cached_rdd,
                lambda part: [sum(1 for _ in part)],
                partitions[start : start + n_tasks],
            )
        yield spark.createDataFrame(cached_rdd, rows.schema, verifySchema=False)
    finally:
        cached_rdd.unpersist()


class PointBlocks:
    """One or more cached point sets, keyed by an integer `group`.

    `points` requires a `features` column of finite vectors, of equal length within each group. `point_id`,
    `label` and `group` are optional; the distinct groups must be few enough to collect to the driver.
    Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, points: DataFrame):
        self.spark = points.sparkSession
        is_float32 = (
            points.schema["features"].dataType.elementType.typeName() == "float"
        )
        self.dtype = np.dtype(np.float32 if is_float32 else np.float64)
        types = {
            "group": "int",
            "point_id": "bigint",
            "features": "array<float>" if is_float32 else "array<double>",
        }
        columns = [
            col(name).cast(data_type)
            for name, data_type in types.items()
            if name in points.columns
        ]
        if "label" in points.columns:
            columns.append(col("label"))
        packed = points.select(*columns).mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        self._cached = packed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._blocks = self._cached.drop("labels")
        (
            self.n_points,
            self.dimensions,
            self.n_labels,
            self.groups,
            self._n_partitions,
        ) = self._load()
        self.n_tasks = self._n_partitions

    def _load(self) -> Row:
        """Populate the cache and return the point count, dimensions, label count, groups and partition count."""
        per_label = self._cached.select(
            "group",
            "n_points",
            (length("coordinates") / col("n_points") / self.dtype.itemsize)
            .cast("int")
            .alias("dimensions"),
            spark_partition_id().alias("task"),
            posexplode_outer("labels").alias("nth", "label"),
        )
        return per_label.agg(
            zeroifnull(F.sum(when(zeroifnull("nth") == 0, col("n_points")))),
            zeroifnull(F.max("dimensions")),
            count_distinct("label"),
            sort_array(collect_set("group")),
            zeroifnull(F.max("task") + 1),
        ).collect()[0]

    def __enter__(self) -> "PointBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def use_tasks(self, count: int) -> None:
        """Limit later passes to `count` concurrent tasks. Data too large for that many tasks is scanned in waves."""
        self.n_tasks = min(count, self._n_partitions)

    def tasks_per_group(self) -> dict[int, int]:
        """Return the effective number of parallel tasks for each group."""
        partition_counts = (
            self._blocks.select("group", spark_partition_id())
            .distinct()
            .groupBy("group")
            .count()
        )
        return {
            group: min(count, self.n_tasks)
            for group, count in partition_counts.collect()
        }

    def rows(self, group: int | None = None) -> DataFrame:
        """Unpack one group, or all groups, into rows of `point_id` (0 if absent) and `features`."""
        dtype = self.dtype

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, (ids, points) in _unpack_blocks(batches, dtype):
                yield pa.record_batch(
                    {
                        "point_id": np.resize(ids, len(points)),
                        "features": to_vectors(points),
                    }
                )

        blocks = (
            self._blocks if group is None else self._blocks.where(col("group") == group)
        )
        element_type = "float" if dtype == np.float32 else "double"
        return blocks.mapInArrow(
            unpack, f"point_id bigint, features array<{element_type}>"
        )

    def answer(
        self,
        requests: Sequence[BlockRequest],
        shapes: Sequence[tuple[int, int]],
        summarize: Callable[[Block, Any], tuple],
        merge: Callable[[tuple, tuple], tuple],
        fallback: Callable[[DataFrame, Any], tuple],
    ) -> list[tuple | None]:
        """Batch requests into as few `aggregate` scans as the broadcast limit allows.

        `shapes` bounds the number and length of the vectors in each request and its summary. A request that
        exceeds the limit on its own is handled by `fallback`, which receives its group's rows and its payload.
        """
        results, request_batches, n_cells = {}, [[]], 0
        for index, (count, dimensions) in enumerate(shapes):
            if not fits_broadcast(count * dimensions):
                results[index] = fallback(
                    self.rows(requests[index].group), requests[index].payload
                )
                continue
            if not fits_broadcast(n_cells + count * dimensions):
                request_batches = [*request_batches, []]
                n_cells = 0
            request_batches[-1].append(index)
            n_cells += count * dimensions
        for batch in request_batches:
            summary_bytes = sum(
                8 * shapes[index][0] * (shapes[index][1] + 2) for index in batch
            )
            summaries = self.aggregate(
                [requests[index] for index in batch], summarize, merge, summary_bytes
            )
            results.update(zip(batch, summaries))
        return [results[index] for index in range(len(requests))]

    def aggregate(
        self,
        requests: Sequence[BlockRequest],
        summarize: Callable[[Block, Any], tuple],
        merge: Callable[[tuple, tuple], tuple],
        summary_bytes: int,
    ) -> list[tuple | None]:
        """Evaluate all requests in one scan by summarizing every block and merging the summaries.

        Each task emits one summary per request for `merge_partials`, totalling at most `summary_bytes`.
        The result is None for an empty group.
        """
        if not requests:
            return []
        in_waves = self.n_tasks < min(
            self._n_partitions,
            choose_partition_count(self.n_points * self.dimensions, self.n_tasks),
        )
        n_partitions = self._n_partitions if in_waves else self.n_tasks
        blocks = (
            self._blocks.coalesce(n_partitions)
            if n_partitions < self._n_partitions
            else self._blocks
        )
        groups = {request.group for request in requests}
        if None not in groups and len(groups) < len(self.groups):
            blocks = blocks.where(f"group in ({', '.join(map(str, sorted(groups)))})")
        broadcast_requests = self.spark.sparkContext.broadcast(
            [tuple(request) for request in requests]
        )
        dtype = self.dtype

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests_by_group = defaultdict(list)
            for index, (group, payload) in enumerate(broadcast_requests.value):
                requests_by_group[group].append((index, payload))
            summaries = {}
            for group, block in _unpack_blocks(batches, dtype):
                for index, payload in (
                    requests_by_group[group] + requests_by_group[None]
                ):
                    summary = summarize(block, payload)
                    summaries[index] = (
                        merge(summaries[index], summary)
                        if index in summaries
                        else summary
                    )
            yield from _serialize_summaries(
                summaries, TaskContext.get().partitionId()
            ).to_batches()

        partials = blocks.mapInArrow(
            summarize_partition, from_arrow_schema(_PARTIAL_SCHEMA)
        )
        try:
            with temporary_settings(self.spark, _BLOCK_TRANSFER):
                with (
                    computed_in_turns(partials, self.n_tasks)
                    if in_waves
                    else nullcontext(partials)
                ) as summaries:
                    merged = merge_partials(
                        summaries, merge, n_partitions, summary_bytes
                    )
        finally:
            broadcast_requests.destroy()
        return [merged.get(index) for index in range(len(requests))]


def merge_partials(
    partials: DataFrame,
    merge: Callable[[tuple, tuple], tuple],
    n_tasks: int,
    summary_bytes: int,
) -> dict[int, tuple]:
    """Merge the pickled `summary` of each `task` by `request`, and collect the results to the driver.

    Tree aggregation adds stages until the summaries fit the collect limits. Summaries are merged in task
    order, so identical passes produce bitwise identical sums.
    """

    def merge_group(children: pa.Table) -> pa.Table:
        return _serialize_summaries(
            _merge_in_task_order(children.to_pylist(), merge),
            children["parent"][0].as_py(),
        )

    fan_in = max(2, min(_MAX_FAN_IN, _MAX_MERGED_BYTES // summary_bytes))
    while n_tasks > _MAX_COLLECTED_TASKS or (
        n_tasks > 1 and n_tasks * summary_bytes > _MAX_COLLECTED_BYTES
    ):
        with_parent = partials.withColumn("parent", expr(f"int(task div {fan_in})"))
        partials = with_parent.groupBy("request", "parent").applyInArrow(
            merge_group, from_arrow_schema(_PARTIAL_SCHEMA)
        )
        n_tasks = math.ceil(n_tasks / fan_in)
    return _merge_in_task_order(partials.collect(), merge)


def _serialize_summaries(summaries: dict[int, tuple], task: int) -> pa.Table:
    pickled = [pickle.dumps(tuple(summary)) for summary in summaries.values()]
    return pa.table(
        [list(summaries), [task] * len(summaries), pickled], schema=_PARTIAL_SCHEMA
    )


def _merge_in_task_order(
    partials: Iterable, merge: Callable[[tuple, tuple], tuple]
) -> dict[int, tuple]:
    by_request = defaultdict(list)
    for partial in sorted(partials, key=lambda row: row["task"]):
        by_request[partial["request"]].append(pickle.loads(partial["summary"]))
    return {
        request: reduce(merge, summaries) for request, summaries in by_request.items()
    }


def _split_by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a non-empty batch into one slice per group, preserving row order within each group."""
    group_ids = batch["group"].to_numpy()
    if (np.diff(group_ids) < 0).any():
        order = np.argsort(group_ids, kind="stable")
        batch = batch.take(order)
        group_ids = group_ids[order]
    bounds = [0, *(np.flatnonzero(np.diff(group_ids)) + 1), len(group_ids)]
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        for group_batch in (
            _split_by_group(batch) if "group" in batch.column_names else [batch]
        ):
            n_blocks = math.ceil(
                group_batch.num_rows * len(group_batch["features"][0]) / _BLOCK_CELLS
            )
            rows_per_block = math.ceil(group_batch.num_rows / n_blocks)
            for start in range(0, group_batch.num_rows, rows_per_block):
                yield _encode_block(group_batch.slice(start, rows_per_block))


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = rows.column_names
    labels = (
        rows["label"].unique().drop_null().cast(pa.string()).to_pylist()
        if "label" in columns
        else []
    )
    return pa.record_batch(
        {
            "group": pa.array(
                [rows["group"][0].as_py() if "group" in columns else 0], pa.int32()
            ),
            "n_points": pa.array([rows.num_rows], pa.int32()),
            "labels": pa.array([labels], pa.list_(pa.string())),
            "ids": [
                (
                    rows["point_id"].to_numpy().astype(np.int64).tobytes()
                    if "point_id" in columns
                    else b""
                )
            ],
            "coordinates": [to_matrix(rows["features"]).tobytes()],
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for group, n_points, ids, coordinates in zip(*batch.columns):
            points = np.frombuffer(coordinates.as_buffer(), dtype).reshape(
                n_points.as_py(), -1
            )
            yield group.as_py(), Block(np.frombuffer(ids.as_buffer(), np.int64), points)
