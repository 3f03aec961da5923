"""Map-only nearest-centroid assignment. It needs no join or shuffle and supports streaming DataFrames.

Centroid sets that exceed the broadcast limit are processed in broadcast-sized chunks. Each point tracks its two
nearest centroids across chunks, which gives the same result and still avoids a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centroidal.functions.geometry import (
    find_nearest_centroids,
    sq_distance_matrix,
    sq_distances,
    to_matrix,
    to_vectors,
)
from centroidal.functions.vectors import is_valid_vector
from centroidal.operators.centroids import (
    Centroids,
    CentroidSet,
    fits_broadcast,
    load_centroid_set,
)
from centroidal.sources.paths import Scratch, materialize

_NEAREST_SCHEMA = "cluster_id bigint, sq_distance double"
_SECOND_NEAREST_SCHEMA = "second_cluster_id bigint, second_sq_distance double"
_MAX_RESULT_CELLS = 1 << 22


def deduplicate_batch(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Deduplicate the batch by `key`, which must be a non-null integer column."""
    return batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def map_points(
    points: DataFrame,
    keep_cols: Sequence[str],
    dimensions: int,
    model: Any,
    compute: Callable[[np.ndarray, Any], Sequence[np.ndarray]],
    result_schema: str,
    values_per_point: int = 1,
    thin_by: str | None = None,
) -> DataFrame:
    """Apply `compute(matrix, model)` to each batch and return `keep_cols` plus the `result_schema` columns.

    `model` is broadcast, so the caller must bound its size. A matrix result becomes an array column.
    The new columns are null where `features` is not a vector of `dimensions` finite numbers.
    If `thin_by` names one of `keep_cols`, each batch is deduplicated by that column before `compute` runs.
    """
    result_struct = StructType.fromDDL(result_schema)
    result_types = to_arrow_schema(result_struct).types
    output_cols = [*keep_cols, *result_struct.names]
    broadcast_model = points.sparkSession.sparkContext.broadcast(model)
    max_batch_rows = max(1, _MAX_RESULT_CELLS // values_per_point)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        *passthrough, vectors = batch.columns
        if vectors.null_count == len(vectors):
            return pa.record_batch(
                [
                    *passthrough,
                    *(pa.nulls(len(vectors), dtype) for dtype in result_types),
                ],
                names=output_cols,
            )
        results = compute(to_matrix(vectors.drop_null()), broadcast_model.value)
        results = [
            to_vectors(values) if values.ndim == 2 else pa.array(values)
            for values in results
        ]
        if vectors.null_count:
            null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
            results = [values.take(indices) for values in results]
        return pa.record_batch([*passthrough, *results], names=output_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = deduplicate_batch(batch, thin_by) if thin_by else batch
            for start in range(0, batch.num_rows, max_batch_rows):
                yield process_batch(batch.slice(start, max_batch_rows))

    features = col("features")
    df = points.select(
        *keep_cols,
        when(is_valid_vector(features, dimensions), features).alias("_vector"),
    )
    return df.mapInArrow(
        process_partition,
        StructType([*df.schema.fields[:-1], *result_struct.fields]).toNullable(),
    )


def _rank_centroids(points: np.ndarray, model: tuple) -> list[np.ndarray]:
    ids, vectors, runner_up = model
    nearest = find_nearest_centroids(points, vectors)
    labels_by_rank = (
        [nearest, find_nearest_centroids(points, vectors, excluded=nearest)]
        if runner_up
        else [nearest]
    )
    return [
        column
        for labels in labels_by_rank
        for column in (ids[labels], sq_distances(points, vectors[labels]))
    ]


def _fits_single_broadcast(*sets: CentroidSet) -> bool:
    return all(
        isinstance(centroids, Centroids) for centroids in sets
    ) and fits_broadcast(sum(centroids.n_cells for centroids in sets))


def assign_nearest(
    points: DataFrame,
    centroids: CentroidSet,
    keep_cols: Sequence[str],
    runner_up: bool = False,
    scratch: Scratch | None = None,
    thin_by: str | None = None,
) -> DataFrame:
    """Return `keep_cols` with the nearest centroid's `cluster_id` and `sq_distance`, breaking ties by lowest id.

    `runner_up` adds `second_cluster_id` and `second_sq_distance`. The result is empty if there are no centroids.
    Between chunks of a large set, points are checkpointed to `scratch`, by default for the rest of the run.
    `thin_by` deduplicates rows within each batch, as in `map_points`.
    """
    if _fits_single_broadcast(centroids):
        return _assign_broadcast(points, centroids, keep_cols, runner_up, thin_by)
    return _assign_chunked(
        points, centroids.parts(), keep_cols, runner_up, scratch or Scratch(), thin_by
    )


def _assign_broadcast(
    points: DataFrame,
    centroids: Centroids,
    keep_cols: Sequence[str],
    runner_up: bool,
    thin_by: str | None,
) -> DataFrame:
    has_second = runner_up and len(centroids) > 1
    assigned = map_points(
        points if len(centroids) else points.where(lit(False)),
        keep_cols,
        centroids.dimensions,
        (centroids.ids, centroids.vectors, has_second),
        _rank_centroids,
        (
            f"{_NEAREST_SCHEMA}, {_SECOND_NEAREST_SCHEMA}"
            if has_second
            else _NEAREST_SCHEMA
        ),
        thin_by=thin_by,
    )
    if runner_up and not has_second:
        null_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(_SECOND_NEAREST_SCHEMA)
        }
        return assigned.withColumns(null_cols)
    return assigned


def assign_from_centroid_table(
    points: DataFrame,
    centroids: DataFrame,
    dimensions: int,
    keep_cols: Sequence[str],
    runner_up: bool = False,
    max_cells: int | None = None,
) -> DataFrame:
    """Run `assign_nearest` against a centroid table of any size, fetching one chunk at a time."""
    return assign_nearest(
        points,
        load_centroid_set(centroids, dimensions, max_cells),
        keep_cols,
        runner_up,
    )


def _assign_chunked(
    points: DataFrame,
    chunks: Iterable[Centroids],
    keep_cols: Sequence[str],
    runner_up: bool,
    scratch: Scratch,
    thin_by: str | None = None,
) -> DataFrame:
    passthrough_cols = list(dict.fromkeys([*keep_cols, "features"]))
    empty_hits = array().cast("array<struct<sq_distance: double, cluster_id: bigint>>")
    df = points.select(*passthrough_cols, empty_hits.alias("best"))
    chunk_hits = array(
        struct("sq_distance", "cluster_id"),
        struct(
            col("second_sq_distance").alias("sq_distance"),
            col("second_cluster_id").alias("cluster_id"),
        ),
    )
    best_two = F.slice(
        sort_array(
            concat("best", F.filter(chunk_hits, lambda hit: hit.cluster_id.isNotNull()))
        ),
        1,
        2,
    )
    checkpoint = None
    for chunk_index, chunk in enumerate(chunks):
        if chunk_index and not df.isStreaming:
            df = scratch.write(df)
            scratch.release(checkpoint)
            checkpoint = df
        df = _assign_broadcast(
            df, chunk, [*passthrough_cols, "best"], True, thin_by
        ).select(*passthrough_cols, best_two.alias("best"))
    prefixes = ["", "second_"] if runner_up else [""]
    result_cols = [
        get("best", rank)[name].alias(prefix + name)
        for rank, prefix in enumerate(prefixes)
        for name in ("cluster_id", "sq_distance")
    ]
    return df.select(*keep_cols, *result_cols)


def _rank_centroids_per_set(points: np.ndarray, sets: list[tuple]) -> list[np.ndarray]:
    ranked = [_rank_centroids(points, (ids, vectors, False)) for ids, vectors in sets]
    return [np.stack(columns, axis=1) for columns in zip(*ranked)]


def assign_per_set(
    points: DataFrame, sets: Sequence[CentroidSet], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign points against several centroid sets in one scan.

    The `cluster_ids` and `sq_distances` arrays have one element per set. The result is empty if any set is empty.
    """
    if not _fits_single_broadcast(*sets):
        array_cols = {
            "cluster_ids": array().cast("array<bigint>"),
            "sq_distances": array().cast("array<double>"),
        }
        df = points.select(*dict.fromkeys([*keep_cols, "features"])).withColumns(
            array_cols
        )
        for centroids in sets:
            assigned = assign_nearest(df, centroids, df.columns)
            df = assigned.withColumns(
                {name: array_append(name, col(name[:-1])) for name in array_cols}
            )
            df = df.drop("cluster_id", "sq_distance")
        return df.select(*keep_cols, *array_cols)
    return map_points(
        points if all(map(len, sets)) else points.where(lit(False)),
        keep_cols,
        sets[0].dimensions,
        [(centroids.ids, centroids.vectors) for centroids in sets],
        _rank_centroids_per_set,
        "cluster_ids array<bigint>, sq_distances array<double>",
        values_per_point=2 * len(sets),
    )


def _compute_distance_matrix(
    points: np.ndarray, model: Mapping[str, np.ndarray]
) -> list[np.ndarray]:
    distances = sq_distance_matrix(points, model["vectors"])
    return [
        np.broadcast_to(model["ids"], distances.shape),
        distances,
        distances.argmin(axis=1),
    ]


def distances_to_centroids(
    points: DataFrame, centroids: CentroidSet, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per valid point and centroid with `cluster_id`, `sq_distance`, `distance` and `is_nearest`."""
    if _fits_single_broadcast(centroids):
        return _distances_broadcast(points, centroids, keep_cols)
    assigned = assign_nearest(
        points, centroids, list(dict.fromkeys([*keep_cols, "features"]))
    )
    assigned = materialize(assigned.withColumnRenamed("cluster_id", "winner"))
    chunk_distances = (
        _distances_broadcast(assigned, chunk, [*keep_cols, "winner"])
        for chunk in centroids.parts()
    )
    is_nearest = col("cluster_id") == col("winner")
    return (
        reduce(DataFrame.union, chunk_distances)
        .withColumn("is_nearest", is_nearest)
        .drop("winner")
    )


def _distances_broadcast(
    points: DataFrame, centroids: Centroids, keep_cols: Sequence[str]
) -> DataFrame:
    distances = map_points(
        points if len(centroids) else points.where(lit(False)),
        keep_cols,
        centroids.dimensions,
        {"ids": centroids.ids, "vectors": centroids.vectors},
        _compute_distance_matrix,
        "cluster_ids array<bigint>, sq_distances array<double>, nearest bigint",
        values_per_point=2 * len(centroids) + 1,
    )
    return distances.select(
        "*", posexplode("sq_distances").alias("position", "sq_distance")
    ).select(
        *keep_cols,
        col("cluster_ids")[col("position")].alias("cluster_id"),
        "sq_distance",
        sqrt("sq_distance").alias("distance"),
        (col("position") == col("nearest")).alias("is_nearest"),
    )
