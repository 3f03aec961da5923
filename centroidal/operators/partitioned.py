"""K-means for models too large for a single machine: the centroids stay in a DataFrame throughout.

The centroids are split into ranges of clusters. Each pass streams every range through every tile of cached points,
tracking each point's nearest centroid. This search is by far the most expensive step, so its result is materialized
immediately, with one row per tile. Any number of empty clusters and farthest points can then be ranked and paired in
Spark, after which each tile emits partial sums for only the clusters its points belong to. Only a few aggregates are
collected to the driver.

The search is exact, so its cost scales with points times clusters, as does shuffling the model once per tile. Tiles
are large so that matrix multiplication dominates the cost of transferring a range. By contrast, `tree` scales with
the number of points only.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    sq_distances,
    to_vectors,
    uniform_by_id,
)
from centroidal.operators.blocks import Block
from centroidal.operators.kmeans import RELOCATION_SCHEMA, choose_k
from centroidal.operators.lloyd import DOUBLE_PRECISION, Rules
from centroidal.operators.points import mean_variance
from centroidal.operators.relational import top_n_per_group, with_row_numbers
from centroidal.operators.saved_passes import PassCheckpoints, compute_checksum
from centroidal.operators.tiles import (
    PointTiles,
    pack_blocks,
    read_blocks,
    record_dtype,
)
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import Scratch, materialize

# Coordinates per point tile (single precision) and per centroid range (double precision): 16 MiB each.
LARGE_TILE_CELLS = 1 << 22
RANGE_CELLS = 1 << 21

# Nearest-centroid search throughput peaks at about this many centroids per batch.
_CENTROIDS_AT_ONCE = 1024

# Process tiles in slices of this many coordinates, since temporary matrices need several times the input's memory.
_SLICE_CELLS = 1 << 18


class FittedTables(NamedTuple):
    clusters: DataFrame  # One row per cluster: `cluster_id`, final `centroid`, `n_points`, `cost`, `iterations`
    takeovers: DataFrame  # Same schema as `KMeansModel.relocated_points`


def first_points(points: DataFrame, k: int) -> DataFrame:
    """Return the first k points by id as `cluster_id` (0 to k - 1) and `centroid`.

    Row numbers are computed in slices, so this scales to any k.
    """
    first_k_df = with_row_numbers(
        points.select("point_id"), [], ["point_id"], "place"
    ).filter(col("place") <= k)
    centroid = col("features").cast("array<double>").alias("centroid")
    return points.join(materialize(first_k_df), "point_id").select(
        (col("place") - 1).alias("cluster_id"), centroid
    )


def _with_centroid_ranges(
    centroids: DataFrame, dimensions: int, range_cells: int
) -> DataFrame:
    numbered_df = with_row_numbers(
        centroids.select("cluster_id", "centroid"), [], ["cluster_id"], "range"
    )
    return numbered_df.withColumn(
        "range", expr(f"(range - 1) div {math.ceil(range_cells / max(dimensions, 1))}")
    )


def _nearest_in_range(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    labels = np.empty(len(points), np.intp)
    distances = np.empty(len(points))
    step = math.ceil(_SLICE_CELLS / points.shape[1])
    for offset in range(0, len(points), step):
        rows = slice(offset, offset + step)
        labels[rows] = find_nearest_centroids(points[rows], centroids)
        distances[rows] = sq_distances(points[rows], centroids[labels[rows]])
    return labels, distances


def _search(tiles: PointTiles, model: DataFrame) -> DataFrame:
    """Return one row per `tile` with arrays of `point_id`, nearest `cluster_id` and `sq_distance`.

    Tiles and centroid ranges are joined as packed blocks. Tiles are not shuffled, so a single task compares
    each tile with every range.
    """
    point_dtype = tiles.record
    centroid_dtype = record_dtype(np.float64, tiles.dimensions)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest_by_tile = {}
        for batch in batches:
            blocks = read_blocks(batch["block"], point_dtype)
            ranges = read_blocks(batch["centroids"], centroid_dtype)
            for tile, block, (cluster_ids, centroids) in zip(
                batch["tile"].to_pylist(), blocks, ranges
            ):
                for offset in range(0, len(centroids), _CENTROIDS_AT_ONCE):
                    labels, distances = _nearest_in_range(
                        block.points, centroids[offset : offset + _CENTROIDS_AT_ONCE]
                    )
                    ids = cluster_ids[offset + labels]
                    _, best_ids, min_distances = nearest_by_tile.setdefault(
                        tile, (block.ids, ids, distances)
                    )
                    is_better = (distances < min_distances) | (
                        (distances == min_distances) & (ids < best_ids)
                    )
                    best_ids[is_better], min_distances[is_better] = (
                        ids[is_better],
                        distances[is_better],
                    )
        for tile, nearest in nearest_by_tile.items():
            arrays = (to_vectors(values[None, :]) for values in nearest)
            yield pa.record_batch(
                [[tile], *arrays],
                names=["tile", "point_id", "cluster_id", "sq_distance"],
            )

    model = model if tiles.n_points else model.limit(0)
    ranges_df = pack_blocks(
        model, "range", "cluster_id", "centroid", centroid_dtype, tiles.n_tasks
    )
    tile_ids = sequence(lit(0).cast("bigint"), lit(tiles.n_tiles - 1))
    replicated_df = tiles.alongside(
        ranges_df.select(
            explode(tile_ids).alias("tile"), col("block").alias("centroids")
        )
    )
    schema = "tile bigint, point_id array<bigint>, cluster_id array<bigint>, sq_distance array<double>"
    return (
        tiles.rows.hint("shuffle_hash")
        .join(replicated_df, "tile")
        .mapInArrow(search_tiles, schema)
    )


def _explode_assignments(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.select(
        "tile", inline(arrays_zip("point_id", "cluster_id", "sq_distance"))
    )


def _takeovers(
    assignments_df: DataFrame, model: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair empty clusters, in id order, with the farthest points and their `tile`. Ties go to the lowest point id."""
    points_df = _explode_assignments(assignments_df)
    empty_df = scratch.write(
        model.select("cluster_id").subtract(points_df.select("cluster_id").distinct())
    )
    n_empty = empty_df.count()
    farthest_df = points_df.withColumnRenamed(
        "cluster_id", "from_cluster_id"
    ).withColumn("nearness", -col("sq_distance"))
    farthest_df = top_n_per_group(
        farthest_df, [], ["nearness", "point_id"], n_empty, "place"
    )
    return scratch.write(
        top_n_per_group(empty_df, [], ["cluster_id"], n_empty, "place").join(
            farthest_df, "place"
        )
    )


def _cluster_totals(block: Block, cluster_ids: np.ndarray) -> pa.RecordBatch:
    ids, labels = np.unique(cluster_ids, return_inverse=True)
    # Slice by dimension to preserve the floating-point summation order.
    step = math.ceil(_SLICE_CELLS / len(labels))
    slices = (
        block.points[:, offset : offset + step]
        for offset in range(0, block.points.shape[1], step)
    )
    counts = np.bincount(labels)
    sums = np.hstack([cluster_sums(chunk, labels, len(ids))[1] for chunk in slices])
    checksums = np.zeros(len(ids), np.int64)
    np.bitwise_xor.at(checksums, labels, uniform_by_id(block.ids, 0).view(np.int64))
    return pa.record_batch(
        {
            "cluster_id": ids,
            "n_points": counts,
            "members": checksums,
            "sums": to_vectors(sums),
        }
    )


def _compute_cluster_means(
    tiles: PointTiles, assignments_df: DataFrame, takeovers: DataFrame
) -> DataFrame:
    """Return the `mean` and membership checksum of each cluster that is non-empty after applying relocations."""
    point_dtype = tiles.record

    def aggregate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, labels, relocations in zip(
                read_blocks(batch["block"], point_dtype),
                batch["cluster_id"],
                batch["taken"],
            ):
                cluster_ids = labels.values.to_numpy().copy()
                for relocation in relocations.as_py() or ():
                    cluster_ids[block.ids.searchsorted(relocation["point_id"])] = (
                        relocation["cluster_id"]
                    )
                yield _cluster_totals(block, cluster_ids)

    relocations_df = takeovers.groupBy("tile").agg(
        collect_list(struct("point_id", "cluster_id")).alias("taken")
    )
    labels_df = tiles.alongside(
        assignments_df.select("tile", "cluster_id").join(relocations_df, "tile", "left")
    )
    mean = array(
        *(
            F.sum(col("sums")[dim]) / F.sum("n_points")
            for dim in range(tiles.dimensions)
        )
    )
    return (
        tiles.rows.join(labels_df.hint("shuffle_hash"), "tile")
        .mapInArrow(
            aggregate_tiles,
            "cluster_id bigint, n_points bigint, members bigint, sums array<double>",
        )
        .groupBy("cluster_id")
        .agg(
            bit_xor("members").alias("new_members"),
            mean.cast("array<double>").alias("mean"),
        )
    )


def _update_centroids(model: DataFrame, means: DataFrame) -> DataFrame:
    """Return the updated model.

    A cluster whose membership is unchanged keeps its exact centroid, regardless of summation order.
    """
    centroid = when(col("new_members") != col("members"), col("mean")).otherwise(
        col("centroid")
    )
    shifts = zip_with(centroid, "centroid", lambda new, old: F.abs(new - old))
    return model.join(means.hint("merge"), "cluster_id", "left").select(
        "cluster_id",
        "range",
        array_max(shifts).alias("shift"),
        aggregate(shifts, lit(0.0), lambda acc, x: acc + x * x).alias("sq_move"),
        centroid.alias("centroid"),
        zeroifnull("new_members").alias("members"),
    )


def _check_convergence(
    model: DataFrame, rules: Rules, variance: float | None
) -> tuple[int | None, bool]:
    """Return the checksum of the assignments that produced `model` and whether the fit has converged."""
    shift_aggs = zeroifnull(F.max("shift")), zeroifnull(F.sum("sq_move"))
    max_shift, sq_shift_sum, checksum, previous = model.agg(
        *shift_aggs, F.max("checksum"), F.max("earlier_checksum")
    ).first()
    return checksum, rules.are_met(
        max_shift, sq_shift_sum, variance, repeats=checksum == previous
    )


def _converge(
    tiles: PointTiles,
    start: DataFrame,
    rules: Rules,
    range_cells: int,
    checkpoints: PassCheckpoints | None,
    scratch: Scratch,
) -> tuple[DataFrame, int, DataFrame]:
    """Run the passes not yet checkpointed. Return the final model, the number of passes and all relocations."""
    no_relocations_df = create_local_dataframe(
        tiles.spark, [], f"{RELOCATION_SCHEMA}, tile bigint"
    )
    variance = None if rules.variance_tolerance is None else mean_variance(tiles.points)
    if iterations := checkpoints.count(rules.max_passes) if checkpoints else 0:
        model = checkpoints.model(iterations)
        relocation_log = [checkpoints.takeovers(iterations)]
        checksum, converged = _check_convergence(model, rules, variance)
    else:
        initial_df = _with_centroid_ranges(start, tiles.dimensions, range_cells)
        model = scratch.write(initial_df.withColumn("members", lit(0).cast("bigint")))
        relocation_log = [no_relocations_df.drop("tile")]
        checksum, converged = None, False
        if rules.relocate_empty and (k := model.count()):
            choose_k(tiles, k)
    while iterations < rules.max_passes and not converged:
        assignments_df = scratch.write(_search(tiles, model))
        iterations = iterations + 1
        relocations_df = (
            _takeovers(assignments_df, model, scratch)
            if rules.relocate_empty
            else no_relocations_df
        )
        relocation_log.append(
            relocations_df.withColumn("iteration", lit(iterations)).select(
                *relocation_log[0].columns
            )
        )
        checksums = {
            "checksum": compute_checksum(
                _explode_assignments(assignments_df), "point_id", "cluster_id"
            ),
            "earlier_checksum": checksum,
        }
        updated_df = _update_centroids(
            model, _compute_cluster_means(tiles, assignments_df, relocations_df)
        )
        updated_df = updated_df.withColumns(
            {name: lit(value).cast("bigint") for name, value in checksums.items()}
        )
        previous_model = model
        model = (
            checkpoints.add(iterations, updated_df, relocation_log[-1])
            if checkpoints
            else scratch.write(updated_df)
        )
        checksum, converged = _check_convergence(model, rules, variance)
        scratch.release(previous_model, assignments_df)
    return model, iterations, reduce(DataFrame.union, relocation_log)


def resume_partitioned_fit(
    tiles: PointTiles,
    start: DataFrame,
    rules: Rules,
    save_in: str,
    range_cells: int = RANGE_CELLS,
) -> DataFrame:
    """Resume a checkpointed fit up to `rules.max_passes` and return its `PassCheckpoints.history`.

    The final nearest-centroid search is skipped.
    """
    checkpoints = PassCheckpoints(save_in, tiles.points, start, rules)
    with Scratch() as scratch:
        _, iterations, _ = _converge(
            tiles, start, rules, range_cells, checkpoints, scratch
        )
    return checkpoints.history(iterations)


def fit_partitioned(
    tiles: PointTiles,
    start: DataFrame,
    rules: Rules = DOUBLE_PRECISION,
    range_cells: int = RANGE_CELLS,
    save_in: str | None = None,
) -> FittedTables:
    """Refine the `start` centroids in double precision, with the same semantics as the broadcast fit.

    `start` must have a unique `cluster_id` and a valid `centroid` per row. Points are initially unassigned. With
    relocation enabled, raises ValueError if there are fewer points than clusters. If `save_in` names a checkpoint
    directory, the fit resumes from the last pass saved there for the same points, initial centroids and rules.
    """
    checkpoints = (
        PassCheckpoints(save_in, tiles.points, start, rules) if save_in else None
    )
    with Scratch() as scratch:
        model, iterations, relocations_df = _converge(
            tiles, start, rules, range_cells, checkpoints, scratch
        )
        stats = _explode_assignments(_search(tiles, model)).groupBy("cluster_id")
        stats = stats.agg(
            count("*").alias("n_points"), F.sum("sq_distance").alias("cost")
        )
        metrics = (zeroifnull(name).alias(name) for name in ("n_points", "cost"))
        clusters_df = model.join(stats.hint("merge"), "cluster_id", "left").select(
            "cluster_id", "centroid", *metrics
        )
        clusters_df = clusters_df.withColumn("iterations", lit(iterations))
        return FittedTables(materialize(clusters_df), materialize(relocations_df))


def assign_partitioned(
    tiles: PointTiles, centroids: DataFrame, range_cells: int = RANGE_CELLS
) -> DataFrame:
    """Return each `point_id` with its nearest `cluster_id` and `sq_distance`. Ties go to the lowest cluster id."""
    return _explode_assignments(
        _search(tiles, _with_centroid_ranges(centroids, tiles.dimensions, range_cells))
    ).drop("tile")
