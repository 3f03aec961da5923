"""Cache points as numbered tiles, so other tables can be joined to them on every pass without shuffling the points.

Points are hashed to tiles by id and sorted by id within each tile. A tile lost to an executor failure is therefore
recomputed deterministically and stays aligned with any per-tile state. This costs one initial shuffle, which
`PointBlocks` avoids.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from centroidal.functions.geometry import to_matrix
from centroidal.operators.blocks import PARTITION_CELLS, Block
from centroidal.session import core_count, temporary_settings

TILE_CELLS = 1 << 19

_MIN_TASK_CELLS = 1 << 18

# Tiles are hash-partitioned, so each task needs several to avoid skew.
_MIN_TILES_PER_TASK = 4

# Cap the Arrow batch size so Python receives one large tile at a time, rather than all of a task's tiles at once.
_TILE_TRANSFER = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def record_dtype(precision: type, dimensions: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("vector", precision, (dimensions,))])


def pack_blocks(
    df: DataFrame,
    group_col: str,
    key_col: str,
    vector_col: str,
    dtype: np.dtype,
    n_tasks: int,
) -> DataFrame:
    """Pack each group's keys and vectors into one binary `block` of records, sorted by key.

    Rows are packed before the shuffle because Spark loses partitioning information once they pass through Python.
    """

    @arrow_udf("binary")
    def pack_records(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        records = np.empty(len(keys), dtype)
        records["id"], records["vector"] = keys.to_numpy(), to_matrix(vectors)
        packed = pa.Array.from_buffers(
            pa.binary(dtype.itemsize),
            len(keys),
            [None, pa.py_buffer(records.tobytes())],
        )
        return packed.cast(pa.binary())

    records = df.select(
        group_col,
        col(key_col).alias("_key"),
        pack_records(key_col, vector_col).alias("_record"),
    )
    block = expr("listagg(_record) within group (order by _key)").alias("block")
    return records.repartition(n_tasks, group_col).groupBy(group_col).agg(block)


def read_blocks(packed: pa.Array, dtype: np.dtype) -> Iterator[Block]:
    for value in packed:
        records = np.frombuffer(value.as_buffer(), dtype)
        yield Block(records["id"].copy(), records["vector"])


class PointTiles:
    """Valid points with a unique `point_id`, cached in the DataFrame `rows` with columns `tile` and `block`.

    The input `label` column is optional. Use as a context manager to cap the Arrow batch size and unpersist on exit.
    """

    def __init__(self, points: DataFrame, tile_cells: int = TILE_CELLS):
        self.spark = points.sparkSession
        self.points = points
        n_labels = count_distinct("label") if "label" in points.columns else lit(0)
        stats = points.agg(count("*"), zeroifnull(F.max(size("features"))), n_labels)
        self.n_points, self.dimensions, self.n_labels = stats.first()
        n_cells = self.n_points * self.dimensions
        n_tasks = max(
            2,
            min(core_count(self.spark), n_cells // _MIN_TASK_CELLS),
            math.ceil(n_cells / PARTITION_CELLS),
        )
        self.n_tasks = n_tasks
        self.n_tiles = max(
            math.ceil(n_cells / tile_cells), n_tasks * _MIN_TILES_PER_TASK
        )
        is_float32 = (
            points.schema["features"].dataType.elementType.typeName() == "float"
        )
        self.record = record_dtype(
            np.float32 if is_float32 else np.float64, self.dimensions
        )
        tiled = points.withColumn("tile", pmod(xxhash64("point_id"), self.n_tiles))
        self.rows = pack_blocks(
            tiled, "tile", "point_id", "features", self.record, n_tasks
        ).persist()
        # Materialize the cache, since Spark does not know its partitioning until then.
        self.rows.count()

    def __enter__(self) -> "PointTiles":
        self._settings = ExitStack()
        self._settings.enter_context(temporary_settings(self.spark, _TILE_TRANSFER))
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()
        self.rows.unpersist()

    def alongside(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with the cached tiles on `tile`. Spark will not split or coalesce these partitions."""
        return df.repartition(self.n_tasks, "tile")
