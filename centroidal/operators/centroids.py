"""Centroid sets. They are the only data sent to every task, so they are broadcast in chunks of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from centroidal.functions.geometry import to_matrix, to_vectors
from centroidal.operators.relational import with_row_numbers
from centroidal.sources.paths import materialize

# Maximum number of coordinates per broadcast: 64 MiB in double precision.
MAX_BROADCAST_CELLS = 1 << 23

# Maximum number of coordinates in a model fitted in driver memory. Larger models remain distributed tables.
MAX_MODEL_CELLS = 1 << 24


def fits_broadcast(n_cells: int) -> bool:
    return n_cells <= MAX_BROADCAST_CELLS


def fits_memory(n_cells: int) -> bool:
    return n_cells <= MAX_MODEL_CELLS


class ModelTooLargeError(ValueError):
    def __init__(self) -> None:
        super().__init__(
            f"This fit holds at most {MAX_MODEL_CELLS:,} coordinates; fit_partitioned takes any number"
        )


def _chunk_size(dimensions: int, overhead: int, max_cells: int | None = None) -> int:
    return max(1, (max_cells or MAX_BROADCAST_CELLS) // (overhead * dimensions))


@dataclass(frozen=True)
class Centroids:
    """Centroids in ascending order of id, so that the lowest row index is the lowest cluster id."""

    ids: np.ndarray
    vectors: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dimensions(self) -> int:
        return self.vectors.shape[1]

    @property
    def n_cells(self) -> int:
        return self.vectors.size

    @classmethod
    def numbered(cls, vectors: np.ndarray) -> "Centroids":
        return cls(np.arange(len(vectors), dtype=np.int64), vectors.astype(np.float64))

    @classmethod
    def from_arrow(cls, table: pa.Table, dimensions: int) -> "Centroids":
        table = table.sort_by("cluster_id")
        vectors = (
            to_matrix(table["centroid"])
            if table.num_rows
            else np.empty((0, dimensions))
        )
        return cls(
            table["cluster_id"].to_numpy().astype(np.int64), vectors.astype(np.float64)
        )

    @classmethod
    def collect(
        cls, centroids: DataFrame, dimensions: int, max_cells: int | None = None
    ) -> "Centroids | None":
        """Collect `cluster_id` and `centroid` rows, or return None above `max_cells` (default `MAX_MODEL_CELLS`)."""
        table = collect_if_small(
            centroids.select("cluster_id", "centroid"),
            dimensions,
            max_cells or MAX_MODEL_CELLS,
        )
        return None if table is None else cls.from_arrow(table, dimensions)

    def parts(self, overhead: int = 1) -> Iterator["Centroids"]:
        """Yield consecutive chunks whose size, multiplied by `overhead`, fits the broadcast limit."""
        chunk_size = _chunk_size(self.dimensions, overhead)
        for start in range(0, len(self), chunk_size):
            yield Centroids(
                self.ids[start : start + chunk_size],
                self.vectors[start : start + chunk_size],
            )

    def to_arrow(self, **per_cluster: np.ndarray | np.generic) -> pa.Table:
        """Return one row per centroid. Each extra column holds a vector or scalar per cluster, or a constant."""
        columns = {"cluster_id": self.ids, "centroid": self.vectors, **per_cluster}
        return pa.table(
            {
                name: (
                    to_vectors(values)
                    if values.ndim == 2
                    else np.broadcast_to(values, len(self)).copy()
                )
                for name, values in columns.items()
            }
        )

    def to_frame(
        self, spark: SparkSession, **per_cluster: np.ndarray | np.generic
    ) -> DataFrame:
        return spark.createDataFrame(self.to_arrow(**per_cluster))


class CentroidTable:
    """Centroids that exceed the broadcast limit, materialized in id order and collected one chunk at a time."""

    def __init__(
        self, centroids: DataFrame, dimensions: int, max_cells: int | None = None
    ):
        numbered = with_row_numbers(
            centroids.select("cluster_id", "centroid"), [], ["cluster_id"], "place"
        )
        self._rows = materialize(numbered)
        self._max_cells = max_cells
        self.dimensions, self.n_cells = dimensions, self._rows.count() * dimensions

    def __len__(self) -> int:
        return self.n_cells // self.dimensions

    def parts(self, overhead: int = 1) -> Iterator[Centroids]:
        """Yield chunks like `Centroids.parts`. The files are sorted, so each chunk reads only its own row groups."""
        chunk_size = _chunk_size(self.dimensions, overhead, self._max_cells)
        for start in range(1, len(self) + 1, chunk_size):
            chunk = self._rows.filter(
                col("place").between(start, start + chunk_size - 1)
            )
            yield Centroids.from_arrow(chunk.toArrow(), self.dimensions)

    def to_frame(self, _: SparkSession) -> DataFrame:
        return self._rows.drop("place")


# Input type of the scoring operators: a centroid set of any size.
CentroidSet = Centroids | CentroidTable


def load_centroid_set(
    centroids: DataFrame, dimensions: int, max_cells: int | None = None
) -> CentroidSet:
    """Load `cluster_id` and `centroid` rows for scoring: in memory if they fit one broadcast, otherwise as a table."""
    collected = Centroids.collect(
        centroids, dimensions, max_cells or MAX_BROADCAST_CELLS
    )
    return (
        CentroidTable(centroids, dimensions, max_cells)
        if collected is None
        else collected
    )


def collect_if_small(
    rows: DataFrame, dimensions: int, max_cells: int = MAX_BROADCAST_CELLS
) -> pa.Table | None:
    """Collect rows that hold one vector each, or stop early and return None if they exceed `max_cells`."""
    max_rows = max_cells // dimensions
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def explode_vector(rows: DataFrame, vector_col: str, value: str) -> DataFrame:
    """Explode a vector column into one row per coordinate, with a 1-based `dim` index."""
    other_cols = [name for name in rows.columns if name != vector_col]
    return rows.select(
        *other_cols, posexplode(vector_col).alias("dim", value)
    ).withColumn("dim", col("dim") + 1)
