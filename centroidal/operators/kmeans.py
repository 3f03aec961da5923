"""K-means on a single dataset: the fitted model and the functions to fit, save and load it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from centroidal.functions.vectors import DEFAULT_CLUSTER_COUNT
from centroidal.operators.assign import assign_nearest
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids, explode_vector
from centroidal.operators.lloyd import (
    DOUBLE_PRECISION,
    RELOCATING,
    SINGLE_PRECISION,
    Fit,
    PassRecord,
    Rules,
    converge,
    evaluate,
)
from centroidal.operators.points import filter_valid_points
from centroidal.operators.seeding import (
    METHODS,
    SEED,
    SeedingRequest,
    choose_initial_centroids,
)
from centroidal.operators.tiles import PointTiles
from centroidal.session import create_local_dataframe
from centroidal.sources.store import Table

RELOCATION_SCHEMA = "iteration int, cluster_id bigint, point_id bigint, from_cluster_id bigint, sq_distance double"


@dataclass(frozen=True)
class Variant:
    """A k-means configuration: initialization method, iteration rules and random seed."""

    start: str = "first"
    rules: Rules = DOUBLE_PRECISION
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.start not in METHODS:
            raise ValueError(
                f"Unknown start {self.start!r}; choose one of {', '.join(METHODS)}"
            )

    def limited_to(self, max_passes: int) -> "Variant":
        return replace(self, rules=self.rules.limited_to(max_passes))

    def draw(self, k: int, dimensions: int) -> SeedingRequest:
        return SeedingRequest(k, dimensions, self.start, self.seed)


VARIANTS = {
    "baseline": Variant("first", DOUBLE_PRECISION),
    "float32": Variant("first", SINGLE_PRECISION),
    "random_start": Variant("random", replace(SINGLE_PRECISION, initial_cluster=0)),
    "plusplus": Variant("plusplus", RELOCATING),
}


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centroids, with the size and cost of each cluster on the training data."""

    centroids: Centroids
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int
    seconds: float = 0.0
    cpu_seconds: float = 0.0
    start_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    history: tuple[PassRecord, ...] = ()
    relocations: np.ndarray | int = 0
    takeovers: tuple[tuple, ...] = ()

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def dimensions(self) -> int:
        return self.centroids.vectors.shape[1]

    @property
    def n_points(self) -> int:
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        return math.fsum(self.costs)

    def clusters(
        self, spark: SparkSession, **extra_columns: np.ndarray | np.generic
    ) -> DataFrame:
        """Return one row per cluster: `cluster_id`, `centroid`, `n_points`, `cost`, `iterations` and extra columns."""
        metrics = {
            "n_points": self.sizes,
            "cost": self.costs,
            "iterations": np.int32(self.iterations),
        }
        return self.centroids.to_frame(spark, **metrics, **extra_columns)

    def coordinates(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and dimension: `cluster_id`, `dim`, `coord`, `n_points`, `iterations`."""
        coordinates_df = explode_vector(self.clusters(spark), "centroid", "coord")
        return coordinates_df.select(
            "cluster_id", "dim", "coord", "n_points", "iterations"
        )

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return the convergence history, one row per pass. Empty unless the fit had `trace` enabled."""
        schema = "iteration int, n_changed bigint, n_empty int, cost double, max_shift double, moved boolean"
        return create_local_dataframe(spark, self.history, schema)

    def relocated_points(self, spark: SparkSession) -> DataFrame:
        """Return one row per point moved to an empty cluster, with the pass, source cluster and squared distance."""
        ids = self.centroids.ids.tolist()
        rows = [
            (iteration, ids[dst], point, ids[src], dist)
            for iteration, dst, point, src, dist in self.takeovers
        ]
        return create_local_dataframe(spark, rows, RELOCATION_SCHEMA)

    def assign(
        self, points: DataFrame, keep: Sequence[str] = ("point_id",)
    ) -> DataFrame:
        """Return the `keep` columns plus `cluster_id` and `sq_distance`, both null for invalid features."""
        return assign_nearest(points, self.centroids, keep)

    def save(self, table: Table) -> None:
        """Write the model to a table with one row per cluster, overwriting any existing model."""
        table.replace(
            self.clusters(
                table.spark, k=np.int32(self.k), dimensions=np.int32(self.dimensions)
            )
        )

    @classmethod
    def load(cls, table: Table) -> "KMeansModel":
        rows = table.read().toArrow().sort_by("cluster_id")
        centroids = Centroids.from_arrow(rows, rows["dimensions"][0].as_py())
        return cls(
            centroids,
            rows["n_points"].to_numpy(),
            rows["cost"].to_numpy(),
            rows["iterations"][0].as_py(),
        )


def choose_k(blocks: PointBlocks | PointTiles, requested_k: int | None = None) -> int:
    """Return `requested_k` if positive, falling back to the number of distinct labels and then to the default."""
    k = (
        requested_k
        if requested_k is not None and requested_k > 0
        else blocks.n_labels or DEFAULT_CLUSTER_COUNT
    )
    if k > blocks.n_points:
        raise ValueError(
            f"Cannot form {k} clusters from {blocks.n_points} usable points"
        )
    return k


def build_models(blocks: PointBlocks, fits: Sequence[Fit]) -> list[KMeansModel]:
    """Build models from finished fits, computing final cluster sizes and costs in one shared scan."""
    cluster_stats = evaluate(blocks, [fit.centroids for fit in fits])
    return [
        KMeansModel(
            centroids=Centroids.numbered(fit.centroids),
            sizes=stats.counts,
            costs=stats.costs,
            iterations=fit.iterations,
            seconds=fit.seconds,
            cpu_seconds=fit.cpu_seconds,
            history=fit.history,
            relocations=fit.relocations,
            takeovers=fit.takeovers,
        )
        for fit, stats in zip(fits, cluster_stats)
    ]


def fit_models(
    blocks: PointBlocks, configs: Sequence[tuple[int, Variant]]
) -> list[KMeansModel]:
    """Fit one model per (k, variant) pair, sharing each scan of the points across all models."""
    inits = choose_initial_centroids(
        blocks, [variant.draw(k, blocks.dimensions) for k, variant in configs]
    )
    fits = converge(
        blocks,
        [Fit(init.points, variant.rules) for init, (_, variant) in zip(inits, configs)],
    )
    return [
        replace(model, start_ids=init.ids)
        for model, init in zip(build_models(blocks, fits), inits)
    ]


def initialize_fit(blocks: PointBlocks, k: int | None, variant: Variant) -> Fit:
    """Choose the initial centroids and return the fit state before the first pass."""
    (init,) = choose_initial_centroids(
        blocks, [variant.draw(choose_k(blocks, k), blocks.dimensions)]
    )
    return Fit(init.points, variant.rules)


def refine(
    blocks: PointBlocks, initial_centroids: Centroids, rules: Rules = DOUBLE_PRECISION
) -> KMeansModel:
    """Fit from the given centroids, preserving their ids. If `rules.max_passes` is 0, only evaluate them."""
    if not len(initial_centroids):
        return KMeansModel(
            initial_centroids, np.empty(0, np.int64), np.empty(0), iterations=0
        )
    (model,) = build_models(
        blocks, converge(blocks, [Fit(initial_centroids.vectors, rules)])
    )
    return replace(
        model, centroids=Centroids(initial_centroids.ids, model.centroids.vectors)
    )


def kmeans(
    points: DataFrame,
    dimensions: int,
    k: int | None = None,
    variant: Variant = VARIANTS["baseline"],
) -> KMeansModel:
    """Cluster the rows whose `features` contain exactly `dimensions` finite values.

    `point_id` must be unique; it orders the points and seeds random sampling. `k` defaults to the
    number of distinct values in the optional `label` column, or 5 if there are none.
    """
    with PointBlocks(filter_valid_points(points, dimensions)) as blocks:
        return fit_models(blocks, [(choose_k(blocks, k), variant)])[0]
