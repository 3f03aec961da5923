"""Jobs that cluster each dataset in `flat_points` independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from centroidal.operators.centroids import explode_vector
from centroidal.operators.evaluation import label_agreement_metrics
from centroidal.operators.grouped import assign_groups, fit_groups, starting_points
from centroidal.operators.kmeans import VARIANTS
from centroidal.operators.lloyd import MAX_PASSES
from centroidal.operators.points import group_shapes, profile_groups
from centroidal.operators.seeding import SEED
from centroidal.plans.inputs import read_dataset_points, read_dataset_rows
from centroidal.sources.paths import materialize, output_folder
from centroidal.sources.store import output_table
from centroidal.sources.tables import FLAT_FEATURES

_DATASET = "dataset_name"


def _validate_dataset_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Write each dataset's shape to `dataset_checks`, with a `reason` if it cannot be fitted, and return the table."""
    dimensions = len(FLAT_FEATURES)
    checks = profile_groups(
        read_dataset_rows(spark, data_dir), _DATASET, dimensions
    ).select(
        _DATASET,
        "n_points",
        lit(dimensions).alias("dimensions"),
        "k",
        when(~col("can_fit"), "fewer_points_than_k").alias("reason"),
    )
    return output_table(spark, output_dir, "dataset_checks").replace(checks)


def init_first_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each dataset's first k points by id as deterministic initial centroids."""
    return starting_points(
        read_dataset_points(spark, data_dir),
        _validate_dataset_shapes(spark, data_dir, output_dir),
        _DATASET,
    )


def init_random_k(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Uniformly sample k points per dataset as initial centroids, reproducibly for a given seed."""
    points = read_dataset_points(spark, data_dir)
    return starting_points(
        points,
        materialize(group_shapes(points, _DATASET)),
        _DATASET,
        at_random=True,
        seed=seed,
    )


def _fit_datasets(
    spark: SparkSession, data_dir: str, folder: str, max_passes: int
) -> DataFrame:
    shapes = _validate_dataset_shapes(spark, data_dir, folder)
    clusters = fit_groups(
        read_dataset_points(spark, data_dir),
        shapes,
        _DATASET,
        VARIANTS["baseline"].limited_to(max_passes),
    )
    return output_table(spark, folder, "dataset_centroids").replace(clusters)


def kmeans_per_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit one model per dataset, each converging independently, and return the final centroid coordinates."""
    clusters = _fit_datasets(
        spark, data_dir, output_folder(spark, output_dir), max_passes
    )
    return explode_vector(clusters, "centroid", "coord").select(
        _DATASET, "cluster_id", "dim", "coord", "n_points", "iterations"
    )


def dataset_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit one model per dataset and return each point's cluster assignment and squared distance to its centroid."""
    folder = output_folder(spark, output_dir)
    clusters = _fit_datasets(spark, data_dir, folder, max_passes)
    assignments = assign_groups(
        read_dataset_points(spark, data_dir), clusters, _DATASET, ["point_id"]
    )
    return output_table(spark, folder, "dataset_assignments").replace(assignments)


def kmeans_label_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per labelled dataset and measure the agreement between its clusters and labels."""
    points = read_dataset_points(spark, data_dir)
    shapes = materialize(
        group_shapes(points, _DATASET).withColumn("k", col("n_labels"))
    )
    clusters = materialize(fit_groups(points, shapes, _DATASET))
    labelled_points = points.filter(col("label").isNotNull())
    return label_agreement_metrics(
        assign_groups(labelled_points, clusters, _DATASET, ["label"]), _DATASET
    )
