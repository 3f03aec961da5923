"""Input table readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from centroidal.functions.vectors import is_valid_vector
from centroidal.operators.centroids import (
    Centroids,
    CentroidSet,
    ModelTooLargeError,
    load_centroid_set,
)
from centroidal.operators.points import filter_valid_points, with_features
from centroidal.sources.tables import (
    FLAT_FEATURES,
    VECTOR_DIMENSIONS,
    VECTOR_TASK_BYTES,
    read_table,
    repartition_if_needed,
)
from centroidal.sources.text_lines import read_point_lines


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `points` that have a valid feature vector."""
    return filter_valid_points(read_table(spark, data_dir, "points"), VECTOR_DIMENSIONS)


def read_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points, repartitioning if needed to parallelize iterative training."""
    return repartition_if_needed(read_valid_points(spark, data_dir), VECTOR_TASK_BYTES)


def centroid_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid centroids of all stored centroid sets."""
    return read_table(spark, data_dir, "centroid_sets").filter(
        is_valid_vector(col("centroid"), VECTOR_DIMENSIONS)
    )


def read_centroid_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read `cluster_id` and `centroid` for the valid centroids in the named set."""
    return (
        centroid_sets(spark, data_dir)
        .filter(col("set_name") == set_name)
        .drop("set_name")
    )


def load_centroids(spark: SparkSession, data_dir: str, set_name: str) -> CentroidSet:
    """Load a stored centroid set of any size for scoring."""
    return load_centroid_set(
        read_centroid_set(spark, data_dir, set_name), VECTOR_DIMENSIONS
    )


def load_initial_centroids(
    spark: SparkSession, data_dir: str, set_name: str
) -> Centroids:
    """Collect a stored centroid set to initialize an in-memory model, or raise `ModelTooLargeError` if too large."""
    centroids = Centroids.collect(
        read_centroid_set(spark, data_dir, set_name), VECTOR_DIMENSIONS
    )
    if centroids is None:
        raise ModelTooLargeError
    return centroids


def read_dataset_rows(
    spark: SparkSession, data_dir: str, precision: str = "float"
) -> DataFrame:
    """Read all rows of `flat_points`, assembling the coordinate columns into a `features` vector."""
    return with_features(
        read_table(spark, data_dir, "flat_points"), FLAT_FEATURES, precision
    )


def read_dataset_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of `flat_points`, keeping single precision to halve the shuffle size."""
    return filter_valid_points(read_dataset_rows(spark, data_dir), len(FLAT_FEATURES))


def point_lines(
    spark: SparkSession, data_dir: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read lines from the point CSV `files` in `data_dir` by input split, defaulting to the `point_lines` table."""
    if files:
        return read_point_lines(
            spark, [f"{data_dir}/{name}" for name in files], root=data_dir
        ).drop("path")
    return read_table(spark, data_dir, "point_lines")
