"""Feature vector assembly, validation and profiling for point DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    size,
    stddev_samp,
    var_pop,
    when,
    zeroifnull,
)

from centroidal.functions.vectors import (
    resolve_cluster_count,
    invalid_vector_reason,
    is_valid_vector,
)
from centroidal.operators.centroids import explode_vector


def with_features(
    df: DataFrame, columns: Sequence[str], precision: str = "double"
) -> DataFrame:
    """Replace the given numeric columns with a single `features` vector. Values are not scaled."""
    return df.withColumn(
        "features", array(*(col(name).cast(precision) for name in columns))
    ).drop(*columns)


def filter_valid_points(points: DataFrame, dimensions: int) -> DataFrame:
    """Return the rows whose `features` vector consists of exactly `dimensions` finite numbers."""
    return points.filter(is_valid_vector(col("features"), dimensions))


def with_rejection_reason(points: DataFrame, dimensions: int) -> DataFrame:
    """Add a `reason` column explaining why the feature vector is invalid, or null if it is valid."""
    return points.withColumn(
        "reason", invalid_vector_reason(col("features"), dimensions)
    )


def group_shapes(points: DataFrame, group_col: str, k: int | None = None) -> DataFrame:
    """Return `n_points`, `dimensions`, `n_labels` and the `k` to fit for each group of valid points."""
    shapes = points.groupBy(group_col).agg(
        count("*").alias("n_points"),
        F.max(size("features")).alias("dimensions"),
        count_distinct("label").alias("n_labels"),
    )
    return shapes.withColumn("k", resolve_cluster_count(col("n_labels"), k))


def profile_groups(points: DataFrame, group_col: str, dimensions: int) -> DataFrame:
    """Return k and the valid, rejected and distinct vector counts per group, including groups with no valid points."""
    is_valid = col("usable")
    return (
        points.withColumn("usable", is_valid_vector(col("features"), dimensions))
        .groupBy(group_col)
        .agg(
            count_if(is_valid).alias("n_points"),
            count_if(~is_valid).alias("n_rejected"),
            count_distinct(when(is_valid, col("features"))).alias("n_distinct"),
            resolve_cluster_count(count_distinct(when(is_valid, col("label")))).alias(
                "k"
            ),
        )
        .withColumn("can_fit", col("k") <= col("n_points"))
    )


def mean_variance(points: DataFrame) -> float:
    """Return the population variance of valid points averaged across dimensions, or 0 for empty input."""
    coordinates = explode_vector(points.select("features"), "features", "value")
    variances = coordinates.groupBy("dim").agg(var_pop("value").alias("variance"))
    return variances.agg(zeroifnull(avg("variance"))).first()[0]


def describe_coordinates(points: DataFrame, group_col: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum per group and dimension."""
    value = col("value").cast("double")
    return (
        explode_vector(points.select(group_col, "features"), "features", "value")
        .groupBy(group_col, "dim")
        .agg(
            count("*").alias("n_points"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
