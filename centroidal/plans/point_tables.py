"""Jobs that prepare, validate, profile and update typed point tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from centroidal.functions import metrics
from centroidal.operators.feed import deduplicate_events, merge_points
from centroidal.operators.points import (
    describe_coordinates,
    profile_groups,
    filter_valid_points,
    with_rejection_reason,
)
from centroidal.plans.inputs import read_dataset_rows, read_valid_points
from centroidal.session import run_concurrently
from centroidal.sources.paths import output_folder
from centroidal.sources.store import (
    filter_accepted,
    output_table,
    write_with_quarantine,
)
from centroidal.sources.tables import FLAT_FEATURES, VECTOR_DIMENSIONS, read_table


def points_from_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the coordinate columns of `flat_points` into double-precision vectors, quarantining invalid rows."""
    points = read_dataset_rows(spark, data_dir, "double").select(
        "point_id", "dataset_name", "features", "label"
    )
    table = output_table(spark, output_dir, "dataset_points")
    return filter_accepted(
        write_with_quarantine(table, with_rejection_reason(points, len(FLAT_FEATURES)))
    )


def point_quality_by_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split `points` into valid and quarantined rows, and count rows by source and validation result."""
    validated_points = with_rejection_reason(
        read_table(spark, data_dir, "points"), VECTOR_DIMENSIONS
    )
    return (
        write_with_quarantine(
            output_table(spark, output_dir, "checked_points"), validated_points
        )
        .groupBy("source", coalesce("reason", lit("ok")).alias("verdict"))
        .agg(count("*").alias("n_points"), F.min("point_id").alias("first_point_id"))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset in `flat_points`: size, inferred k, tier, and whether it can be clustered."""
    dimensions = len(FLAT_FEATURES)
    return profile_groups(
        read_dataset_rows(spark, data_dir), "dataset_name", dimensions
    ).withColumns(
        {
            "tier": metrics.parse_size_tier(col("dataset_name")),
            "shape": metrics.shape(col("n_points"), lit(dimensions)),
        }
    )


def label_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per label and dimension to check class balance, means and spread before clustering."""
    return describe_coordinates(read_valid_points(spark, data_dir), "label")


def points_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each point's latest valid event from `point_feed` into `points`, writing the result to a new table.

    Invalid events are written to `invalid_events`. The inputs are not modified, so an interrupted merge
    is safe to rerun.
    """
    folder = output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "point_feed")
    invalid_events = deduplicate_events(
        with_rejection_reason(feed, VECTOR_DIMENSIONS).filter(col("reason").isNotNull())
    )
    merged_points = merge_points(
        read_table(spark, data_dir, "points"),
        filter_valid_points(feed, VECTOR_DIMENSIONS),
    )
    written_points, _ = run_concurrently(
        spark,
        lambda: output_table(spark, folder, "merged_points").replace(merged_points),
        lambda: output_table(spark, folder, "invalid_events").replace(invalid_events),
    )
    return written_points
