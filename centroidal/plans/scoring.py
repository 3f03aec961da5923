"""Jobs that score `points` against stored centroid sets and measure the resulting clusters.

A point belongs to its nearest centroid by squared Euclidean distance in double precision; ties go to
the lowest cluster id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, when

from centroidal.operators import evaluation
from centroidal.operators.approximate import TARGET_RECALL, assign_approximately
from centroidal.operators.assign import (
    assign_from_centroid_table,
    distances_to_centroids,
)
from centroidal.operators.feed import (
    EVENT_ORDER,
    as_stored_assignments,
    assignment_table,
    current_assignments,
    merge_assignments,
)
from centroidal.operators.lloyd import DOUBLE_PRECISION
from centroidal.operators.points import filter_valid_points
from centroidal.plans.inputs import (
    read_centroid_set,
    centroid_sets,
    load_centroids,
    read_valid_points,
)
from centroidal.sources.buckets import bucket_count
from centroidal.sources.paths import output_folder
from centroidal.sources.store import output_table
from centroidal.sources.tables import VECTOR_DIMENSIONS, read_table, table_bytes


def _assign_stored_points(
    spark: SparkSession, data_dir: str, set_name: str, *keep: str
) -> DataFrame:
    return assign_from_centroid_table(
        read_valid_points(spark, data_dir),
        read_centroid_set(spark, data_dir, set_name),
        VECTOR_DIMENSIONS,
        keep,
    )


def _with_distance(assigned: DataFrame) -> DataFrame:
    return assigned.select(
        "point_id", "cluster_id", sqrt("sq_distance").alias("distance")
    )


def assign_nearest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "candidate",
) -> DataFrame:
    """Assign every point to its nearest stored centroid, with the runner-up, and store the assignments."""
    centroids = read_centroid_set(spark, data_dir, set_name)
    assigned = assign_from_centroid_table(
        read_valid_points(spark, data_dir),
        centroids,
        VECTOR_DIMENSIONS,
        ["point_id"],
        runner_up=True,
    )
    return output_table(spark, output_dir, "nearest_centroids").replace(assigned)


def assign_codebook(
    spark: SparkSession, data_dir: str, set_name: str = "codebook"
) -> DataFrame:
    """Assign every point to the nearest entry of a large codebook, exactly."""
    return _with_distance(_assign_stored_points(spark, data_dir, set_name, "point_id"))


def assign_codebook_approx(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "codebook",
    recall: float = TARGET_RECALL,
    probes: int | None = None,
) -> DataFrame:
    """Assign every point to a near entry of a large codebook, searching only the cells of it nearest to the point.

    The search is tuned on a sample so that a share `recall` finds its nearest, unless `probes` fixes its width.
    """
    points = read_valid_points(spark, data_dir)
    codebook = load_centroids(spark, data_dir, set_name)
    return _with_distance(
        assign_approximately(points, codebook, ["point_id"], recall, n_probes=probes)
    )


def centroid_distances(
    spark: SparkSession, data_dir: str, set_name: str = "serving"
) -> DataFrame:
    """Give the distance from every point to every centroid of a set, and mark the nearest."""
    return distances_to_centroids(
        read_valid_points(spark, data_dir),
        load_centroids(spark, data_dir, set_name),
        ["point_id"],
    )


def centroid_update_step(
    spark: SparkSession, data_dir: str, set_name: str = "candidate"
) -> DataFrame:
    """Make one assign-and-update pass from a stored set and show how far each coordinate moves."""
    points = read_valid_points(spark, data_dir)
    centroids = read_centroid_set(spark, data_dir, set_name)
    return evaluation.compute_centroid_updates(
        points, centroids, VECTOR_DIMENSIONS, DOUBLE_PRECISION.tolerance
    )


def assignment_changes(
    spark: SparkSession,
    data_dir: str,
    old_set: str = "serving",
    new_set: str = "candidate",
) -> DataFrame:
    """Count the points that would go from each cluster to each other if one centroid set replaced another."""
    old = load_centroids(spark, data_dir, old_set)
    new = load_centroids(spark, data_dir, new_set)
    return evaluation.count_cluster_transitions(
        read_valid_points(spark, data_dir), old, new
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give size, cost and radius of every cluster of every stored set, empty clusters included."""
    sets = centroid_sets(spark, data_dir)
    assigned = evaluation.assign_to_sets(
        read_valid_points(spark, data_dir), sets, VECTOR_DIMENSIONS
    )
    return evaluation.with_cluster_stats(
        assigned, sets.drop("centroid"), ["set_name", "cluster_id"]
    )


def cluster_label_table(
    spark: SparkSession, data_dir: str, set_name: str = "serving"
) -> DataFrame:
    """Cross clusters with the senders' labels, to see what each cluster holds."""
    return evaluation.label_contingency_table(
        _assign_stored_points(spark, data_dir, set_name, "label")
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, set_name: str = "serving"
) -> DataFrame:
    """Measure how well separated each cluster is, as the mean silhouette of all its points."""
    return evaluation.silhouettes(
        read_valid_points(spark, data_dir), load_centroids(spark, data_dir, set_name)
    )


def cluster_extremes(
    spark: SparkSession, data_dir: str, set_name: str = "serving", count: int = 10
) -> DataFrame:
    """List each cluster's most typical points and its worst outliers, for a person to look at."""
    return evaluation.nearest_and_farthest_points(
        _assign_stored_points(spark, data_dir, set_name, "point_id"), count
    )


def source_cluster_mix(
    spark: SparkSession, data_dir: str, set_name: str = "serving"
) -> DataFrame:
    """Show how each source's points spread over the clusters, compared with all points."""
    return evaluation.cluster_distribution(
        _assign_stored_points(spark, data_dir, set_name, "source"), "source"
    )


def distance_quantiles(
    spark: SparkSession, data_dir: str, set_name: str = "serving"
) -> DataFrame:
    """Estimate quantiles of each cluster's distances to its centroid, to set outlier thresholds."""
    return evaluation.summarize_distances(
        _assign_stored_points(spark, data_dir, set_name)
    )


def assignments_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "serving",
    buckets: int | None = None,
) -> DataFrame:
    """Bring the table `current_assignments` up to date with `point_feed`, and list what that changes.

    The first run fills the table from `points`, in so many `buckets` of point ids; after that only changed points
    are written. A row is only ever replaced by a newer event, so merging a feed again changes nothing.
    """
    buckets = buckets or bucket_count(table_bytes(spark, data_dir, "points"))
    table = assignment_table(
        spark, f"{output_folder(spark, output_dir)}/current_assignments", buckets
    )
    if not table.is_filled():
        table.append(
            as_stored_assignments(
                _assign_stored_points(spark, data_dir, set_name, "point_id")
            )
        )
    events = filter_valid_points(
        read_table(spark, data_dir, "point_feed"), VECTOR_DIMENSIONS
    )
    centroids = read_centroid_set(spark, data_dir, set_name)
    merge_assignments(
        table,
        assign_from_centroid_table(
            events, centroids, VECTOR_DIMENSIONS, ["point_id", *EVENT_ORDER]
        ),
    )
    old = col("stored_cluster_id")
    new = col("cluster_id")
    return current_assignments(table.read().filter(col("event_id").isNotNull())).select(
        "point_id",
        old.alias("old_cluster_id"),
        new.alias("new_cluster_id"),
        when(old.isNull(), "added")
        .when(old != new, "moved")
        .otherwise("stayed")
        .alias("outcome"),
    )
