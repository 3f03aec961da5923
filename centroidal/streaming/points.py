"""Streaming jobs for incoming point files and the point feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)

from centroidal.functions.vectors import resolve_cluster_count
from centroidal.operators.assign import assign_nearest
from centroidal.operators.centroids import explode_vector
from centroidal.operators.feed import (
    EVENT_ORDER,
    assign_distinct_events,
    deduplicate_rows,
    score_events,
)
from centroidal.operators.points import filter_valid_points
from centroidal.operators.relational import broadcast_if_small
from centroidal.plans.inputs import load_centroids
from centroidal.sources.point_csv import parse_headerless
from centroidal.sources.store import Table, filter_accepted, with_disposition
from centroidal.sources.tables import (
    TEXT_TASK_BYTES,
    VECTOR_DIMENSIONS,
    read_table_stream,
)
from centroidal.streaming.revisions import current_means
from centroidal.streaming.runner import (
    append_batch,
    append_stream,
    run_stream,
    stream_folder,
    upsert_stream,
)


def stream_point_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Ingest point CSV lines in any arrival order and incrementally update each file's profile.

    Lines are appended to the `lines` table as accepted, quarantined or skipped (headers and empty lines).
    A second stream reads that table and counts the distinct labels in each file.
    """
    stream_dir = stream_folder(spark, output_dir, "point_file_ingest")
    raw_df = read_table_stream(
        spark, data_dir, "point_lines", files_per_batch, TEXT_TASK_BYTES
    )
    disposition = col("disposition")
    is_skipped = (col("line_no") == 1) | (col("line") == "")
    validated_df = with_disposition(parse_headerless(raw_df))
    validated_df = validated_df.withColumn(
        "disposition", when(is_skipped, "skipped").otherwise(disposition)
    )
    lines_df = append_stream(
        validated_df, f"{stream_dir}/lines", partition_by="disposition"
    )

    dimensions = when(disposition == "accepted", size("features")).alias("dimensions")
    new_labels_df = deduplicate_rows(
        filter_accepted(lines_df).select("file_name", "label"), ["file_name", "label"]
    )
    profiles_df = (
        lines_df.select("file_name", "disposition", dimensions)
        .unionByName(new_labels_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("dimensions").alias("n_points"),
            count_if(disposition == "quarantined").alias("n_rejected"),
            F.min("dimensions").alias("min_dimensions"),
            F.max("dimensions").alias("max_dimensions"),
            resolve_cluster_count(count("label")).alias("k"),
        )
    )
    return upsert_stream(profiles_df, stream_dir, ["file_name"], state_partitions)


def stream_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    set_name: str = "serving",
    state_partitions: int | None = None,
) -> DataFrame:
    """Score each incoming event exactly once against a stored centroid set, quarantining invalid events."""
    stream_dir = stream_folder(spark, output_dir, "assign")
    table = Table(spark, f"{stream_dir}/assignments")
    feed_df = read_table_stream(spark, data_dir, "point_feed", files_per_batch)
    scored_df = with_disposition(
        score_events(feed_df, load_centroids(spark, data_dir, set_name))
    )
    write_batch = partial(append_batch, table, partition_by=["disposition"])
    run_stream(scored_df, stream_dir, write_batch, state_partitions=state_partitions)
    return filter_accepted(table.read(scored_df.schema)).drop("rejected_features")


def stream_cluster_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    set_name: str = "serving",
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each cluster's size and mean as points and corrections arrive.

    Only the latest event per point is counted, so a correction removes the point from its previous cluster and
    stale events are ignored. Empty clusters fall back to their stored centroid.
    """
    centroids = load_centroids(spark, data_dir, set_name)
    keys = ["cluster_id", "dim"]
    feed_df = filter_valid_points(
        read_table_stream(spark, data_dir, "point_feed", files_per_batch),
        VECTOR_DIMENSIONS,
    )
    updates_df = current_means(
        assign_nearest(feed_df, centroids, ["point_id", *EVENT_ORDER, "features"]),
        VECTOR_DIMENSIONS,
    )
    means_df = upsert_stream(
        updates_df,
        stream_folder(spark, output_dir, "cluster_means"),
        keys,
        state_partitions,
    )
    return (
        explode_vector(centroids.to_frame(spark), "centroid", "stored")
        .join(means_df, keys, "left")
        .select(
            *keys,
            zeroifnull("n_points").alias("n_points"),
            coalesce("coord", "stored").alias("coord"),
        )
    )


def stream_cluster_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    set_name: str = "serving",
    window: str = "6 hours",
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the distance between each cluster's centroid and the mean of its events per event-time window.

    Window state is never evicted, so a late event updates its window no matter how old that window is.
    """
    centroids = load_centroids(spark, data_dir, set_name)
    keys = ["window_start", "cluster_id"]
    feed_df = filter_valid_points(
        read_table_stream(spark, data_dir, "point_feed", files_per_batch),
        VECTOR_DIMENSIONS,
    )
    events_df = assign_distinct_events(
        feed_df.filter(col("event_time").isNotNull()),
        centroids,
        ["event_time", "features"],
    )
    mean = array(*(avg(col("features")[dim]) for dim in range(VECTOR_DIMENSIONS)))
    centroids_df = broadcast_if_small(
        centroids.to_frame(spark), 8 * VECTOR_DIMENSIONS + 64, len(centroids)
    )
    squared_diffs = zip_with("mean", "centroid", lambda x, y: (x - y) * (x - y))
    drift_df = (
        events_df.withColumn("window_start", F.window("event_time", window).start)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_events"),
            avg("sq_distance").alias("mean_sq_distance"),
            mean.alias("mean"),
        )
        .join(centroids_df, "cluster_id")
        .withColumn(
            "drift", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        )
        .select(*keys, "n_events", "mean_sq_distance", "drift")
    )
    return upsert_stream(
        drift_df,
        stream_folder(spark, output_dir, "cluster_drift"),
        keys,
        state_partitions,
    )
