"""Apply a change feed of point inserts and updates. Events may be duplicated or arrive late."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from centroidal.operators.assign import assign_nearest
from centroidal.operators.centroids import CentroidSet
from centroidal.operators.points import with_rejection_reason
from centroidal.operators.relational import latest_per_key
from centroidal.sources.buckets import MIN_BUCKETS, BucketedTable
from centroidal.sources.paths import Scratch

# Sort columns that determine each point's latest event. A null event time is treated as the oldest.
EVENT_ORDER = ("event_time", "event_id")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each point."""
    return latest_per_key(events, ["point_id"], EVENT_ORDER)


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `keys`.

    When streaming, Spark shuffles all duplicates to the task that holds the key's state. Each Arrow batch
    is deduplicated first, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numbered = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = numbered.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming events by `event_id`."""
    return deduplicate_rows(events, ["event_id"])


def assign_distinct_events(
    events: DataFrame, centroids: CentroidSet, keep_cols: Sequence[str]
) -> DataFrame:
    """Run `assign_nearest` and deduplicate by `event_id`. The scoring pass also drops duplicates map-side."""
    return assign_nearest(
        events, centroids, ["event_id", *keep_cols], thin_by="event_id"
    ).dropDuplicates(["event_id"])


def score_events(events: DataFrame, centroids: CentroidSet) -> DataFrame:
    """Assign each distinct batch or streaming event to a cluster. Invalid events get a rejection `reason` instead.

    Duplicates are dropped after scoring, so valid feature vectors are never shuffled.
    """
    validated = with_rejection_reason(events, centroids.dimensions)
    validated = validated.withColumn(
        "rejected_features", when(col("reason").isNotNull(), col("features"))
    )
    return assign_distinct_events(
        validated, centroids, ["point_id", "reason", "rejected_features"]
    )


def merge_points(points: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each point's latest event into the stored points and record every row's `outcome`.

    Unchanged points pass through an anti join on the ids alone, so their vectors are not shuffled
    as long as the feed is small.
    """
    latest = get_latest_events(events.select(*points.columns, *EVENT_ORDER)).select(
        *points.columns
    )
    stored_ids = points.select("point_id", lit("updated").alias("outcome"))
    upserts = latest.join(stored_ids, "point_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged = points.join(
        events.select("point_id").distinct(), "point_id", "left_anti"
    )
    return unchanged.withColumn("outcome", lit("kept")).unionByName(upserts)


def assignment_table(
    spark: SparkSession, path: str, n_buckets: int = MIN_BUCKETS
) -> BucketedTable:
    """Return the assignment history table, bucketed by `point_id`. Read it with `current_assignments`."""
    schema = (
        "point_id bigint, event_time timestamp, event_id bigint, cluster_id bigint, sq_distance double, "
        "stored_cluster_id bigint"
    )
    return BucketedTable(spark, path, schema, ["point_id"], n_buckets)


def as_stored_assignments(assigned: DataFrame) -> DataFrame:
    """Convert stored points' assignments to initial rows for `merge_assignments`, with null event columns."""
    return assigned.select(
        "point_id",
        lit(None).cast("timestamp").alias("event_time"),
        lit(None).cast("bigint").alias("event_id"),
        "cluster_id",
        "sq_distance",
        col("cluster_id").alias("stored_cluster_id"),
    )


def current_assignments(versions: DataFrame) -> DataFrame:
    """Return the latest assignment for each point. `stored_cluster_id` holds its cluster before any event."""
    latest = F.max(struct(*EVENT_ORDER, "cluster_id", "sq_distance")).alias("newest")
    return (
        versions.groupBy("point_id")
        .agg(latest, F.max("stored_cluster_id").alias("stored_cluster_id"))
        .select("point_id", "newest.*", "stored_cluster_id")
    )


def merge_assignments(table: BucketedTable, scored_events: DataFrame) -> None:
    """Append each point's latest event if it is newer than every stored version of that point."""
    with Scratch() as scratch:
        events = scratch.write(scored_events)
        join_keys = ["point_id", "event_id"]
        existing = scratch.write(table.matching(events))
        merged = current_assignments(
            existing.unionByName(events, allowMissingColumns=True)
        )
        table.append(
            merged.filter(col("event_id").isNotNull()).join(
                existing.select(*join_keys), join_keys, "left_anti"
            )
        )
