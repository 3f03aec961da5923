"""Online k-means: incrementally update centroids from the point feed, one arrival day at a time."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, unix_seconds

from centroidal.functions.geometry import to_matrix
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids, explode_vector
from centroidal.operators.feed import deduplicate_events
from centroidal.operators.incremental import RunningMeans
from centroidal.operators.points import filter_valid_points
from centroidal.plans.inputs import load_initial_centroids
from centroidal.sources.store import Table
from centroidal.sources.tables import VECTOR_DIMENSIONS, read_table_stream
from centroidal.streaming.runner import append_batch, run_stream, stream_folder

_SECONDS_PER_DAY = 86_400
_BEFORE_ALL_DAYS = -(1 << 31)


class _Step(NamedTuple):
    """Model state after a day's events so far, with the start-of-day centroids used to assign those events."""

    state: RunningMeans
    before: Centroids
    day: int
    batch_id: int | None

    def save(self, table: Table) -> None:
        progress = {"day": np.int32(self.day), "batch_id": np.int64(self.batch_id)}
        totals = {"n_events": self.state.counts, "sums": self.state.sums}
        table.write_small(
            self.state.centroids.to_arrow(
                **totals, before=self.before.vectors, **progress
            ),
            replace=False,
        )

    @classmethod
    def load(cls, rows: DataFrame) -> "_Step | None":
        snapshot = rows.toArrow().sort_by("cluster_id")
        if not snapshot.num_rows:
            return None
        centroids = Centroids.from_arrow(snapshot, VECTOR_DIMENSIONS)
        state = RunningMeans(
            centroids, snapshot["n_events"].to_numpy(), to_matrix(snapshot["sums"])
        )
        prior_centroids = Centroids(centroids.ids, to_matrix(snapshot["before"]))
        return cls(
            state,
            prior_centroids,
            snapshot["day"][0].as_py(),
            snapshot["batch_id"][0].as_py(),
        )


def _load_latest_step(snapshots: Table) -> _Step | None:
    commit = snapshots.last_commit()
    return _Step.load(snapshots.read_commits([commit])) if commit else None


def _load_step_as_of(snapshots: Table, day: int) -> _Step | None:
    """Load the latest snapshot for `day`, falling back to the most recent earlier day."""
    snapshots_df = snapshots.read_commits(snapshots.commits()).filter(col("day") <= day)
    latest = snapshots_df.agg(F.max(struct("day", "commit"))).collect()[0][0]
    return (
        _Step.load(snapshots_df.filter(col("commit") == latest.commit))
        if latest
        else None
    )


def stream_online_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    set_name: str = "serving",
    state_partitions: int | None = None,
) -> DataFrame:
    """Run online k-means on the feed, starting from a stored centroid set, with one step per UTC arrival day.

    Each step assigns the day's events to the start-of-day centroids, then updates each centroid to the mean
    of all its events so far. A snapshot is saved after every step. Micro-batches need not align with days:
    a batch that continues the latest day adds to that day's sums without rereading earlier events.
    Late data for an earlier day changes the starting centroids of later days, so those days are recomputed.
    """
    stream_dir = stream_folder(spark, output_dir, "online_kmeans")
    initial_centroids = load_initial_centroids(spark, data_dir, set_name)
    events = Table(spark, f"{stream_dir}/events")
    snapshots = Table(spark, f"{stream_dir}/centroids")
    initial_step = _Step(
        RunningMeans.starting_at(initial_centroids),
        initial_centroids,
        _BEFORE_ALL_DAYS,
        None,
    )
    day = col("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = append_batch(events, batch_df, batch_id, ["day"])
        first_day = pending_df.agg(F.min(day)).collect()[0][0]
        if first_day is None:
            return
        step = _load_latest_step(snapshots) or initial_step
        if step.batch_id == batch_id:
            pending_df = events.read().filter(day > step.day)
        elif first_day < step.day:
            step = _load_step_as_of(snapshots, first_day) or initial_step
            pending_df = pending_df.filter(day == first_day).unionByName(
                events.read().filter(day > first_day)
            )
        with PointBlocks(pending_df.select(day.alias("group"), "features")) as blocks:
            for epoch_day in blocks.groups:
                prior = step.before if epoch_day == step.day else step.state.centroids
                step = _Step(
                    replace(step.state, centroids=prior).learn(blocks, epoch_day),
                    prior,
                    epoch_day,
                    batch_id,
                )
                step.save(snapshots)

    feed_df = filter_valid_points(
        read_table_stream(spark, data_dir, "point_feed", files_per_batch),
        VECTOR_DIMENSIONS,
    )
    arrival_day = (
        floor(unix_seconds("arrived_at") / _SECONDS_PER_DAY).cast("int").alias("day")
    )
    deduplicated_df = deduplicate_events(
        feed_df.select("event_id", arrival_day, "features")
    )
    run_stream(
        deduplicated_df, stream_dir, process_batch, state_partitions=state_partitions
    )
    state = (_load_latest_step(snapshots) or initial_step).state
    centroids_df = state.centroids.to_frame(spark, n_events=state.counts)
    return explode_vector(centroids_df, "centroid", "coord").select(
        "cluster_id", "dim", "coord", "n_events"
    )
