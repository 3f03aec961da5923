"""Streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from centroidal.catalog import JOBS
from centroidal.operators.feed import deduplicate_events
from centroidal.plans.inputs import load_centroids
from centroidal.sources.paths import SharedPath
from centroidal.sources.store import Table, filter_quarantined
from centroidal.sources.tables import read_table_stream
from centroidal.streaming import runner
from centroidal.streaming.online import stream_online_kmeans
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, read_table_rows, write_table


def reference_online_kmeans(spark, data_dir: str) -> list[dict]:
    initial = load_centroids(spark, data_dir, "serving")
    centroids = initial.vectors.copy()
    members = defaultdict(list)
    vectors_by_day = defaultdict(dict)
    for event in read_table_rows(data_dir, "point_feed"):
        if brute_force.is_valid_vector(event["features"]):
            vectors_by_day[event["arrived_at"].date()][event["event_id"]] = event[
                "features"
            ]
    for day in sorted(vectors_by_day):
        vectors = list(vectors_by_day[day].values())
        for vector, label in zip(
            vectors, brute_force.all_sq_distances(vectors, centroids).argmin(axis=1)
        ):
            members[label].append(vector)
        for label, assigned in members.items():
            centroids[label] = np.mean(assigned, axis=0)
    return [
        {
            "cluster_id": int(cluster_id),
            "dim": dim + 1,
            "coord": float(coord),
            "n_events": len(members[label]),
        }
        for label, cluster_id in enumerate(initial.ids)
        for dim, coord in enumerate(centroids[label])
    ]


def fail_at_commit(monkeypatch, commit_no: int, completed: bool) -> None:
    """Fail the job just before its `commit_no`-th commit or write of changed rows, or just after if `completed`."""
    commits = []

    def inject_failure(write, is_commit):
        def write_or_fail(*args):
            commits.extend([args] * is_commit(*args))
            should_fail = is_commit(*args) and len(commits) == commit_no
            if completed or not should_fail:
                write(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        return write_or_fail

    monkeypatch.setattr(
        SharedPath,
        "publish",
        inject_failure(SharedPath.publish, lambda _, name, __: name == "_COMMITTED"),
    )
    monkeypatch.setattr(
        runner, "append_changes", inject_failure(runner.append_changes, lambda *_: True)
    )


def test_online_kmeans_commits_each_day_exactly_once_across_restart(
    spark, medium_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_at_commit(patch, 4, completed=True)
        stream_online_kmeans(spark, medium_data, str(tmp_path))
    assert_same_rows(
        stream_online_kmeans(spark, medium_data, str(tmp_path)),
        reference_online_kmeans(spark, medium_data),
    )
    assert len(Table(spark, tmp_path / "online_kmeans" / "centroids").commits()) == 7


def test_online_kmeans_skips_commit_history_when_days_arrive_in_order(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    vectors = np.random.default_rng(2).normal(size=(64, 64)).tolist()
    initial = [
        {"set_name": "serving", "cluster_id": cluster_id, "centroid": vectors.pop()}
        for cluster_id in range(4)
    ]
    feed = [
        {
            "event_id": event_id,
            "arrived_at": datetime(2024, 3, 1 + event_id // 25, tzinfo=UTC),
            "features": vector,
        }
        for event_id, vector in enumerate(vectors)
    ]
    write_table(data_dir, "centroid_sets", initial)
    monkeypatch.delattr(Table, "commits")
    for batch_no in range(3):
        write_table(
            data_dir, "point_feed", feed[20 * batch_no : 20 * batch_no + 20], batch_no
        )
        actual = stream_online_kmeans(spark, str(data_dir), str(tmp_path / "out"))
    assert_same_rows(actual, reference_online_kmeans(spark, str(data_dir)))


def test_events_are_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path,
        "point_feed",
        [{"event_id": max(0, index)} for index in range(-5000, 3)],
    )
    events = deduplicate_events(read_table_stream(spark, str(tmp_path), "point_feed"))
    writer = events.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )


def test_rejected_rows_are_quarantined_once(spark, odd_data, tmp_path: Path):
    JOBS["stream_assign"](spark, odd_data, str(tmp_path))
    events = Table(spark, tmp_path / "assign" / "assignments").read()
    assert filter_quarantined(events).count() == len(odd_tables.INVALID_VECTORS)
    profiles = JOBS["stream_point_file_ingest"](
        spark, odd_data, str(tmp_path)
    ).collect()
    lines = spark.read.parquet(f"{tmp_path}/point_file_ingest/lines").filter(
        "disposition != 'skipped'"
    )
    assert filter_quarantined(lines).filter("line is not null").count() == sum(
        row.n_rejected for row in profiles
    )
    assert lines.count() == sum(row.n_points + row.n_rejected for row in profiles)
