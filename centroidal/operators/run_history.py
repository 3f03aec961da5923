"""Run history operators: compare runs within a series and track the current sweep."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, least, max_by, struct

from centroidal.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
    range_partition_rows,
)
from centroidal.operators.run_records import RUN_ORDER, deduplicate_runs
from centroidal.sources.buckets import MIN_BUCKETS, BucketedTable

SWEEP_KEY = ("host", "algorithm_version")


def with_earlier_times(runs: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add `previous` (the previous run's `run_id` and `wall_seconds`) and `best_before` (the fastest earlier time).

    Series can be heavily skewed, so windows over runs are limited to one range partition. The last run
    and the best time of the preceding partitions are carried over into each partition.
    """
    partitioned = range_partition_rows(
        runs.select(*series_keys, *RUN_ORDER, "wall_seconds"), series_keys, RUN_ORDER
    )
    run = struct("run_id", "wall_seconds")
    partition_stats = partitioned.groupBy(*series_keys, "_slice").agg(
        max_by(run, "_position").alias("last"), F.min("wall_seconds").alias("best")
    )
    series_window = Window.partitionBy(*series_keys).orderBy("_slice")
    carryover = partition_stats.select(
        *series_keys,
        "_slice",
        lag("last").over(series_window).alias("last"),
        F.min("best")
        .over(series_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("best"),
    ).filter(col("last").isNotNull())
    partition_window = Window.partitionBy(*series_keys, "_slice").orderBy("_position")
    history_cols = {
        "previous": coalesce(lag(run).over(partition_window), "last"),
        "best_before": least(
            F.min("wall_seconds").over(
                partition_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "best",
        ),
    }
    # Only a series that crosses a partition boundary has a carryover row, so there is at most one per partition.
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = lookup_join(
        partitioned,
        broadcast_if_small(carryover, row_bytes=1024, rows=n_partitions),
        [*series_keys, "_slice"],
    )
    return joined.withColumns(history_cols).drop("_slice", "_position", "last", "best")


def load_sweeps(
    results_dir: str, runs: DataFrame, n_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Append new runs to `results_dir` and return the runs of the current sweep for each host and version.

    The `runs` table retains every run because a late-arriving run can make its sweep current again. The `sweeps`
    table tracks the latest run per host and version, which determines the current sweep. Both are bucketed by host
    and version, so a load reads and writes only the affected buckets. Loading is idempotent.
    """
    sweep_entries = runs.select(*SWEEP_KEY, *RUN_ORDER, "sweep_id")
    runs_table = BucketedTable(
        runs.sparkSession, f"{results_dir}/runs", runs.schema, SWEEP_KEY, n_buckets
    )
    sweeps_table = BucketedTable(
        runs.sparkSession,
        f"{results_dir}/sweeps",
        sweep_entries.schema,
        SWEEP_KEY,
        n_buckets,
    )
    runs_table.append(
        deduplicate_runs(runs).join(
            runs_table.matching(runs).select("run_id"), "run_id", "left_anti"
        )
    )
    existing_entries = sweeps_table.matching(runs)
    latest_entries = latest_per_key(
        sweep_entries.unionByName(existing_entries), SWEEP_KEY, RUN_ORDER
    )
    sweeps_table.append(
        latest_entries.join(existing_entries.select("run_id"), "run_id", "left_anti")
    )
    current_sweeps = latest_per_key(sweeps_table.read(), SWEEP_KEY, RUN_ORDER)
    return deduplicate_runs(
        lookup_join(
            runs_table.read(), current_sweeps, [*SWEEP_KEY, "sweep_id"], "left_semi"
        )
    )
