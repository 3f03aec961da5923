"""Jobs that analyse the benchmark results in `runs`. Runs are deduplicated and included regardless of status."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    least,
    rank,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from centroidal.functions import metrics
from centroidal.functions.numbers import finite_or_null, is_positive
from centroidal.functions.text import sanitize_file_name
from centroidal.operators.evaluation import quantile_columns
from centroidal.operators.lloyd import MAX_PASSES
from centroidal.operators.relational import split_tail
from centroidal.operators.run_history import with_earlier_times
from centroidal.operators.run_records import (
    RUN_ORDER,
    deduplicate_runs,
    latest_baselines,
    timed_runs,
    with_speedup,
)
from centroidal.operators.runtime_model import WORKLOAD_FEATURES, RuntimeModel
from centroidal.sources.tables import read_table

THREAD_COUNTS = (1, 2, 4, 8)

# Versions that run the same iterations on a given dataset regardless of thread count.
DETERMINISTIC_VERSIONS = (metrics.BASELINE_VERSION, "Naive Parallelism")

_BENCHMARK = ("host", "algorithm_version", "dataset_file_name")


def _read_timed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_runs(read_table(spark, data_dir, "runs"))


def _tier() -> Column:
    return metrics.parse_size_tier(col("dataset_file_name")).alias("tier")


def _cpu_percent() -> Column:
    return metrics.cpu_percent(
        col("user_seconds"), col("system_seconds"), col("wall_seconds")
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's tier, formatted shape, throughput, CPU utilization and sanitized log file name."""
    return deduplicate_runs(read_table(spark, data_dir, "runs")).select(
        "run_id",
        _tier(),
        metrics.shape(col("n_points"), col("dimensions")).alias("shape"),
        metrics.per_second(col("n_points"), col("wall_seconds")).alias("throughput"),
        _cpu_percent().alias("cpu_percent"),
        sanitize_file_name(col("dataset_file_name")).alias("log_name"),
    )


def speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run time, speedup and throughput per dataset, version and thread count, across all hosts.

    Each run is compared with the latest baseline run for the same host and dataset.
    """
    runs = read_table(spark, data_dir, "runs")
    return (
        with_speedup(timed_runs(runs), latest_baselines(runs))
        .groupBy("dataset_file_name", "algorithm_version", "threads")
        .agg(
            count("*").alias("n_runs"),
            avg("wall_seconds").alias("mean_seconds"),
            count("speedup").alias("n_speedups"),
            avg("speedup").alias("mean_speedup"),
            F.max("speedup").alias("best_speedup"),
            avg(col("n_points") / col("wall_seconds")).alias("mean_throughput"),
        )
    )


def thread_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each benchmark's best time at 1, 2, 4 and 8 threads, with the speedup and efficiency of the fastest."""
    runs = timed_runs(
        read_table(spark, data_dir, "runs").filter(col("threads").isin(*THREAD_COUNTS))
    )
    time_cols = {n: f"seconds_{n}" for n in THREAD_COUNTS}
    min_time_aggs = (
        F.min(when(col("threads") == n, col("wall_seconds"))).alias(name)
        for n, name in time_cols.items()
    )
    best_time = least(*time_cols.values())
    return (
        runs.groupBy(*_BENCHMARK)
        .agg(*min_time_aggs, (F.min("threads") < F.max("threads")).alias("is_sweep"))
        .filter("is_sweep")
        .drop("is_sweep")
        .withColumn(
            "best_threads",
            coalesce(
                *(when(col(name) == best_time, n) for n, name in time_cols.items())
            ),
        )
        .withColumn("speedup", col(time_cols[1]) / best_time)
        .withColumn("efficiency", col("speedup") / col("best_threads"))
    )


def serial_fraction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Amdahl's law, time = serial + parallel / threads, to each benchmark with at least three thread counts."""
    runs = timed_runs(read_table(spark, data_dir, "runs").filter(col("threads") > 0))
    inverse_threads = 1 / col("threads")
    single_thread_time = col("serial_seconds") + col("parallel_seconds")
    return (
        runs.groupBy(*_BENCHMARK)
        .agg(
            count("*").alias("n_runs"),
            regr_intercept("wall_seconds", inverse_threads).alias("serial_seconds"),
            regr_slope("wall_seconds", inverse_threads).alias("parallel_seconds"),
            count_distinct("threads").alias("n_counts"),
        )
        .filter(col("n_counts") >= 3)
        .drop("n_counts")
        .withColumn(
            "serial_fraction",
            when(single_thread_time > 0, col("serial_seconds") / single_thread_time),
        )
    )


def implementation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the versions on each host and dataset by their fastest run."""
    fastest_run = F.min(
        struct("wall_seconds", "run_id", "threads", "iterations")
    ).alias("fastest")
    # No deduplication needed: duplicates do not affect the minimum, and the window runs over one row per version.
    rank_window = Window.partitionBy("host", "dataset_file_name").orderBy(
        "wall_seconds"
    )
    return (
        read_table(spark, data_dir, "runs")
        .filter(is_positive(col("wall_seconds")))
        .groupBy("host", "dataset_file_name", "algorithm_version")
        .agg(fastest_run)
        .select(
            "*",
            "fastest.run_id",
            "fastest.threads",
            "fastest.iterations",
            "fastest.wall_seconds",
        )
        .drop("fastest")
        .withColumns(
            {
                "place": rank().over(rank_window),
                "times_slower": col("wall_seconds")
                / first("wall_seconds").over(rank_window),
            }
        )
    )


def tier_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence, memory and CPU usage per version and dataset tier."""
    return (
        _read_timed_runs(spark, data_dir)
        .groupBy("algorithm_version", _tier())
        .agg(
            count("*").alias("n_runs"),
            count_if(col("iterations") >= MAX_PASSES).alias("n_at_cap"),
            avg("iterations").alias("mean_iterations"),
            F.max(finite_or_null(col("memory_mb"))).alias("max_memory_mb"),
            avg(finite_or_null(_cpu_percent())).alias("mean_cpu_percent"),
        )
    )


def iteration_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the deterministic versions have matching iteration counts, so their run times are comparable."""
    group_keys = ("dataset_file_name", "clusters")
    runs = read_table(spark, data_dir, "runs").filter(
        col("algorithm_version").isin(*DETERMINISTIC_VERSIONS)
    )
    run_counts = (
        deduplicate_runs(runs.dropna(subset=["iterations", "clusters"]))
        .groupBy(*group_keys, "iterations")
        .agg(count("*").alias("n"), F.min("run_id").alias("first_run_id"))
    )
    modal_iterations = first("iterations").over(
        Window.partitionBy(*group_keys).orderBy(desc("n"), "iterations")
    )
    differs_from_mode = col("iterations") != col("usual")
    return (
        run_counts.withColumn("usual", modal_iterations)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_runs"),
            F.min("iterations").alias("min_iterations"),
            F.max("iterations").alias("max_iterations"),
            F.min("usual").alias("usual_iterations"),
            F.sum(when(differs_from_mode, col("n")).otherwise(0)).alias("n_deviating"),
            F.min(when(differs_from_mode, col("first_run_id"))).alias(
                "first_deviating_run_id"
            ),
        )
    )


def run_time_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each benchmark rerun with the previous and fastest earlier runs to detect performance regressions."""
    seconds = col("wall_seconds")
    return (
        with_earlier_times(_read_timed_runs(spark, data_dir), [*_BENCHMARK, "threads"])
        .filter(col("previous").isNotNull())
        .select(
            "run_id",
            col("previous.run_id").alias("previous_run_id"),
            (seconds / col("previous.wall_seconds")).alias("ratio_to_previous"),
            (seconds / col("best_before")).alias("ratio_to_best"),
        )
    )


def run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate run time percentiles per version, tier and thread count."""
    grouped_runs = _read_timed_runs(spark, data_dir).groupBy(
        "algorithm_version", _tier(), "threads"
    )
    return grouped_runs.agg(
        count("*").alias("n_runs"), *quantile_columns(col("wall_seconds"))
    )


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a run time model on the oldest 80% of runs and return predictions for the latest 20%."""
    runs = read_table(spark, data_dir, "runs").filter(
        reduce(and_, (col(name) > 0 for name in WORKLOAD_FEATURES))
    )
    runs = timed_runs(runs).select(
        *RUN_ORDER, "host", "algorithm_version", *WORKLOAD_FEATURES, "wall_seconds"
    )
    train_runs, test_runs = split_tail(runs, RUN_ORDER, parts=5)
    return (
        RuntimeModel.fit(train_runs)
        .predict(test_runs)
        .select("run_id", "wall_seconds", "predicted_seconds")
    )
