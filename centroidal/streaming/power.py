"""Streaming jobs for power sampler logs.

Lines are parsed into samples before the shuffle, then deduplicated using bitmaps of the line numbers already seen
(see `arrivals`). This distributes even a single unbounded log across all state partitions, and the remaining rows
are partially aggregated before they update the per-log state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    posexplode_outer,
    size,
    zeroifnull,
)

from centroidal.operators import telemetry
from centroidal.operators.telemetry import LINE_KEY
from centroidal.sources.tables import read_table_stream
from centroidal.streaming.arrivals import deduplicate_stream
from centroidal.streaming.runner import stream_folder, upsert_stream


def stream_power_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each log's line count and mean CPU, GPU and package power."""
    lines_df = telemetry.with_power_samples(
        read_table_stream(spark, data_dir, "power_lines", files_per_batch)
    )
    summary_df = (
        deduplicate_stream(lines_df.select(*LINE_KEY, "samples"), *LINE_KEY)
        .select("run_id", posexplode_outer("samples").alias("nth", "sample"))
        .select("run_id", "nth", "sample.*")
        .groupBy("run_id")
        .agg(
            count_if(zeroifnull("nth") == 0).alias("n_lines"), *telemetry.power_totals()
        )
        .select("run_id", "n_lines", *telemetry.mean_watts())
    )
    return upsert_stream(
        summary_df,
        stream_folder(spark, output_dir, "power_summary"),
        ["run_id"],
        state_partitions,
    )


def stream_log_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep each log's power, instructions per cycle and temperatures current, and count the lines that it still lacks.

    `thermals` is the reading with the highest line number, whenever that line arrives.
    """
    lines_df = telemetry.with_readings(
        read_table_stream(spark, data_dir, "power_lines", files_per_batch)
    )
    logs_df = telemetry.aggregate_stream_readings(
        deduplicate_stream(lines_df.select(*LINE_KEY, "readings"), *LINE_KEY)
    )
    return upsert_stream(
        logs_df,
        stream_folder(spark, output_dir, "log_readings"),
        ["run_id"],
        state_partitions,
    )


def stream_power_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: str = "10 seconds",
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate power draw by run, kind and event-time window. Late lines update their window."""
    timed_df = read_table_stream(
        spark, data_dir, "power_lines", files_per_batch
    ).filter(col("logged_at").isNotNull())
    lines_df = telemetry.with_power_samples(timed_df).filter(size("samples") > 0)
    windowed_df = (
        deduplicate_stream(
            lines_df.select(*LINE_KEY, "logged_at", "samples"), *LINE_KEY
        )
        .select(
            "run_id",
            F.window("logged_at", window).start.alias("window_start"),
            inline("samples"),
        )
        .groupBy("run_id", "window_start", "kind")
        .agg(
            count("*").alias("n_samples"),
            avg("value").alias("mean_w"),
            F.max("value").alias("max_w"),
        )
    )
    stream_dir = stream_folder(spark, output_dir, "power_windows")
    return upsert_stream(
        windowed_df, stream_dir, ["run_id", "window_start", "kind"], state_partitions
    )
