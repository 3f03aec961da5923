"""Jobs that compute power, energy, IPC and temperature metrics from the raw sampler logs in `power_lines`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from centroidal.functions import metrics
from centroidal.functions.numbers import non_negative_or_null
from centroidal.operators import telemetry
from centroidal.operators.run_records import deduplicate_runs, timed_runs
from centroidal.sources.paths import output_folder
from centroidal.sources.store import output_table
from centroidal.sources.tables import run_with_corrupt_file_fallback, read_table


def power_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every CPU, GPU and package power reading into a typed table, in watts."""
    samples = telemetry.power_samples(
        read_table(spark, data_dir, "power_lines"), keep=["logged_at"]
    )
    return output_table(spark, output_dir, "power_samples").replace(samples)


def power_log_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean power, energy and capture status per run. Metrics are null if the log is missing or unreadable.

    Unreadable log files are recorded in the `skipped_files` table, and their samples may be missing from the means.
    """
    output_path = output_folder(spark, output_dir)
    package_w = col("package_w")

    def write_summaries(lines: DataFrame) -> DataFrame:
        runs = deduplicate_runs(read_table(spark, data_dir, "runs")).join(
            telemetry.mean_power(lines), "run_id", "left"
        )
        summaries = runs.select(
            "run_id",
            "cpu_w",
            "gpu_w",
            package_w,
            metrics.energy_joules(package_w, col("wall_seconds")).alias("energy_j"),
            metrics.power_status(package_w).alias("power_status"),
        )
        return output_table(spark, output_path, "power_summaries").replace(summaries)

    return run_with_corrupt_file_fallback(
        data_dir,
        "power_lines",
        output_table(spark, output_path, "skipped_files"),
        write_summaries,
    )


def power_summary_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log using the compiled benchmarks' stricter parsing rules, to reproduce their results.

    Each line yields at most one sample per kind, and a package line must have `Power:` directly before its value.
    """
    return telemetry.mean_power(
        read_table(spark, data_dir, "power_lines"), first_match=True
    )


def ipc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's mean instructions per cycle, from stated values and from process rows."""
    return telemetry.mean_ipc(read_table(spark, data_dir, "power_lines"))


def ipc_summary_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's mean IPC using at most one reported value per line, as the compiled benchmarks do."""
    return telemetry.mean_ipc(
        read_table(spark, data_dir, "power_lines"), first_match=True
    )


def process_ipc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare instructions per cycle between the benchmark programs, over all logs."""
    return telemetry.ipc_by_process(read_table(spark, data_dir, "power_lines"))


def thermal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and maximum CPU or GPU temperature for each log."""
    return telemetry.summarize_temperatures(read_table(spark, data_dir, "power_lines"))


def energy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption per million points by algorithm version and thread count.

    A run's power comes from its log, falling back to its meter reading. Runs with neither are excluded.
    """
    runs = timed_runs(
        read_table(spark, data_dir, "runs")
        .filter(col("n_points") > 0)
        .withColumn("metered_w", _metered_watts())
    )
    total_energy = F.sum(col("watts") * col("wall_seconds"))
    return (
        runs.join(
            telemetry.mean_power(read_table(spark, data_dir, "power_lines")),
            "run_id",
            "left",
        )
        .withColumn("watts", coalesce("package_w", "metered_w"))
        .filter(col("watts").isNotNull())
        .groupBy("algorithm_version", "threads")
        .agg(
            count("*").alias("n_runs"),
            total_energy.alias("energy_j"),
            (total_energy / F.sum("wall_seconds")).alias("mean_w"),
            (1e6 * total_energy / F.sum(col("n_points").cast("double"))).alias(
                "joules_per_million_points"
            ),
        )
    )


def _metered_watts() -> Column:
    return non_negative_or_null(col("power.package_w"))


def power_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile runs with sampler logs to find runs without power data and logs without a matching run."""
    runs = deduplicate_runs(
        read_table(spark, data_dir, "runs").select(
            "run_id", _metered_watts().isNotNull().alias("is_metered")
        )
    )
    coverage = (
        when(col("is_metered").isNull(), "orphan_log")
        .when(col("n_lines") > 0, "logged")
        .when(col("is_metered"), "metered")
        .otherwise("none")
    )
    return (
        runs.join(
            telemetry.line_counts(read_table(spark, data_dir, "power_lines")),
            "run_id",
            "full",
        )
        .fillna({"n_lines": 0, "n_repeats": 0})
        .select("run_id", "n_lines", "n_repeats", coverage.alias("coverage"))
    )
