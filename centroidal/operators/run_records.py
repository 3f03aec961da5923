"""Build run records from raw measurements: baselines, speedups, power readings and derived metrics."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, when

from centroidal.functions import metrics
from centroidal.functions.numbers import (
    DECIMAL,
    finite_or_null,
    is_finite,
    is_positive,
    parse_leading_number,
    non_negative_or_null,
    trim_padding,
)
from centroidal.operators import telemetry
from centroidal.operators.relational import latest_per_key, lookup_join
from centroidal.operators.text_search import find_first_substring_matches
from centroidal.sources.result_csv import (
    split_lines,
    split_records,
    text_field,
    with_decimal_fields,
)

RUN_ORDER = ("started_at", "run_id")
BASELINE_KEY = ("host", "dataset_file_name")

_POWER_COLUMNS = ("cpu_w", "gpu_w", "package_w")


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate by `run_id`, since a run may be delivered more than once."""
    return runs.dropDuplicates(["run_id"])


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return the distinct runs with a finite, positive wall time, regardless of status."""
    return deduplicate_runs(runs.filter(is_positive(col("wall_seconds"))))


def is_baseline() -> Column:
    return col("algorithm_version") == metrics.BASELINE_VERSION


def latest_baselines(runs: DataFrame) -> DataFrame:
    """Return the latest baseline run with a finite wall time (`baseline_seconds`) per host and dataset."""
    candidates = runs.filter(is_baseline() & is_finite(col("wall_seconds")))
    candidates = candidates.select(
        *BASELINE_KEY, *RUN_ORDER, col("wall_seconds").alias("baseline_seconds")
    )
    return latest_per_key(candidates, BASELINE_KEY, RUN_ORDER)


def _filter_baseline_lines(result_lines: DataFrame) -> DataFrame:
    return result_lines.filter(col("file_name") == metrics.BASELINE_FILE)


def _group_times_by_dataset(lines: DataFrame) -> GroupedData:
    timed_lines = with_decimal_fields(
        lines.filter(text_field("seconds").isNotNull()), "seconds"
    )
    return timed_lines.groupBy(
        "host", text_field("dataset_file_name").alias("dataset_file_name")
    )


def _last_time() -> Column:
    return max_by("seconds", when(col("seconds").isNotNull(), col("line_no")))


def baselines_from_files(result_lines: DataFrame) -> DataFrame:
    """Return `baseline_seconds` per host and dataset: the last parseable time in the host's baseline result file."""
    return _group_times_by_dataset(
        split_lines(_filter_baseline_lines(result_lines))
    ).agg(_last_time().alias("baseline_seconds"))


def first_and_last_baselines(result_lines: DataFrame) -> DataFrame:
    """Return `n_lines`, `first_seconds` and `last_seconds` per host and dataset in the baseline result files.

    `first_seconds` is the time on the first line and may be null. `last_seconds` is the last
    parseable time, which is the one used to compute speedups.
    """
    return _group_times_by_dataset(
        split_records(_filter_baseline_lines(result_lines))
    ).agg(
        count("*").alias("n_lines"),
        min_by("seconds", "line_no").alias("first_seconds"),
        _last_time().alias("last_seconds"),
    )


def find_first_baseline_matches(
    dataset_names: DataFrame, result_lines: DataFrame
) -> DataFrame:
    """For each `host` and `dataset_file_name`, find the host's first baseline record with that name as a substring.

    A record is any line with 8 or more fields, except the file's first line. The result includes `baseline_line_no`,
    `same_dataset` (whether the dataset matches exactly) and `baseline_seconds` (the time field's leading number).
    """
    lines = _filter_baseline_lines(result_lines)
    first_lines = lines.groupBy("host").agg(F.min("line_no").alias("opening"))
    records = split_lines(
        lookup_join(lines, first_lines, ["host"]).filter(
            col("line_no") > col("opening")
        )
    )
    records = records.filter(text_field("seconds").isNotNull()).select(
        "host",
        "line_no",
        text_field("dataset_file_name").alias("dataset"),
        finite_or_null(
            parse_leading_number(trim_padding(text_field("seconds")), DECIMAL, "double")
        ).alias("baseline_seconds"),
        col("line").alias("text"),
    )
    dataset_names = dataset_names.select(
        "host", col("dataset_file_name").alias("name")
    ).distinct()
    return find_first_substring_matches(
        dataset_names, records, "host", "line_no"
    ).select(
        "host",
        col("name").alias("dataset_file_name"),
        col("line_no").alias("baseline_line_no"),
        (col("dataset") == col("name")).alias("same_dataset"),
        "baseline_seconds",
    )


def with_speedup(runs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `baseline_seconds` for each run's host and dataset, and `speedup`, which is null for baseline runs."""
    lookup = baselines.select(*BASELINE_KEY, "baseline_seconds")
    speedup = metrics.speedup(col("baseline_seconds"), col("wall_seconds"))
    return lookup_join(runs, lookup, BASELINE_KEY).withColumn(
        "speedup", when(~is_baseline(), speedup)
    )


def _meter_reading_columns() -> dict[str, Column]:
    readings = {
        name: non_negative_or_null(col(f"power.{name}"))
        for name in (*_POWER_COLUMNS, "ipc")
    }
    return readings | {"thermals": col("power.thermals")}


def with_metered_readings(runs: DataFrame) -> DataFrame:
    """Add `cpu_w`, `gpu_w`, `package_w`, `ipc` and `thermals` from each run's own meter readings."""
    return runs.withColumns(_meter_reading_columns())


def with_logged_readings(runs: DataFrame, power_lines: DataFrame) -> DataFrame:
    """Like `with_metered_readings`, but sampler log readings take precedence over meter readings."""
    joined = runs.join(telemetry.summarize_log_readings(power_lines), "run_id", "left")
    return joined.withColumns(
        {
            name: coalesce(name, metered)
            for name, metered in _meter_reading_columns().items()
        }
    )


def run_records(runs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and all columns of the result CSV and text report, with null for unknown values.

    `runs` must already include the speedup and reading columns.
    """
    wall_seconds = col("wall_seconds")
    metric_cols = {
        "seconds": wall_seconds,
        "speedup": col("speedup"),
        "throughput": metrics.per_second(col("n_points"), wall_seconds),
        "memory_mb": col("memory_mb"),
        "energy_j": metrics.energy_joules(col("package_w"), wall_seconds),
        "cpu_percent": metrics.cpu_percent(
            col("user_seconds"), col("system_seconds"), wall_seconds
        ),
    }
    return runs.withColumns(metric_cols).select(
        *passthrough_cols,
        "algorithm_version",
        "dataset_file_name",
        metrics.parse_size_tier(col("dataset_file_name")).alias("tier"),
        metrics.shape(col("n_points"), col("dimensions")).alias("shape"),
        "n_points",
        "clusters",
        "threads",
        "iterations",
        *(finite_or_null(col(name)).alias(name) for name in metric_cols),
        metrics.power_status(col("package_w")).alias("power_status"),
        *_POWER_COLUMNS,
        "ipc",
        "thermals",
        "hardware_info",
        "status",
    )


def metered_records(runs: DataFrame) -> DataFrame:
    """Build one record per distinct `run_id`, using the run's meter readings and the latest baseline in `runs`."""
    return run_records(
        with_metered_readings(
            with_speedup(deduplicate_runs(runs), latest_baselines(runs))
        ),
        "run_id",
    )
