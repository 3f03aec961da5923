"""Input table schemas and readers for batch and streaming jobs."""

import math
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from centroidal.session import core_count, create_local_dataframe
from centroidal.sources.paths import SharedPath
from centroidal.sources.store import Table

# The length of the vectors in `points`, `point_feed`, `centroid_sets` and `embeddings`.
VECTOR_DIMENSIONS = 64

FLAT_FEATURES = ("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8")

SCHEMAS = {
    "points": "point_id bigint, source string, features array<float>, label int",
    "point_feed": (
        "event_id bigint, point_id bigint, source string, event_time timestamp, arrived_at timestamp, "
        "features array<float>, label int"
    ),
    "centroid_sets": "set_name string, cluster_id bigint, centroid array<double>",
    "flat_points": (
        "point_id bigint, dataset_name string, x1 float, x2 float, x3 float, x4 float, "
        "x5 float, x6 float, x7 float, x8 float, label int"
    ),
    "point_lines": "file_name string, line_no bigint, line string",
    "dataset_specs": "spec_id bigint, dataset_name string, n_points bigint, dimensions int, clusters int",
    "runs": (
        "run_id bigint, sweep_id bigint, host string, algorithm_version string, dataset_file_name string, "
        "started_at timestamp, threads int, n_points bigint, dimensions int, clusters int, iterations int, "
        "wall_seconds double, user_seconds double, system_seconds double, memory_mb double, "
        "power struct<cpu_w: double, gpu_w: double, package_w: double, ipc: double, thermals: string>, "
        "hardware_info string, status string"
    ),
    "power_lines": "run_id bigint, line_no bigint, logged_at timestamp, line string",
    "result_lines": "host string, file_name string, line_no bigint, line string",
    "report_files": "file_path string, content string",
}

# Minimum compressed bytes that justify a separate task when parsing text and when fitting vectors.
TEXT_TASK_BYTES = 128 << 10
VECTOR_TASK_BYTES = 1 << 20

_MIN_SPLIT_BYTES = 4 << 20

# Caps the micro-batch size when processing a backlog, so an interruption loses little work.
_BATCH_BYTES_PER_CORE = 1 << 30


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(_table_path(data_dir, name))


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's size on disk in bytes, or 0 if it does not exist."""
    path = SharedPath(spark, _table_path(data_dir, name))
    return path.size() if path.exists() else 0


def repartition_if_needed(
    df: DataFrame, task_bytes: int = TEXT_TASK_BYTES, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ahead of expensive work if the Parquet scan would leave most cores idle.

    This happens when a table has only a few row groups. Tables with enough row groups are never shuffled.
    If `df` is a stream, pass a batch read of its source table as `scan`.
    """
    spark = df.sparkSession
    cores = core_count(spark)
    files = (df if scan is None else scan)._jdf.inputFiles()
    if len(files) >= cores or not all(name.endswith(".parquet") for name in files):
        return df
    sizes = {
        path: path.size()
        for path in (SharedPath(spark, unquote(name)) for name in files)
    }
    scan_tasks = sum(
        min(path.row_groups(), math.ceil(size / _MIN_SPLIT_BYTES))
        for path, size in sizes.items()
    )
    target_partitions = min(cores, sum(sizes.values()) // task_bytes)
    return (
        df.repartition(target_partitions)
        if 0 < 2 * scan_tasks <= target_partitions
        else df
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, skip_damaged: bool = False
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is absent. `skip_damaged` ignores corrupt or missing files."""
    if not SharedPath(spark, str(data_dir)).has(f"{name}.parquet"):
        return create_local_dataframe(spark, [], SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name]).options(
        ignoreMissingFiles=skip_damaged, ignoreCorruptFiles=skip_damaged
    )
    return reader.parquet(_table_path(data_dir, name))


def _find_corrupt_files(df: DataFrame) -> DataFrame:
    """Find files that yield no rows, or fewer than their footers report, in a table read with `ignoreCorruptFiles`."""
    hashed_df = df.select(
        col("_metadata.file_name").alias("file_name"),
        F.hash(*df.columns).alias("content"),
    )
    expected_df = hashed_df.groupBy("file_name").agg(count("*").alias("n_rows"))
    actual_df = hashed_df.groupBy("file_name").agg(
        count_if(col("content") % 2 < 2).alias("n_read")
    )
    names = [(unquote(path.rpartition("/")[2]),) for path in df.inputFiles()]
    files_df = create_local_dataframe(df.sparkSession, names, "file_name string").join(
        expected_df, "file_name", "left"
    )
    files_df = files_df.join(actual_df, "file_name", "left").fillna({"n_read": 0})
    return files_df.filter(~col("n_rows").eqNullSafe(col("n_read")))


def run_with_corrupt_file_fallback(
    data_dir: str,
    name: str,
    skipped_files: Table,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `job` on an optional table, retrying with corrupt files ignored if a file read fails.

    `job` must write its result. Files that were fully or partially skipped are recorded in `skipped_files`.
    """
    try:
        result_df = job(read_optional_table(skipped_files.spark, data_dir, name))
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        readable_df = read_optional_table(
            skipped_files.spark, data_dir, name, skip_damaged=True
        )
        skipped_files.replace(_find_corrupt_files(readable_df))
        return job(readable_df)
    if skipped_files.commits():
        skipped_files.replace(skipped_files.read().limit(0))
    return result_df


def replace_sources(
    df: DataFrame, data_dir: str, name: str, keys: list[str]
) -> DataFrame:
    """Overwrite the rows of each source in `df`, identified by `keys`, and return the table, creating it if needed.

    Rows already in the table are not duplicated. A Parquet file with stale rows is rewritten without them
    and then archived, so if the job is interrupted between those steps, rerunning it completes the update.
    """
    spark = df.sparkSession
    path = _table_path(data_dir, name)
    stale_files = []
    if SharedPath(spark, path).exists():
        record = struct(*df.columns).alias("row")
        stored_df = read_table(spark, data_dir, name).select(
            *keys, record, col("_metadata.file_name").alias("file")
        )
        new_df = df.select(*keys, record)
        stale_df = stored_df.join(
            new_df.select(*keys).distinct(), keys, "left_semi"
        ).join(new_df, "row", "left_anti")
        stale_files = [row.file for row in stale_df.select("file").distinct().collect()]
        is_rewritten = col("file").isin(stale_files)
        moved_df = (
            stored_df.filter(is_rewritten)
            .join(new_df.select(*keys).distinct(), keys, "left_anti")
            .drop("file")
        )
        df = (
            new_df.unionByName(moved_df)
            .join(stored_df.filter(~is_rewritten), "row", "left_anti")
            .select("row.*")
        )
    df.write.mode("append").parquet(path)
    for file in stale_files:
        SharedPath(spark, path).archive(unquote(file))
    return read_table(spark, data_dir, name)


def add_new_rows(df: DataFrame, data_dir: str, name: str, keys: list[str]) -> DataFrame:
    """Append rows whose key is not yet in the table and return the table, creating it if needed."""
    spark = df.sparkSession
    new_df = df.join(read_optional_table(spark, data_dir, name), keys, "left_anti")
    new_df.write.mode("append").parquet(_table_path(data_dir, name))
    return read_table(spark, data_dir, name)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    task_bytes: int | None = None,
) -> DataFrame:
    """Read a table as a stream with its declared schema. Files added to its directory are picked up as new input.

    If `task_bytes` is set, micro-batches are repartitioned as `repartition_if_needed` would repartition the table.
    """
    path = _table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", core_count(spark) * _BATCH_BYTES_PER_CORE
        )
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    df = reader.parquet(path)
    return (
        repartition_if_needed(df, task_bytes, scan=read_table(spark, data_dir, name))
        if task_bytes
        else df
    )
