"""Helpers for running streams with the `availableNow` trigger, and idempotent sinks that tolerate batch replay."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from centroidal.operators.relational import latest_per_key
from centroidal.session import core_count, create_local_dataframe, temporary_settings
from centroidal.sources.paths import SharedPath, output_folder
from centroidal.sources.store import Table

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against watermark issues in chained stateful operators; these streams use no watermarks.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def stream_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the folder for a streaming job's checkpoint and tables."""
    return f"{output_folder(spark, output_dir)}/{name}"


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query until all available input is processed.

    State settings already set on the session override the library defaults. The number of `state_partitions`
    cannot change after the first run. It defaults to the session's shuffle partitions if set, otherwise to
    the number of cores.
    """
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(core_count(spark)),
    }
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with temporary_settings(spark, settings):
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all pending input with `on_batch`, which must be idempotent because batches can be replayed."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(on_batch)
    _run_query(stream.sparkSession, writer, f"{folder}/checkpoint", state_partitions)


def append_stream(stream: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Append a stream to Parquet using Spark's exactly-once file sink, and return the table as a stream."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    _run_query(stream.sparkSession, writer, f"{path}_checkpoint")
    return stream.sparkSession.readStream.schema(stream.schema).parquet(path)


def append_batch(
    table: Table, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a batch unless it is already committed, and return its rows as written."""
    if not table.has_commit(batch_id):
        return table.write(
            rows, replace=False, partition_by=partition_by, number=batch_id
        )
    # Stateful operators commit a batch only when it is consumed, so force evaluation with a no-op write.
    rows.write.format("noop").mode("append").save()
    return table.read_commits(
        [commit for commit in table.commits() if commit.number == batch_id]
    ).drop("commit")


def append_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's changed rows to the `load=<batch_id>` partition. A replay only adds exact duplicates."""
    changes.withColumn("load", lit(batch_id)).write.parquet(
        path, mode="append", partitionBy="load"
    )


def read_latest_rows(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by `load`."""
    if not SharedPath(spark, path).exists():
        return create_local_dataframe(spark, [], schema)
    versions = spark.read.schema(StructType([*schema]).add("load", "long")).parquet(
        path
    )
    return latest_per_key(versions, keys, ["load"]).drop("load")


def upsert_stream(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a stream of full-row updates and return the current row for each key.

    Intermediate state is held in Spark's state store, so batches append to `results` without reading it.
    """
    path = f"{folder}/results"
    run_stream(
        changes,
        folder,
        lambda df, batch_id: append_changes(df, path, batch_id),
        "update",
        state_partitions,
    )
    return read_latest_rows(changes.sparkSession, path, changes.schema, keys)
