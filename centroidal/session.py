"""Spark session helpers and recommended settings for the library's jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With artifact isolation, executors contact the driver for every class lookup during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs reuse more compiled plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Active temporary overrides: (session, config key) -> (reference count, original value).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def build_session(
    app_name: str = "centroidal",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame that has size statistics for the optimizer and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a `with` block and restore the original values on exit.

    Overrides are visible to other threads sharing the session, so use this only for settings that never affect
    results. When blocks overlap, the last one to exit restores the setting.
    """
    with _CONF_OVERRIDES_LOCK:
        for key, value in settings.items():
            ref_count, original_value = _CONF_OVERRIDES.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            _CONF_OVERRIDES[spark, key] = ref_count + 1, original_value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            for key in settings:
                ref_count, original_value = _CONF_OVERRIDES.pop((spark, key))
                if ref_count > 1:
                    _CONF_OVERRIDES[spark, key] = ref_count - 1, original_value
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
