"""Helpers that build input tables and compare results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centroidal.catalog import JOBS
from centroidal.plans import (
    fitting_sql,
    per_dataset_sql,
    performance_sql,
    point_files_sql,
    point_tables_sql,
    power_sql,
    results_sql,
    scoring_sql,
)
from centroidal.session import create_local_dataframe
from centroidal.sources.tables import SCHEMAS
from centroidal.streaming import final_results_sql

_SQL_MODULES = (
    point_files_sql,
    point_tables_sql,
    fitting_sql,
    per_dataset_sql,
    scoring_sql,
    results_sql,
    performance_sql,
    power_sql,
    final_results_sql,
)

SQL = {
    name: getattr(module, name.upper())
    for module in _SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], part: int = 0
) -> None:
    """Write one Parquet part file to an input table. Columns missing from a row are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part:05d}.parquet"
    )


def points_frame(spark, vectors) -> DataFrame:
    """Create a points DataFrame, using each vector's index as its point_id."""
    rows = [(index, [float(x) for x in vector]) for index, vector in enumerate(vectors)]
    return create_local_dataframe(
        spark, rows, "point_id bigint, features array<double>"
    )


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and values match, ignoring row order and comparing floats with a tolerance."""

    def normalise_and_sort(result) -> list[dict]:
        rows = [
            {name: _plain(value) for name, value in row.items()}
            for row in collect_rows(result)
        ]
        return sorted(
            rows,
            key=lambda row: [
                repr(value)
                for value in row.values()
                if not isinstance(value, (float, list))
            ],
        )

    actual = normalise_and_sort(actual)
    expected = normalise_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    spark, job_name: str, data_dir: str | Path, **options
) -> list[dict]:
    """Run a job, assert that its output matches its reference SQL query, and return its rows."""
    rows = collect_rows(JOBS[job_name](spark, str(data_dir), **options))
    assert_same_rows(rows, run_sql(SQL[job_name], data_dir))
    return rows
