"""Parse and format the 20-field result CSV using a single schema definition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    left,
    length,
    lit,
    size,
    transform,
    when,
)

from centroidal.functions.numbers import finite_or_null, parse_decimal, parse_integer
from centroidal.functions.text import (
    quote_csv_field,
    split_csv_line,
    csv_unquoted,
    format_fixed_decimals,
    or_not_available,
)
from centroidal.operators.relational import computed_once


class Field(NamedTuple):
    header: str
    column: str
    kind: str = "string"
    places: int = 0


# Fields in file order: header name, run record column, data type and decimal places.
FIELDS = (
    Field("Algorithm_Version", "algorithm_version"),
    Field("Dataset_File_Name", "dataset_file_name"),
    Field("Dataset_Tier", "tier"),
    Field("Dataset_Dimensions", "shape"),
    Field("Number_of_Points", "n_points", "bigint"),
    Field("Number_of_Clusters", "clusters", "int"),
    Field("Threads_Used", "threads", "int"),
    Field("Execution_Time_Seconds", "seconds", "double", 6),
    Field("Speedup", "speedup", "double", 4),
    Field("Throughput_Points_Per_Second", "throughput", "double", 2),
    Field("Convergence_Iterations", "iterations", "int"),
    Field("Memory_Usage_MB", "memory_mb", "double", 2),
    Field("Power_Metrics_Status", "power_status"),
    Field("CPU_Power_W", "cpu_w", "double", 4),
    Field("Package_Power_W", "package_w", "double", 4),
    Field("Package_Energy_J", "energy_j", "double", 4),
    Field("CPU_Utilization_Percent", "cpu_percent", "double", 2),
    Field("Instructions_Per_Cycle", "ipc", "double", 4),
    Field("Hardware_Info", "hardware_info"),
    Field("Status", "status"),
)

HEADER = ",".join(field.header for field in FIELDS)

LINE_KEY = ("host", "file_name", "line_no")

_POSITIONS = {field.column: position for position, field in enumerate(FIELDS)}


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each non-empty line independently into `fields`, stripping a trailing carriage return."""
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return computed_once(
        lines.filter(~line.isin("", "\r")), fields=split_csv_line(stripped_line)
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Apply `split_lines` and drop header rows wherever they appear."""
    return split_lines(lines).filter(
        text_field("algorithm_version") != FIELDS[0].header
    )


def is_complete() -> Column:
    return size("fields") == len(FIELDS)


def text_field(column: str) -> Column:
    """Return a field from `split_records`, unquoted but not trimmed, or null if the line is too short."""
    return csv_unquoted(get("fields", _POSITIONS[column]))


def with_decimal_fields(records: DataFrame, *columns: str) -> DataFrame:
    """Add the named fields as double columns, with null unless the entire field is a finite number."""
    parsed = computed_once(
        records, **{name: parse_decimal(text_field(name)) for name in columns}
    )
    return parsed.withColumns({name: finite_or_null(col(name)) for name in columns})


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into a typed row. Lines with the wrong field count get a `reason` and keep their raw text."""
    return _cast_fields(split_records(lines).withColumn("reason", lit(None)), *LINE_KEY)


def parse_multiline_records(records: DataFrame) -> DataFrame:
    """Parse multiline records like `parse_records`, preserving `record_no` and any existing `reason`."""
    tokenized = split_lines(records.filter(~col("line").isin(HEADER, f"{HEADER}\r")))
    return _cast_fields(tokenized, "host", "file_name", "record_no", "line_no")


def _cast_fields(records: DataFrame, *key_cols: str) -> DataFrame:
    is_valid = col("reason").isNull()
    validated = records.withColumn(
        "reason", coalesce("reason", when(~is_complete(), "wrong_field_count"))
    )
    unquoted = validated.withColumn(
        "texts", when(is_valid, transform("fields", csv_unquoted))
    ).select(
        *key_cols,
        *(
            get("texts", position).alias(column)
            for column, position in _POSITIONS.items()
        ),
        when(~is_valid, col("line")).alias("line"),
        "reason",
    )
    double_cols = [field.column for field in FIELDS if field.kind == "double"]
    integer_col_types = {
        field.column: field.kind for field in FIELDS if field.kind in ("int", "bigint")
    }
    numeric_exprs = {name: parse_decimal(col(name)) for name in double_cols}
    numeric_exprs |= {
        name: parse_integer(col(name), dtype)
        for name, dtype in integer_col_types.items()
    }
    return unquoted.withColumns(numeric_exprs).withColumns(
        {name: finite_or_null(col(name)) for name in double_cols}
    )


def timed_records(lines: DataFrame) -> DataFrame:
    """Return `host`, `algorithm_version`, `dataset_file_name` and `seconds` for complete records with `seconds` > 0."""
    records = with_decimal_fields(
        split_records(lines).filter(is_complete()), "seconds"
    ).filter(col("seconds") > 0)
    text_cols = (
        text_field(name).alias(name)
        for name in ("algorithm_version", "dataset_file_name")
    )
    return records.select("host", *text_cols, "seconds")


def _format_field(field: Field) -> Column:
    text = (
        format_fixed_decimals(field.column, field.places)
        if field.places
        else col(field.column).cast("string")
    )
    return or_not_available(text)


def format_fields() -> list[Column]:
    """Format the 20 run record fields as string columns, aliased to their header names."""
    return [_format_field(field).alias(field.header) for field in FIELDS]


def with_csv_line(records: DataFrame) -> DataFrame:
    """Add a `line` column with each run record serialized as a result CSV row, without a line terminator."""
    fields = [
        (
            quote_csv_field(col(f"_{field.column}"))
            if field.kind == "string"
            else col(f"_{field.column}")
        )
        for field in FIELDS
    ]
    formatted = records.withColumns(
        {f"_{field.column}": _format_field(field) for field in FIELDS}
    )
    return formatted.select(*records.columns, concat_ws(",", *fields).alias("line"))
