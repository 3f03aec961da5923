"""Parsers for point CSV files: a header `x1,...,xD,label`, then D numbers and a label per line.

The input is a DataFrame of `file_name`, `line_no` and `line` that may mix files with different column
counts. Each line is parsed against its own file's header. The format does not support quoting. The
parsers differ in how they handle malformed lines.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    lit,
    min_by,
    octet_length,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from centroidal.functions.numbers import (
    DECIMAL,
    INDENT,
    INTEGER,
    PADDING,
    is_finite,
    parse_leading_number,
    trim_padding,
    truncate_toward_zero,
    parse_decimal,
)
from centroidal.functions.vectors import all_finite, resolve_cluster_count
from centroidal.operators.relational import (
    broadcast_if_small,
    computed_once,
    lookup_join,
    mean_row_bytes,
)
from centroidal.sources.paths import materialize
from centroidal.sources.tables import repartition_if_needed

FieldParser = Callable[[Column], Column]

# The digits are spelled out because Java matches a list of characters twice as fast as a range.
_PLAIN_LINE = r"\A[-+0123456789.,eE]*\r?\z"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


class PointFiles(NamedTuple):
    """Per-file `headers` and candidate `data_lines`, both with the file's `dimensions`."""

    headers: DataFrame
    data_lines: DataFrame


def parse_headers(lines: DataFrame) -> PointFiles:
    """Infer each file's dimensions from the comma count of its header (the first line).

    Headers are materialized and their size estimated, so joining them shuffles no lines if they can be broadcast.
    """
    n_commas = octet_length("line") - octet_length(replace("line", lit(",")))
    headers = materialize(
        lines.groupBy("file_name").agg(
            F.min("line_no").alias("header_line_no"),
            min_by(n_commas, "line_no").alias("dimensions"),
        )
    )
    n_files, row_bytes = headers.agg(count("*"), mean_row_bytes(headers)).collect()[0]
    data_lines = lookup_join(
        repartition_if_needed(lines),
        broadcast_if_small(headers, row_bytes, n_files),
        ["file_name"],
    ).filter(
        (col("line_no") > col("header_line_no"))
        & (col("line") != "")
        & (col("dimensions") > 0)
    )
    return PointFiles(headers, data_lines)


def _with_numeric_fields(
    lines: DataFrame, split_limit: Column, dtype: str, fallback_parser: FieldParser
) -> DataFrame:
    """Add the split `fields` and their parsed `numbers`, with null for unparseable fields.

    As a fast path, lines with only numeric characters and commas are cast directly, since a cast accepts only
    plain decimals from that character set. The slower `fallback_parser` runs only on other lines and failed casts.
    """
    tokenized = computed_once(
        lines,
        fields=split("line", lit(","), split_limit),
        is_plain=col("line").rlike(_PLAIN_LINE),
    )
    typed = computed_once(
        tokenized, cast=when(col("is_plain"), col("fields").try_cast(f"array<{dtype}>"))
    )
    validated = typed.withColumn("is_plain", all_finite(col("cast")))
    numbers = when(col("is_plain"), col("cast")).otherwise(
        transform("fields", fallback_parser)
    )
    return computed_once(validated, numbers=numbers).drop("cast")


def _parse_data_lines(
    files: PointFiles, dtype: str, fallback_parser: FieldParser
) -> DataFrame:
    """Parse the numeric fields of each data line. Any text after the label remains a single unsplit field."""
    return _with_numeric_fields(
        files.data_lines, col("dimensions") + 2, dtype, fallback_parser
    )


def _slice_features(array_col: str) -> Column:
    return F.slice(array_col, 1, col("dimensions"))


def _label_field() -> Column:
    return get("fields", col("dimensions"))


def _select_parse_results(df: DataFrame, *value_cols: str) -> DataFrame:
    """Select the parsed values for valid lines and the raw text for lines with a rejection `reason`."""
    is_valid = col("reason").isNull()
    return df.select(
        "file_name",
        "line_no",
        *(when(is_valid, col(name)).alias(name) for name in value_cols),
        when(~is_valid, col("line")).alias("line"),
        "reason",
    )


def parse_strict(files: PointFiles) -> DataFrame:
    """Parse double-precision points, flagging malformed lines with a `reason`.

    Every feature field must begin with a finite number; trailing characters are ignored. The label
    may be empty or absent, but otherwise must begin with an integer. Extra fields are ignored.
    """
    parsed = _parse_data_lines(
        files, "double", lambda field: parse_leading_number(field, DECIMAL, "double")
    )
    parsed = computed_once(
        parsed,
        features=_slice_features("numbers"),
        label=parse_leading_number(_label_field(), INTEGER, "int"),
    )
    reason = (
        when(size("fields") < col("dimensions"), "too_few_fields")
        .when(~all_finite(col("features")), "bad_feature")
        .when((_label_field() != "") & col("label").isNull(), "bad_label")
    )
    return _select_parse_results(
        parsed.withColumn("reason", reason), "features", "label"
    )


def parse_lenient(files: PointFiles) -> DataFrame:
    """Parse every line as a single-precision point, zero-filling unparseable features (counted in `n_filled`).

    Parsing stops at the first non-empty feature field that is not a finite number or has trailing characters.
    That field's numeric prefix is still used, but all later features and the label default to 0.
    """

    def is_malformed(field: Column, number: Column) -> Column:
        return (field != "") & ~(
            field.rlike(rf"\A{INDENT}{DECIMAL}\z") & is_finite(number)
        )

    parsed = _parse_data_lines(
        files, "float", lambda field: parse_leading_number(field, DECIMAL, "float")
    )
    dimensions = col("dimensions")
    stop_position = col("stop")
    is_well_formed = col("is_plain") & (size("fields") > dimensions)
    malformed_mask = zip_with(
        _slice_features("fields"), _slice_features("numbers"), is_malformed
    )
    parsed = computed_once(
        parsed,
        stop=when(is_well_formed, 0).otherwise(
            array_position(malformed_mask, True).cast("int")
        ),
    )
    features = F.slice(
        "numbers", 1, when(stop_position > 0, stop_position).otherwise(dimensions)
    )
    zeros = array_repeat(lit(0).cast("float"), dimensions)
    zero_filled = zip_with(
        features,
        zeros,
        lambda number, zero: when(is_finite(number), number).otherwise(zero),
    )
    return parsed.select(
        "file_name",
        "line_no",
        when(is_well_formed, features).otherwise(zero_filled).alias("features"),
        coalesce(
            when(
                stop_position == 0, parse_leading_number(_label_field(), INTEGER, "int")
            ),
            lit(0),
        ).alias("label"),
        when(is_well_formed, 0)
        .otherwise(dimensions - size(F.filter(features, is_finite)))
        .alias("n_filled"),
    )


def parse_frame(files: PointFiles) -> DataFrame:
    """Parse single-precision points against an exact schema, using NaN for empty and `nan` fields.

    A non-blank line is flagged with a `reason` unless it has exactly D + 1 fields, each a valid number or a
    missing feature. The label is truncated toward zero as a decimal to avoid precision loss.
    """

    def parse_float_or_nan(field: Column) -> Column:
        is_missing = field.rlike(rf"(?i)\A{PADDING}(?:nan)?{PADDING}\z")
        return when(is_missing, lit(math.nan).cast("float")).otherwise(
            parse_decimal(field, "float")
        )

    parsed = _parse_data_lines(files, "float", parse_float_or_nan).filter(
        trim_padding(col("line")) != ""
    )
    parsed = computed_once(
        parsed,
        features=_slice_features("numbers"),
        rough_label=parse_decimal(_label_field()),
    )
    features = col("features")
    approx_label = col("rough_label")
    has_overflow = arrays_overlap(
        features, lit([math.inf, -math.inf]).cast("array<float>")
    )
    reason = (
        when(size("fields") != col("dimensions") + 1, "wrong_field_count")
        .when(coalesce(has_overflow, lit(True)), "bad_feature")
        .when(
            ~coalesce(approx_label.between(_INT_MIN, _INT_MAX), lit(False)), "bad_label"
        )
    )
    exact_label = (
        trim_padding(_label_field()).try_cast("decimal(38, 27)").try_cast("int")
    )
    derived_cols = {
        "reason": reason,
        "label": coalesce(
            when(F.abs(approx_label).between(1, -_INT_MIN), exact_label),
            approx_label.try_cast("int"),
        ),
        "n_missing": size(features)
        - size(array_remove(features, lit(math.nan).cast("float"))),
    }
    return _select_parse_results(
        parsed.withColumns(derived_cols), "features", "label", "n_missing"
    )


def _parse_numeric_rows(df: DataFrame, has_valid_field_count: Column) -> DataFrame:
    numbers = col("numbers")
    derived_cols = {
        "reason": when(~has_valid_field_count, "wrong_field_count").when(
            ~all_finite(numbers), "bad_number"
        ),
        "features": F.slice(numbers, 1, size(numbers) - 1),
        "label": truncate_toward_zero(element_at(numbers, -1)),
    }
    return _select_parse_results(df.withColumns(derived_cols), "features", "label")


def parse_clean(files: PointFiles) -> DataFrame:
    """Parse lines of exactly D + 1 finite numbers as double-precision points; flag other lines with a `reason`.

    The label is the last number, truncated toward zero and kept as a double.
    """
    return _parse_numeric_rows(
        _parse_data_lines(files, "double", _parse_double),
        size("fields") == col("dimensions") + 1,
    )


def parse_headerless(lines: DataFrame) -> DataFrame:
    """Parse like `parse_clean` when no header is available (e.g. in a stream), accepting two or more fields."""
    return _parse_numeric_rows(
        _with_numeric_fields(lines, lit(-1), "double", _parse_double),
        size("fields") >= 2,
    )


def _parse_double(field: Column) -> Column:
    return parse_decimal(field, "double")


def validate_files(
    files: PointFiles, parsed: DataFrame, k: int | None = None
) -> DataFrame:
    """Return each file's valid and invalid line counts, its k, and a `verdict` on whether it can be clustered."""
    is_invalid = col("reason").isNotNull() if "reason" in parsed.columns else lit(False)
    counts = parsed.groupBy("file_name").agg(
        count_if(~is_invalid).alias("n_good"),
        count_if(is_invalid).alias("n_bad"),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        count_distinct("label").alias("n_labels"),
    )
    verdict = (
        when(col("dimensions") == 0, "no_features")
        .when(col("n_bad") > 0, "bad_rows")
        .when(col("n_good") == 0, "no_points")
        .when(col("n_good") < col("k"), "too_few_points")
        .otherwise("ok")
    )
    return (
        files.headers.join(counts, "file_name", "left")
        .fillna({"n_good": 0, "n_bad": 0})
        .withColumn("k", resolve_cluster_count(col("n_labels"), k))
        .select(
            "file_name",
            "dimensions",
            "n_good",
            "n_bad",
            "first_bad_line",
            "k",
            verdict.alias("verdict"),
        )
    )
