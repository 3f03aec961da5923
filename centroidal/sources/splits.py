"""Read text files in splits and compute file-wide running counts without any task reading a whole file.

A line's number, or whether it is inside quotes, depends on all preceding lines. The first scan therefore aggregates
each split to a few totals, a prefix sum over those rows gives each split's offset, and a second scan adds that offset
to the running counts within the split. The text itself is neither copied nor shuffled.

A file is identified by its `path`. Part files that Spark wrote to a directory are treated as a single file with the
path of that directory.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from centroidal.operators.relational import broadcast_if_small, mean_row_bytes
from centroidal.sources.paths import materialize

_PART_NAME = r"/part-[0-9]{5,}-[0-9a-f-]{36}[^/]*\z"


def scan_lines(spark: SparkSession, paths: Sequence[str], **options: bool) -> DataFrame:
    """Recursively read every `line` under the paths, with its `split` and a `position` that increases within it.

    Carriage returns are preserved. Spark replans file splits for every query based on the cores available. Rebuilding
    the DataFrame from its RDD, inside the JVM, pins the split boundaries for all queries and preserves lineage.
    """
    text_df = spark.read.options(**options).text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    )
    jdf = text_df.select(
        struct(
            "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size"
        ).alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def with_running_counts(
    lines_df: DataFrame,
    count_cols: Sequence[str],
    count_fn: Callable[[pa.Array, Sequence[int]], Sequence[np.ndarray]],
) -> DataFrame:
    """Add running counts per split. `count_fn(lines, prev_counts)` returns their values after each line."""

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = prev_counts = None
        for batch in filter(len, batches):
            path, offset, _ = batch["split"].flatten()
            is_boundary = pc.or_(
                pc.not_equal(path[1:], path[:-1]), pc.not_equal(offset[1:], offset[:-1])
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                segment = batch[start:stop]
                if segment["split"][0] != current_split:
                    current_split = segment["split"][0]
                    prev_counts = [0] * len(count_cols)
                counts = count_fn(segment["line"], prev_counts)
                prev_counts = [values[-1] for values in counts]
                yield pa.record_batch(
                    [*segment.columns, *counts],
                    names=[*segment.column_names, *count_cols],
                )

    count_schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in count_cols)
    )
    return lines_df.mapInArrow(
        add_counts, StructType([*lines_df.schema, *count_schema])
    )


def before(column: Column | str) -> Column:
    """For each row of `split_totals`, sum `column` over the preceding splits of the same file."""
    file_window = Window.partitionBy("path").orderBy(length("split.file_path"), "split")
    return zeroifnull(
        F.sum(column).over(file_window.rowsBetween(Window.unboundedPreceding, -1))
    )


def split_totals(lines_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per split with its `path`, `n_lines`, extra aggregations, `lines_before` and `part` number."""
    uri = regexp_replace("split.file_path", _PART_NAME, "")
    is_part_start = (col("split.file_block_start") == 0).cast("int")
    extra_aggs = (agg.alias(name) for name, agg in aggregations.items())
    return (
        lines_df.groupBy("split")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first"), *extra_aggs)
        .withColumn("path", url_decode(replace(uri, lit("+"), lit("%2B"))))
        .withColumns(
            {
                "lines_before": before("n_lines"),
                "part": before(is_part_start) + is_part_start,
            }
        )
    )


def _join_split_totals(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join lines to their split's totals, broadcasting the totals if their measured size is small enough.

    A path is much larger than the totals, so the split's hash is used as the join key unless there is a collision.
    """
    split_hash = xxhash64("split")
    row_size = mean_row_bytes(splits_df.drop("split"))
    n_splits, n_hashes, row_bytes = splits_df.agg(
        count("*"), count_distinct(split_hash), row_size
    ).collect()[0]
    if n_hashes < n_splits:
        return lines_df.join(splits_df, "split")
    totals_df = broadcast_if_small(
        splits_df.withColumn("_digest", split_hash).drop("split"), row_bytes, n_splits
    )
    return (
        lines_df.withColumn("_digest", split_hash)
        .join(totals_df, "_digest")
        .drop("_digest")
    )


def with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add the materialised split totals and 1-based line numbers within the file (`line_no`) and split (`nth`)."""
    split_line_no = col("position") - col("first") + 1
    is_part_start = (col("split.file_block_start") == 0) & (split_line_no == 1)
    columns = {
        "nth": split_line_no,
        "line_no": col("lines_before") + split_line_no,
        "opens_part": is_part_start,
    }
    return _join_split_totals(lines_df, splits_df).withColumns(columns)


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], **options: bool
) -> DataFrame:
    """Read lines with their `path`, `line_no` and an `opens_part` flag marking the first line of each part file."""
    lines_df = scan_lines(spark, paths, **options)
    return with_line_numbers(lines_df, materialize(split_totals(lines_df)))
