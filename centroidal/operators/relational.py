"""Joins and ordering operations that stay parallel under heavy key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from centroidal.sources.paths import materialize

MAX_BROADCAST_BYTES = 32 << 20

# A 16 MiB Bloom filter. The false positive rate is about 1 in 300 at ten million keys.
_FILTER_BLOCKS = 1 << 18
_BLOCK_WORDS = 8


def broadcast_if_small(
    df: DataFrame, row_bytes: int, rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the broadcast limit; otherwise the join shuffles.

    `row_bytes` is an upper bound on the row size and `rows` on the row count. Omitting `rows` triggers
    a count, so the DataFrame should be materialized.
    """
    rows = df.count() if rows is None else rows
    return broadcast(df) if rows * row_bytes <= MAX_BROADCAST_BYTES else df


def mean_row_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the mean broadcast row size in bytes. Non-numeric values are sized as strings."""
    non_numeric_cols = (
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    lengths = (
        zeroifnull(octet_length(col(name).cast("string"))) for name in non_numeric_cols
    )
    return zeroifnull(ceil(avg(sum(lengths, lit(8 * (len(df.columns) + 2))))))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join against a lookup table with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits skewed
    keys across tasks, but only if both sides come directly from a shuffle, which is not the case for a
    lookup just aggregated by the same keys. Joining on a struct of the keys forces that shuffle.
    """
    join_key = struct(*keys)
    lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def _with_bloom_filter_flag(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add `_is_candidate`, which is true for every row whose key is in `members` and for a few false positives.

    The keys of `members` are aggregated into a split-block Bloom filter, a table whose row count is bounded
    regardless of the number of keys. Each key sets one bit in each word of its block.
    """
    block_index = xxhash64(lit("block"), key).bitwiseAND(_FILTER_BLOCKS - 1)
    masks = {
        f"_word{word}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * word}) & 63))"
        )
        for word in range(_BLOCK_WORDS)
    }
    bloom_filter = members.groupBy(block_index.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    is_candidate = reduce(
        and_, (zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    probed = rows.withColumn("_block", block_index).join(
        broadcast(bloom_filter), "_block", "left"
    )
    return probed.withColumn("_is_candidate", is_candidate).drop("_block", *masks)


def bloom_filter_rows(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `members`, plus a few false positives, without shuffling `rows`."""
    return (
        _with_bloom_filter_flag(rows, members, key)
        .filter("_is_candidate")
        .drop("_is_candidate")
    )


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join a large or wide DataFrame to a materialized lookup table that matches only a minority of its rows.

    The lookup is broadcast if `lookup_bytes` is within the limit. Otherwise a fixed-size Bloom filter prefilters
    `rows` so that only candidate matches are shuffled. A `left` or `left_anti` join then scans `rows` twice.
    """
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    flagged = _with_bloom_filter_flag(rows, lookup, key)
    is_candidate = col("_is_candidate")
    joined = flagged.filter(is_candidate).join(lookup, key, how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged.filter(~is_candidate), allowMissingColumns=True
        )
    return joined.drop("_is_candidate")


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that prevents downstream filters from recomputing them.

    Catalyst pushes a predicate through a projection by inlining the projection's expressions.
    A generator blocks this predicate pushdown.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return (
        rows.withColumn("_values", values)
        .select("*", inline(array("_values")))
        .drop("_values")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls sorting first. Partially aggregates before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def range_partition_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows into range partitions of similar size; a large group spans multiple partitions.

    Adds `_slice`, the partition ID, and `_position`, which is consecutive within a partition. Partition
    boundaries are sampled, so the result is materialized to keep them stable for downstream steps.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def number_partitioned_rows(
    partitioned: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert `_slice` and `_position` into a 1-based row number within each group.

    The only window processes one row per group and partition, regardless of group size. The offsets are
    materialized so that Spark knows their size and avoids shuffling the input when they are small.
    """
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("size").over(preceding_window), lit(0)) - col("start") + 1
    offsets = materialize(
        partition_stats.select(*keys, "_slice", offset.alias("_offset"))
    )
    return (
        lookup_join(partitioned, offsets, [*keys, "_slice"])
        .withColumn(output_col, col("_position") + col("_offset"))
        .drop("_slice", "_position", "_offset")
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows like a `row_number` window, without moving a whole group into a single task."""
    return number_partitioned_rows(
        range_partition_rows(rows, keys, order), keys, output_col
    )


def split_tail(
    rows: DataFrame, order: Sequence[str], parts: int
) -> tuple[DataFrame, DataFrame]:
    """Split n ordered rows into a head and a tail of exactly `n // parts` rows. Only partition stats are collected."""
    partitioned = range_partition_rows(rows, [], order)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.max("_position"), F.count("*")).collect(),
        reverse=True,
    )
    remaining = sum(size for _, _, size in partition_stats) // parts
    split_position = -1
    for _, last_position, size in partition_stats:
        if remaining < size:
            split_position = last_position - remaining
            break
        remaining -= size
    is_head = col("_position") <= split_position
    return partitioned.filter(is_head).select(*rows.columns), partitioned.filter(
        ~is_head
    ).select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    output_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group in ascending `order`, with a 1-based row number.

    Up to the window group limit threshold, Spark applies the rank limit in each task before the shuffle.
    Above it, a window would receive entire groups, so rows are numbered using range partitions instead.
    """
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        numbered = with_row_numbers(rows, keys, order, output_col)
    return numbered.filter(col(output_col) <= count).withColumn(
        output_col, col(output_col).cast("int")
    )
