"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_hash_key() -> Column:
    """Return the 32-byte SHA-256 hash of the text, for use as a shuffle key."""
    return unhex(sha2(sanitized_text(), 256))


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by id, nulls last, with a text hash as the tiebreaker."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(sanitized_text()).alias("hash"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_rows_with_keys(docs: DataFrame, **keys: Column) -> DataFrame:
    """Select the given keys and pack the original columns into a `row` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"), *(value.alias(name) for name, value in keys.items())
    )


def merge_ranges_agg() -> Column:
    """Return an aggregate that merges a group's overlapping or adjacent [`start`, `end`) ranges into a sorted array."""

    def merge_ranges(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        # With starts and ends sorted independently, the union has a gap wherever an end precedes the next start.
        return arrays_zip(
            F.filter(
                starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
            ),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ),
        )

    sorted_bounds = struct(
        *(sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end"))
    )
    return transform(array(sorted_bounds), merge_ranges)[0].cast(
        "array<struct<start: int, end: int>>"
    )
