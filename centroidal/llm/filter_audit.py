"""Audit document filter overlap: what each filter removes, and which valuable documents are lost, in every order.

Each filter is evaluated once. The documents in each corpus partition are then sorted by id and split into ranges
of bounded size, and every range stores one posting list per filter with the documents that fail it. A step removes
its filter's list minus the union of the preceding filters' lists. That depends only on the set of preceding
filters, so n filters need n 2^(n-1) set differences for their n! orderings. Ranges are disjoint, so their counts
can be summed, and a skewed partition is simply split into more ranges.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from centroidal.llm import postings
from centroidal.llm.batches import sizes_to_offsets, list_array
from centroidal.llm.corpus import text_hash_key, sanitized_text
from centroidal.operators.relational import computed_once, lookup_join
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import materialize

RANGE_ROWS = 8192

# Limits the size of the broadcast steps table: eight filters have 40,320 orderings.
MAX_FILTERS = 8

_STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails")


def evaluate_heuristic_filters(docs: DataFrame, partition_col: Column) -> DataFrame:
    """Return each row's `doc_id` and `part`, with a failure flag for each of five common filters.

    Words are case-sensitive and delimited by ASCII whitespace. A text is `short` if it has under 50 words,
    `repetitive` if under 65% of its words are distinct, `shouting` if over 5% of its characters are A-Z,
    `symbolic` if it contains any of `#$%&*|`, and `copied` if a row with a smaller id has the same text, in any
    partition. Null text is treated as empty. Rows that share an id are not duplicates of each other, and a null
    id is neither smaller nor greater than any other id.
    """
    text = col("text")
    n_words = size("words").cast("long")
    texts_df = docs.select(
        "doc_id", partition_col.alias("part"), sanitized_text().alias("text")
    )
    n_uppercase = length(regexp_replace(text, "[^A-Z]+", "")).cast("long")
    flags_df = materialize(
        computed_once(texts_df, words=regexp_extract_all(text, lit(r"\S+"), 0)).select(
            "doc_id",
            "part",
            (n_words < 50).alias("short"),
            (100 * size(array_distinct("words")).cast("long") < 65 * n_words).alias(
                "repetitive"
            ),
            (100 * n_uppercase > 5 * length(text).cast("long")).alias("shouting"),
            text.rlike("[#$%&*|]").alias("symbolic"),
            text_hash_key().alias("key"),
        )
    )
    canonical_ids_df = flags_df.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    canonical_ids_df = canonical_ids_df.filter(col("first") < col("last")).drop("last")
    is_duplicate = coalesce(col("doc_id") > col("first"), lit(False))
    return (
        lookup_join(flags_df, canonical_ids_df, ["key"])
        .withColumn("copied", is_duplicate)
        .drop("key", "first")
    )


def build_posting_lists(
    df: DataFrame,
    conditions: Sequence[Column],
    partition_col: Column,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Return one row per `part` and id range, with sorted `doc_ids` and a posting list per condition in `lists`.

    A posting is an index into `doc_ids`, so rows with duplicate or null ids remain separate documents. A null
    condition is treated as false, and a null partition value as the empty string.
    """
    flags = array(*(coalesce(condition, lit(False)) for condition in conditions))
    flagged_df = materialize(
        df.select(
            coalesce(partition_col.cast("string"), lit("")).alias("part"),
            "doc_id",
            monotonically_increasing_id().alias("row"),
            flags.alias("flags"),
        )
    )

    def build_range_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = (
            batch["flags"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        posting_lists = list_array(
            sizes_to_offsets(matches.sum(axis=0)),
            np.nonzero(matches.T)[1].astype(np.int32),
        )
        doc_ids = list_array([0, len(batch)], batch["doc_id"])
        return pa.record_batch(
            {
                "part": batch["part"][:1],
                "doc_ids": doc_ids,
                "lists": list_array([0, len(posting_lists)], posting_lists),
            }
        )

    def split_into_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_start, run_end in pairwise(
                [0, *pc.run_end_encode(batch["part"]).run_ends.to_pylist()]
            ):
                for start in range(run_start, run_end, range_rows):
                    yield build_range_postings(
                        batch[start : min(start + range_rows, run_end)]
                    )

    schema = StructType([flagged_df.schema["part"]]).add(
        "doc_ids", ArrayType(flagged_df.schema["doc_id"].dataType)
    )
    sorted_df = flagged_df.repartitionByRange(
        "part", "doc_id", "row"
    ).sortWithinPartitions("part", "doc_id", "row")
    return sorted_df.mapInArrow(
        split_into_ranges, schema.add("lists", ArrayType(ArrayType(IntegerType())))
    )


def _compute_range_counts(
    n_docs: int, failures: list[list[int]], labeled: list[list[int]]
) -> Iterator[tuple]:
    """Yield step counts, label losses and the Shapley sum for each (preceding filters bitmask, next filter) pair."""
    n = len(failures)
    removed_by_mask = [
        postings.union([failures[i] for i in range(n) if mask >> i & 1])
        for mask in range(1 << n)
    ]
    for filter_idx, failed in enumerate(failures):
        masks = [mask for mask in range(1 << n) if not mask >> filter_idx & 1]
        removed_counts = [
            len(postings.difference(failed, removed_by_mask[mask])) for mask in masks
        ]
        weights = (
            factorial(mask.bit_count()) * factorial(n - 1 - mask.bit_count())
            for mask in masks
        )
        shapley = sum(
            n_removed * weight for n_removed, weight in zip(removed_counts, weights)
        )
        labeled_failures = [
            postings.difference(failed, postings.difference(failed, ids))
            for ids in labeled
        ]
        for mask, n_removed in zip(masks, removed_counts):
            n_kept = n_docs - len(removed_by_mask[mask | 1 << filter_idx])
            lost_counts = (
                len(postings.difference(ids, removed_by_mask[mask]))
                for ids in labeled_failures
            )
            yield mask, filter_idx, n_kept, n_removed, len(
                failed
            ) - n_removed, removed_counts[-1], *lost_counts, shapley


def _compute_range_removals(
    failures: list[list[int]],
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield, for each filter in order, the postings it removes and the subset that fails no other filter."""
    for filter_idx, failed in enumerate(failures):
        removed = postings.difference(failed, postings.union(failures[:filter_idx]))
        yield removed, postings.difference(
            removed, postings.union(failures[filter_idx + 1 :])
        )


def find_removed_documents(
    df: DataFrame,
    filters: Mapping[str, Column],
    partition_col: Column,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Return the documents that `audit_filters` counts as removed when the filters run in the given order.

    Each removed row has its `part` and `doc_id`, the 1-based `step` and the `filter` that remove it, and whether it
    fails no other filter (`is_unique`): those rows would be kept if that filter were dropped. Only one ordering is
    evaluated, so the number of filters is unlimited. Nulls and duplicates are handled as in `audit_filters`.
    """
    if not filters:
        raise ValueError("Can list the removals of one or more filters, not 0")
    names = list(filters)
    ranges_df = build_posting_lists(
        df, list(filters.values()), partition_col, range_rows
    )

    def list_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition, doc_ids, posting_lists in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for filter_idx, (removed, unique) in enumerate(
                _compute_range_removals(posting_lists.as_py())
            ):
                yield pa.record_batch(
                    {
                        "part": pa.repeat(partition, len(removed)),
                        "doc_id": doc_ids.values.take(np.array(removed, np.int32)),
                        "step": np.full(len(removed), filter_idx + 1, np.int32),
                        "filter": pa.repeat(names[filter_idx], len(removed)),
                        "is_unique": np.isin(removed, unique),
                    }
                )

    schema = StructType([ranges_df.schema["part"]]).add(
        "doc_id", ranges_df.schema["doc_ids"].dataType.elementType
    )
    removal_schema = StructType.fromDDL("step int, filter string, is_unique boolean")
    return ranges_df.mapInArrow(list_removals, StructType([*schema, *removal_schema]))


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    partition_col: Column,
    labels: Mapping[str, Column] | None = None,
    separator: str = "",
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Return counts per `part`, `filter_order` (the filter names joined by `separator`) and 1-based `step`.

    `filters` are the conditions under which a row fails, and `labels` select rows whose removal should be tracked.
    Within the partition, each step counts the documents that are `kept` after it, are `removed` by it, fail its
    filter but were already removed (`redundant`), fail only its filter (`unique_fails`), and are removed by it and
    labeled (`<label>_lost`). `shapley` is the number of documents its filter removes, summed over all orderings.

    Every row counts as a document, including duplicates and null ids. A null condition is false, a null partition
    value becomes the empty string, and empty input returns no rows. `range_rows` does not affect the result.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"Can audit 1 to {MAX_FILTERS} filters, not {len(filters)}")
    names, labels = list(filters), labels or {}
    count_cols = [*_STEP_COUNTS, *(f"{label}_lost" for label in labels), "shapley"]
    columns = ["earlier", "filter", *count_cols]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition, n_docs, lists in zip(*batch.columns):
                lists = [ids.values.to_numpy().tolist() for ids in lists]
                counts = np.array(
                    list(
                        _compute_range_counts(
                            n_docs.as_py(), lists[: len(names)], lists[len(names) :]
                        )
                    )
                )
                yield pa.record_batch(
                    [pa.repeat(partition, len(counts)), *counts.T],
                    names=["part", *columns],
                )

    ranges_df = build_posting_lists(
        df, [*filters.values(), *labels.values()], partition_col, range_rows
    )
    totals_df = (
        ranges_df.select("part", size("doc_ids").alias("n_docs"), "lists")
        .mapInArrow(
            compute_partial_counts,
            ", ".join(["part string", *(f"`{name}` bigint" for name in columns)]),
        )
        .groupBy("part", "earlier", "filter")
        .agg(*(F.sum(f"`{name}`").alias(name) for name in count_cols))
    )
    steps = [
        (
            sum(1 << i for i in order[:position]),
            filter_idx,
            separator.join(names[i] for i in order),
            position + 1,
        )
        for order in permutations(range(len(names)))
        for position, filter_idx in enumerate(order)
    ]
    steps = create_local_dataframe(
        df.sparkSession,
        steps,
        "earlier bigint, filter bigint, filter_order string, step int",
    )
    step_counts_df = totals_df.join(broadcast(steps), ["earlier", "filter"])
    return step_counts_df.select(
        "part", "filter_order", "step", *(f"`{name}`" for name in count_cols)
    )
