"""Exact substring deduplication: find and remove repeated byte strings with a sharded enhanced suffix array.

Two suffixes only need comparing if their first `min_bytes` match. Such windows have the same anchor (see
`anchors`), so the suffix array is sharded by anchor, and a shard needs only the segments around its anchors:

1. One scan records each segment's position and hashes. An anchor that occurs once cannot be in a repeat.
2. Identical segments are deduplicated into a *variant*, whose bytes are fetched once and sent to the anchor's shard.
3. The shard sorts their suffixes, traverses the LCP interval tree and keeps the left-diverse intervals (see
   `suffix_array`). These are the repeats that are maximal within their segments, with all their occurrences.
4. The results for each variant are joined back to all its occurrences.

A skewed anchor with too many variants for one shard, such as a boilerplate line in many different texts, is split:
its variants are processed recursively with longer anchors. An anchor as long as the window has only one variant.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from centroidal.llm.anchors import find_anchor_segments
from centroidal.llm.batches import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    chunk_batches,
)
from centroidal.llm.corpus import merge_ranges_agg, sanitized_text
from centroidal.llm.suffix_array import SuffixArray
from centroidal.operators.relational import broadcast_if_small, lookup_join, sparse_join
from centroidal.session import core_count
from centroidal.sources.paths import Scratch, materialize

MIN_BYTES = 400

# Maximum total size of the variants of one anchor. Suffix sorting needs about 100 times the input size in memory.
SHARD_BYTES = 1 << 20

# Anchor length as a fraction of the window, for the first pass and for each subsequent split.
_ANCHOR_SIZE_RATIOS = (0.25, 0.7, 0.95, 1)

# Anchors with few variants are batched into a suffix array of about this size. A task processes many batches.
_BATCH_BYTES = 1 << 16
_TASK_BYTES = 16 << 20

_VARIANT_KEY_COLUMNS = ["anchor", "variant"]


class _RepeatExtractor(NamedTuple):
    """Extracts results from a shard's repeats: `read` returns start offsets, end offsets and the extra `columns`."""

    read: Callable[[SuffixArray, np.ndarray], tuple[np.ndarray, np.ndarray, dict]]
    columns: Sequence[str] = ()


def _extract_covered_ranges(suffixes: SuffixArray, data: np.ndarray) -> tuple:
    return *suffixes.covered(suffixes.maximal_repeats()), {}


def _extract_occurrences(suffixes: SuffixArray, data: np.ndarray) -> tuple:
    repeats = suffixes.maximal_repeats()
    spans = zip(suffixes.places[repeats.firsts], repeats.lengths)
    digests = pa.array(
        [xxhash.xxh3_128_digest(data[start : start + size]) for start, size in spans],
        pa.binary(),
    )
    repeat_indices, starts = suffixes.occurrences(repeats)
    return (
        starts,
        starts + repeats.lengths[repeat_indices],
        {"piece": digests.take(repeat_indices)},
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a hash `key` and binary `text`. Rows with the same id and text share a key and a result."""
    key = struct(F.hash("doc_id").alias("name"), xxhash64("text").alias("content"))
    return docs.select(
        "doc_id", key.alias("key"), sanitized_text().cast("binary").alias("text")
    )


def _extract_anchor_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            text_indices, starts, ends, anchors = find_anchor_segments(
                data, offsets, window_bytes, anchor_bytes
            )
            segments = map(
                memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "copies": batch["copies"].take(text_indices),
                    "offset": (starts - offsets[text_indices]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors,
                    "variant": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, segments), np.uint64
                    ).view(np.int64),
                }
            )

    segment_schema = StructType.fromDDL(
        "copies bigint, offset int, size int, anchor bigint, variant bigint"
    )
    return texts.select("key", "copies", "text").mapInArrow(
        extract_segments, StructType([texts.schema["key"], *segment_schema])
    )


def _fetch_variant_texts(
    texts: DataFrame, variants: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each variant with its `text`, sliced from its first occurrence."""

    def slice_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            # Duplicate rows request the same variants, so deduplicate by key to emit them once.
            rows_by_key = {tuple(row["key"].values()): row for row in batch.to_pylist()}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "text": row["text"][request.pop("start") : request.pop("end")],
                        **request,
                    }
                    for row in rows_by_key.values()
                    for request in row["wanted"]
                ]
            )

    start = col("first.offset")
    request = struct(
        *_VARIANT_KEY_COLUMNS,
        "copies",
        start.alias("start"),
        (start + col("size")).alias("end"),
    )
    requests = scratch.write(
        variants.groupBy("first.key").agg(collect_list(request).alias("wanted"))
    )
    n_bytes = requests.agg(
        zeroifnull(F.sum(80 + 56 * F.size("wanted").cast("long")))
    ).first()[0]
    requested_texts = sparse_join(texts.select("key", "text"), requests, "key", n_bytes)
    return requested_texts.mapInArrow(
        slice_variants, "text binary, anchor bigint, variant bigint, copies bigint"
    )


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Batch anchor-sorted variants into {(anchor, variant): (text, copies)} dicts, never splitting an anchor."""
    buffer, buffer_bytes, current_anchor = {}, 0, None
    for batch in chunk_batches(batches):
        for text, anchor, variant, copies in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if anchor != current_anchor and buffer_bytes >= _BATCH_BYTES:
                yield buffer
                buffer, buffer_bytes = {}, 0
            buffer[anchor, variant], buffer_bytes, current_anchor = (
                (text, copies),
                buffer_bytes + len(text),
                anchor,
            )
    if buffer:
        yield buffer


def _scan_shards(
    variants: DataFrame, n_bytes: int, window_bytes: int, extractor: _RepeatExtractor
) -> DataFrame:
    """Build suffix arrays over the variants and apply `extractor`. `start` and `end` are relative to each variant."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_anchor(batches):
            texts, copies = zip(*batch.values())
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
                [len(text) for text in texts]
            )
            starts, ends, extra_columns = extractor.read(
                SuffixArray.build(data, offsets, np.array(copies), window_bytes), data
            )
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            start, end = (
                (positions - offsets[text_indices]).astype(np.int32)
                for positions in (starts, ends)
            )
            anchor, variant = np.array(list(batch), np.int64)[text_indices].T
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "variant": variant,
                    "start": start,
                    "end": end,
                    **extra_columns,
                }
            )

    n_partitions = max(core_count(variants.sparkSession), n_bytes // _TASK_BYTES)
    schema = ", ".join(
        ["anchor bigint, variant bigint, start int, end int", *extractor.columns]
    )
    return (
        variants.repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(scan_partition, schema)
    )


def _search(
    texts: DataFrame,
    anchor_sizes: Sequence[int],
    extractor: _RepeatExtractor,
    shard_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the key, start and end of the repeats in texts that each have a `key` and a count of `copies`.

    This pass uses the first of `anchor_sizes`; the rest are for splitting skewed anchors. The last is the window size.
    """
    window_bytes = anchor_sizes[-1]
    offset = col("offset")
    segments = scratch.write(
        _extract_anchor_segments(texts, window_bytes, anchor_sizes[0])
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter(col("total") > 1)
    )
    occurrences = scratch.write(
        lookup_join(segments, repeated_anchors, ["anchor"], "left_semi")
    )
    scratch.release(segments)
    variants = scratch.write(
        occurrences.groupBy(*_VARIANT_KEY_COLUMNS, "size").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "offset")).alias("first"),
        )
    )
    anchor_loads = variants.groupBy("anchor").agg(F.sum("size").alias("load"))
    is_skewed = (col("load") > shard_bytes) & lit(len(anchor_sizes) > 1)
    n_bytes, n_skewed = anchor_loads.agg(
        zeroifnull(F.sum("load")), count_if(is_skewed)
    ).first()
    results = []
    if n_skewed:
        skewed_anchors = broadcast_if_small(
            scratch.write(anchor_loads.filter(is_skewed).drop("load")), 32, n_skewed
        )
        skewed_texts = _fetch_variant_texts(
            texts, variants.join(skewed_anchors, "anchor", "left_semi"), scratch
        )
        skewed_texts = scratch.write(
            skewed_texts.select(
                struct(*_VARIANT_KEY_COLUMNS).alias("key"), "copies", "text"
            )
        )
        results.append(
            _search(skewed_texts, anchor_sizes[1:], extractor, shard_bytes, scratch)
            .select("key.*", "*")
            .drop("key")
        )
        variants = variants.join(skewed_anchors, "anchor", "left_anti")
    results.append(
        _scan_shards(
            _fetch_variant_texts(texts, variants, scratch),
            n_bytes,
            window_bytes,
            extractor,
        )
    )
    repeats = occurrences.select(*_VARIANT_KEY_COLUMNS, "key", "offset").join(
        reduce(DataFrame.unionByName, results), _VARIANT_KEY_COLUMNS
    )
    return repeats.withColumns(
        {name: offset + col(name) for name in ("start", "end")}
    ).drop(*_VARIANT_KEY_COLUMNS, "offset")


def _search_documents(
    texts: DataFrame,
    min_bytes: int,
    extractor: _RepeatExtractor,
    shard_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError(f"A repeat needs at least one byte, not {min_bytes}")
    anchor_sizes = sorted(
        {max(1, int(ratio * min_bytes)) for ratio in _ANCHOR_SIZE_RATIOS}
    )
    return _search(
        texts.withColumn("copies", lit(1).cast("long")),
        anchor_sizes,
        extractor,
        shard_bytes,
        scratch,
    )


def _merge_covered_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each key's ranges into maximal ranges, as `removed`. Long texts are pre-aggregated by region."""
    regions = ranges.groupBy("key", shiftright("start", 16)).agg(
        merge_ranges_agg().alias("removed")
    )
    return (
        regions.select("key", inline("removed"))
        .groupBy("key")
        .agg(merge_ranges_agg().alias("removed"))
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Return the bytes outside the ranges. Texts with nothing to remove are not sent to the Python worker."""

    @arrow_udf("binary")
    def remove_ranges_udf(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        def remove_ranges(text: bytes, starts: list[int], ends: list[int]) -> bytes:
            return b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )

        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([row[0] and remove_ranges(*row) for row in rows], pa.binary())

    return coalesce(
        remove_ranges_udf(
            when(ranges.isNotNull(), text), ranges["start"], ranges["end"]
        ),
        text,
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Each output row has its `doc_id`, its UTF-8 length `n_bytes`, the maximal byte ranges `removed`, the bytes `kept`,
    and those bytes decoded as `text`, with U+FFFD where a removal splits a character. All occurrences are removed,
    including the first, so no tie-breaking is needed. They may overlap or share a document, but never span documents.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row counts as a separate
    occurrence, so duplicate rows are all emptied, with or without an id. Other columns are ignored. A task needs a
    few times its longest text in memory, or 60 times if that repeats one byte. `shard_bytes` does not affect results.
    """
    texts = _select_keyed_texts(docs)
    with Scratch() as scratch:
        ranges = materialize(
            _merge_covered_ranges(
                _search_documents(
                    texts,
                    min_bytes,
                    _RepeatExtractor(_extract_covered_ranges),
                    shard_bytes,
                    scratch,
                )
            )
        )
    n_bytes = ranges.agg(
        zeroifnull(F.sum(80 + 32 * F.size("removed").cast("long")))
    ).first()[0]
    deduplicated = sparse_join(texts, ranges, "key", n_bytes, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        _remove_byte_ranges(col("text"), col("removed")).alias("kept"),
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_chain_heads(pieces: DataFrame) -> DataFrame:
    """Return the first of each chain of overlapping pieces that occur in the same texts at equal relative offsets."""
    first_occurrences = pieces.groupBy("piece").agg(
        F.min(struct("key", "start", "end")).alias("lead")
    )
    layout_hash = bit_xor(xxhash64("key", col("start") - col("lead.start"))).alias(
        "layout"
    )
    preceding_window = (
        Window.partitionBy("layout")
        .orderBy("lead")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(pieces, first_occurrences, ["piece"])
        .groupBy("piece", "lead")
        .agg(layout_hash)
        .withColumn("reach", F.max("lead.end").over(preceding_window))
        .filter(col("reach").isNull() | (col("reach") < col("lead.start")))
        .select("piece", "lead")
    )


def _compute_match_extensions(
    texts: DataFrame, pieces: DataFrame, covered_ranges: DataFrame
) -> DataFrame:
    """Count the bytes that all occurrences of each piece share to its `left` and `right`, within the covered ranges.

    The common prefix of many strings is that of their minimum and maximum, so tasks can aggregate before the shuffle.
    """

    def iter_contexts(row: dict) -> Iterator[dict]:
        span_starts = [span["start"] for span in row["removed"]]
        for piece in row["pieces"]:
            span = row["removed"][bisect_right(span_starts, piece["start"]) - 1]
            left = row["text"][span["start"] : piece["start"]]
            right = row["text"][piece["end"] : span["end"]]
            yield {"piece": piece["piece"], "left": left[::-1], "right": right}

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            context_rows = (
                context for row in batch.to_pylist() for context in iter_contexts(row)
            )
            while chunk := list(islice(context_rows, 64)):
                yield pa.RecordBatch.from_pylist(chunk)

    @arrow_udf("int")
    def common_prefix_length(minimums: pa.Array, maximums: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(commonprefix(pair))
                for pair in zip(minimums.to_pylist(), maximums.to_pylist())
            ],
            pa.int32(),
        )

    pieces_by_key = pieces.groupBy("key").agg(
        collect_list(struct("piece", "start", "end")).alias("pieces")
    )
    contexts = (
        texts.join(pieces_by_key, "key")
        .join(covered_ranges, "key")
        .mapInArrow(extract_contexts, "piece binary, left binary, right binary")
    )
    return contexts.groupBy("piece").agg(
        *(
            common_prefix_length(F.min(side), F.max(side)).alias(side)
            for side in ("left", "right")
        )
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `repeat_id`, `n_bytes`, `doc_id` and `start`.

    A maximal repeat cannot be extended in either direction without losing an occurrence. The enclosing repeat is
    listed for every duplicated substring of `min_bytes`, so the groups cover exactly what `remove_repeats` removes.
    Shards find a long repeat as a chain of pieces, the first of which is extended. Repeats nest, so many near
    duplicates of one text produce far more output rows than input rows. Edge cases follow `remove_repeats`.
    """
    texts = _select_keyed_texts(docs)
    extractor = _RepeatExtractor(_extract_occurrences, ["piece binary"])
    with Scratch() as scratch:
        pieces = scratch.write(
            _search_documents(
                texts, min_bytes, extractor, shard_bytes, scratch
            ).distinct()
        )
        heads = scratch.write(
            lookup_join(pieces, _find_chain_heads(pieces), ["piece"], "inner")
        )
        left = col("left")
        size = col("left") + col("end") - col("start") + col("right")
        groups = lookup_join(
            heads,
            _compute_match_extensions(texts, heads, _merge_covered_ranges(pieces)),
            ["piece"],
        ).select(
            xxhash64("lead.key", col("lead.start") - left, size).alias("repeat_id"),
            size.alias("n_bytes"),
            "key",
            (col("start") - left).alias("start"),
        )
        with_doc_ids = groups.distinct().join(texts.select("doc_id", "key"), "key")
        return materialize(
            with_doc_ids.select("repeat_id", "n_bytes", "doc_id", "start")
        )
