"""Detect near-duplicate documents using SimHash, a byte-position inverted index and count filtering.

Two 64-bit fingerprints that differ in at most d bits have the same byte in at least 8 - d positions. The
index maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur in at least 8 - d
posting lists become candidates, which are then verified by Hamming distance.

A single index has only 2,048 posting lists, so the number of pairs would be quadratic in the corpus size. The
same bound allows sharding without losing recall: at least half of a pair's matching bytes, rounded up, fall
in one half of the fingerprint. Each combination of that many positions is an *anchor*. Fingerprints that match
on an anchor form a shard, which indexes the remaining positions. Fingerprints are deduplicated before indexing,
skewed shards are split into tiles of bounded size, and each task emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    xxhash64,
)

from centroidal.llm.batches import (
    Words,
    sizes_to_offsets,
    get_list_offsets,
    map_texts,
    offsets_to_parent_indices,
    concat_ranges,
    slices_by_size,
)
from centroidal.llm.components import connected_components, compute_local_star_edges
from centroidal.llm.corpus import document_key, pack_rows_with_keys, sanitized_text
from centroidal.operators.relational import broadcast_if_small
from centroidal.sources.paths import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Skewed shards are split into blocks of about this many fingerprints. Each tile holds two blocks.
BLOCK_ROWS = 256
_PAIRS_AT_ONCE = 1 << 19

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    n_words = np.diff(words.firsts)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = offsets_to_parent_indices(sizes_to_offsets(n_shingles))
    starts = concat_ranges(words.firsts[:-1], n_shingles)
    shingles = words.phrases(
        starts, starts + np.minimum(n_words, shingle_words)[text_ids]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Text with fewer than `shingle_words` words is a single shingle. Text with no words has fingerprint zero.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        sanitized_text(),
        "long",
    )


def _anchor_masks(anchor_bytes: int) -> list[int]:
    anchors = (
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, anchor_bytes)
    )
    return [
        int.from_bytes(
            bytes(255 * (i in anchor) for i in range(8)), "little", signed=True
        )
        for anchor in anchors
    ]


def _find_candidate_pairs(
    tiles: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs in each tile with at least `min_bytes` matching bytes outside its anchor."""
    fingerprints = tiles["members"].flatten().to_numpy()
    tile_ids = offsets_to_parent_indices(get_list_offsets(tiles["members"]))
    anchors = tiles["anchor"].to_numpy()[tile_ids]
    pairs = []
    for shift in range(0, 64, 8):
        rows = np.flatnonzero(anchors >> shift & 1 == 0)
        posting_keys = tile_ids[rows] * 256 + (fingerprints[rows] >> shift & 255)
        order = np.argsort(posting_keys, kind="stable")
        rows, posting_keys, next_positions = (
            rows[order],
            posting_keys[order],
            np.arange(1, len(rows) + 1),
        )
        n_successors = (
            np.searchsorted(posting_keys, posting_keys, "right") - next_positions
        )
        pairs.append(
            np.repeat(rows, n_successors) * len(tile_ids)
            + rows[concat_ranges(next_positions, n_successors)]
        )
    pairs, match_counts = np.unique(np.concatenate(pairs), return_counts=True)
    left, right = np.divmod(pairs[match_counts >= min_bytes], len(tile_ids))
    return fingerprints[left], fingerprints[right]


def _build_index_tiles(
    fingerprints: DataFrame, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Group fingerprints into tiles so that any two that match on an `anchor` share a `members` list."""
    entries = fingerprints.withColumn(
        "anchor", explode(lit(_anchor_masks(anchor_bytes)).cast("array<long>"))
    )
    entries = entries.withColumn("shard", col("fingerprint").bitwiseAND(col("anchor")))
    block_counts = entries.groupBy("anchor", "shard").agg(
        ceil(count("*") / BLOCK_ROWS).alias("blocks")
    )
    skewed_shards = broadcast_if_small(
        scratch.write(block_counts.filter(col("blocks") > 2)), row_bytes=32
    )
    n_blocks = coalesce("blocks", lit(1))
    own_block = col("own")
    other_block = col("other")
    return (
        entries.join(skewed_shards, ["anchor", "shard"], "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((own_block != other_block) | (n_blocks == 1))
        .groupBy(
            "anchor",
            "shard",
            least(own_block, other_block),
            greatest(own_block, other_block),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("anchor", "members")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Map distinct `fingerprint` values to their connected component's minimum (`root`), omitting the roots."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    shared_bytes = 8 - max_distance
    anchor_bytes = (shared_bytes + 1) // 2

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                np.diff(get_list_offsets(batch["members"])) ** 2, _PAIRS_AT_ONCE
            ):
                left, right = _find_candidate_pairs(
                    batch[chunk], shared_bytes - anchor_bytes
                )
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield pa.record_batch(
                    list(compute_local_star_edges(left[is_match], right[is_match])),
                    names=["node", "root"],
                )

    edges = _build_index_tiles(fingerprints, anchor_bytes, scratch).mapInArrow(
        find_edges, "node bigint, root bigint"
    )
    return connected_components(edges, scratch).withColumnRenamed("node", "fingerprint")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's minimum key as `leader` (null for singletons)."""
    rows = scratch.write(
        docs.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    distinct = scratch.write(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("size")
        )
    )
    roots = broadcast_if_small(
        link_fingerprints(distinct.select("fingerprint"), max_distance, scratch), 24
    )
    membership = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = membership.groupBy("root").agg(
        F.min("key").alias("leader"), F.sum("size").alias("size")
    )
    groups = broadcast_if_small(
        scratch.write(groups.filter(col("size") > 1)), row_bytes=64
    )
    rows_with_roots = rows.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return rows_with_roots.join(groups, "root", "left")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and empty texts have
    fingerprint zero and are matched like any other text. Duplicate rows are each returned and counted.
    """
    with Scratch() as scratch:
        return materialize(
            _with_canonical_keys(docs, shingle_words, max_distance, scratch).select(
                "key.doc_id",
                "fingerprint",
                coalesce("leader", "key")["doc_id"].alias("component_id"),
                coalesce("size", lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from `find_near_duplicate_groups`.

    If several rows share that id and text, only one is kept.
    """
    with Scratch() as scratch:
        group_members = _with_canonical_keys(
            docs, shingle_words, max_distance, scratch
        ).filter(col("leader").isNotNull())
        key_counts = group_members.groupBy(
            "key", (col("key") == col("leader")).alias("leads")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter(~col("leads") | (col("count") > 1))
        )
    rows = pack_rows_with_keys(docs, key=document_key())
    tied_keys = duplicate_keys.filter("leads").select("key")
    deduped = rows.join(
        broadcast_if_small(duplicate_keys.select("key"), row_bytes=48),
        "key",
        "left_anti",
    )
    if n_tied_keys := tied_keys.count():
        tied_rows = rows.join(
            broadcast_if_small(tied_keys, 48, n_tied_keys), "key", "left_semi"
        )
        deduped = deduped.unionByName(
            tied_rows.groupBy("key").agg(
                min_by("row", col("row").cast("string")).alias("row")
            )
        )
    return deduped.select("row.*")
