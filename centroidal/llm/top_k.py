"""Exact top-k inner-product search, implemented as a dual-tree search over two distributed cover trees.

Queries and data use the same index structure. The top level of a tree is a set of *cells* around pivots, which
Spark uses to partition the rows. Each cell holds one subtree of bounded size, or several if it has too many
rows. The data subtrees are read in place, and the query subtrees are broadcast in blocks of bounded size.
Every query subtree first searches one promising data subtree to get a lower bound (threshold) on each query's
kth score. Each task then searches all its data subtrees for the block, raising the thresholds as it goes:
a node pair is pruned when its covering radii show that it cannot beat the query node's lowest threshold. A task
emits only its top k hits per query, so no vectors are shuffled after the indexes are built.

Pivots are chosen from a bounded sample. They affect pruning efficiency but not the results.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    forall,
    get,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from centroidal.functions.numbers import is_finite
from centroidal.llm.batches import (
    sizes_to_offsets,
    get_list_offsets,
    slices_by_size,
    struct_array,
)
from centroidal.llm.cover_tree import (
    EXACT_DOUBLE_LIMIT,
    NO_SCORE,
    CoverTree,
    DualSearch,
    farthest_first_traversal,
    squared_distances,
)
from centroidal.operators.relational import top_n_per_group
from centroidal.session import core_count
from centroidal.sources.paths import Scratch, materialize

MAX_TREE_COORDINATES = 1 << 18
PIVOT_SAMPLE_ROWS = 8192
QUERY_BLOCK_BYTES = 8 << 20

_SAMPLE_ROWS_PER_CELL = 8
_MAX_CHUNK_ELEMENTS = 1 << 20
_SUBTREES_PER_TASK = 256

# Squared distances between vectors with larger norms would overflow a double.
_MAX_VECTOR_NORM = 1e150


class _VectorIndex(NamedTuple):
    subtrees: DataFrame  # Columns: subtree, tree
    pivots: np.ndarray
    first_subtree: (
        np.ndarray
    )  # First subtree id of each cell, followed by the total subtree count


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite vector. Integer vectors stay integral to preserve precision."""
    is_integer = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<long>" if is_integer else "array<double>")
    df = df.select(col("vec_id").cast("long"), vector)
    return df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda x: is_finite(x.cast("double")))
    )


def _vectors_to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < np.diff(get_list_offsets(vectors))[:, None]] = values
    return matrix


def _build_index(
    df: DataFrame,
    n_rows: int,
    dimensions: int,
    tree_rows: int,
    sample_rows: int,
    scratch: Scratch,
) -> _VectorIndex:
    n_cells = max(
        1, min(math.ceil(n_rows / tree_rows), sample_rows // _SAMPLE_ROWS_PER_CELL)
    )
    sample = (
        df.orderBy(xxhash64("vec_id")).limit(n_cells * _SAMPLE_ROWS_PER_CELL).toArrow()
    )
    sample = _vectors_to_matrix(sample["vector"].combine_chunks(), dimensions).astype(
        np.float64
    )
    pivots = sample[farthest_first_traversal(sample, 0.5, n_cells)[0]]

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        points = _vectors_to_matrix(vectors, dimensions).astype(np.float64)
        cell = squared_distances(points, pivots).argmin(axis=1)
        return struct_array(cell=cell, length=np.linalg.norm(points, axis=1))

    @arrow_udf("cell bigint, length double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        chunks = slices_by_size(
            np.full(len(vectors), dimensions + len(pivots)), _MAX_CHUNK_ELEMENTS
        )
        return pa.concat_arrays(
            [find_nearest_pivots(vectors[chunk]) for chunk in chunks]
        )

    def build_subtree(members: pa.Table) -> pa.Table:
        tree = CoverTree.build(
            members["vec_id"].to_numpy(),
            _vectors_to_matrix(members["vector"].combine_chunks(), dimensions),
        )
        return pa.table({"subtree": members["subtree"][:1], "tree": [tree.to_bytes()]})

    assigned = df.select(
        "*",
        assign_cells("vector").alias("at"),
        monotonically_increasing_id().alias("row"),
    )
    assigned = scratch.write(assigned.select("vec_id", "vector", "row", "at.*"))
    cell_stats = assigned.groupBy("cell").agg(count("*"), F.max("length")).collect()
    nonempty_cells, cell_sizes, max_norms = map(np.array, zip(*sorted(cell_stats)))
    if max_norms.max() > _MAX_VECTOR_NORM:
        raise ValueError(f"Cannot index a vector longer than {_MAX_VECTOR_NORM}")
    subtree_counts = np.zeros(len(pivots), np.int64)
    subtree_counts[nonempty_cells] = -(-cell_sizes // tree_rows)
    cell = col("cell").cast("int")
    subtree_id = get(lit(sizes_to_offsets(subtree_counts)), cell) + pmod(
        xxhash64("row"), get(lit(subtree_counts), cell)
    )
    n_subtrees = int(subtree_counts.sum())
    n_tasks = max(
        min(core_count(df.sparkSession), n_subtrees), n_subtrees // _SUBTREES_PER_TASK
    )
    members = assigned.select(
        subtree_id.alias("subtree"), "vec_id", "vector"
    ).repartition(n_tasks, "subtree")
    subtrees = scratch.write(
        members.groupBy("subtree").applyInArrow(
            build_subtree, "subtree bigint, tree binary"
        )
    )
    scratch.release(assigned)
    return _VectorIndex(
        subtrees,
        pivots[nonempty_cells],
        sizes_to_offsets(subtree_counts[nonempty_cells]),
    )


def _iter_query_blocks(
    queries: _VectorIndex, block_bytes: int
) -> Iterator[dict[int, bytes]]:
    """Yield blocks of serialized query subtrees, keyed by subtree id."""
    trees_per_block = max(
        1, block_bytes // queries.subtrees.agg(F.max(length("tree"))).first()[0]
    )
    for start in range(0, queries.first_subtree[-1], trees_per_block):
        yield dict(
            queries.subtrees.filter(
                col("subtree").between(start, start + trees_per_block - 1)
            ).collect()
        )


def _initial_score_thresholds(
    block: Broadcast, queries: _VectorIndex, data: _VectorIndex, k: int
) -> dict[int, np.ndarray]:
    """Return each query's kth score in one data subtree, chosen round-robin from the most promising cell."""
    query_tree_ids = np.array(list(block.value))
    query_pivots = queries.pivots[
        np.searchsorted(queries.first_subtree, query_tree_ids, "right") - 1
    ]
    cells = (query_pivots @ data.pivots.T).argmax(axis=1)
    seed_tree_ids = (
        data.first_subtree[cells] + query_tree_ids % np.diff(data.first_subtree)[cells]
    )

    def search_seed_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seed_tree_id, serialized in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            tree = CoverTree.from_bytes(serialized.as_py())
            for query_tree_id in query_tree_ids[seed_tree_ids == seed_tree_id.as_py()]:
                search = DualSearch(
                    CoverTree.from_bytes(block.value[query_tree_id]), k
                ).visit(tree)
                yield pa.record_batch(
                    {"subtree": [query_tree_id], "floors": [search.floors.tobytes()]}
                )

    seed_trees = data.subtrees.filter(col("subtree").isin(seed_tree_ids.tolist()))
    thresholds = seed_trees.mapInArrow(
        search_seed_trees, "subtree bigint, floors binary"
    ).collect()
    return {
        query_tree_id: np.frombuffer(buffer) for query_tree_id, buffer in thresholds
    }


def _build_hits_batch(query_ids: np.ndarray, search: DualSearch) -> pa.RecordBatch:
    """Build a batch of search hits. `loss` is the sort key, and `exact_loss` breaks ties caused by rounding to double."""
    hit_indices = np.nonzero(search.scores > NO_SCORE)
    scores = [int(score) for score in search.scores[hit_indices].tolist()]
    exact_losses = [
        (
            (2**1000 - score).to_bytes(126, "big")
            if abs(score) > EXACT_DOUBLE_LIMIT
            else None
        )
        for score in scores
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[hit_indices[0]],
            "vec_id": search.ids[hit_indices],
            "score": pa.array(
                [score if -(2**63) <= score < 2**63 else None for score in scores],
                pa.int64(),
            ),
            "loss": 0.0 - np.array(scores, np.float64),
            "exact_loss": pa.array(exact_losses, pa.binary()),
        }
    )


def _search_block(
    trees: dict[int, bytes],
    queries: _VectorIndex,
    data: _VectorIndex,
    k: int,
    scratch: Scratch,
) -> DataFrame:
    """Search all data subtrees for one block of query subtrees and return the ranked hits."""
    sc = data.subtrees.sparkSession.sparkContext
    block = sc.broadcast(trees)
    thresholds = sc.broadcast(_initial_score_thresholds(block, queries, data, k))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_trees = {
            tree_id: CoverTree.from_bytes(serialized)
            for tree_id, serialized in block.value.items()
        }
        searches = {
            tree_id: DualSearch(tree, k, thresholds.value[tree_id])
            for tree_id, tree in query_trees.items()
        }
        for serialized in (
            serialized for batch in batches for serialized in batch["tree"]
        ):
            tree = CoverTree.from_bytes(serialized.as_py())
            for search in searches.values():
                search.visit(tree)
        return (
            _build_hits_batch(query_trees[tree_id].ids, search)
            for tree_id, search in searches.items()
        )

    schema = (
        "query_id bigint, vec_id bigint, score bigint, loss double, exact_loss binary"
    )
    hits = data.subtrees.mapInArrow(search_partition, schema)
    top_hits = top_n_per_group(
        hits, ["query_id"], ["loss", "exact_loss", "vec_id"], k, "rank"
    )
    try:
        return scratch.write(top_hits.select("query_id", "rank", "vec_id", "score"))
    finally:
        block.destroy()
        thresholds.destroy()


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    tree_coordinates: int = MAX_TREE_COORDINATES,
    sample_rows: int = PIVOT_SAMPLE_ROWS,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return up to k highest inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer-valued `vector`, typed as integers or doubles; other columns are
    ignored. Ties are broken by the smaller id, and rows with the query's own id are excluded. Each subtree holds about
    `tree_coordinates` values, pivots are chosen from at most `sample_rows` rows, and `block_bytes` of query
    subtrees are broadcast at a time. These settings do not affect the result.

    Ranks are exact for scores of any magnitude. A `score` that overflows a long is null, but its row keeps
    its rank. Input rows are dropped only for a null id or vector, or a null or non-finite component. A vector norm
    above 1e150 raises an error. Shorter vectors, including empty ones, are zero-padded. Duplicate
    data rows are separate candidates. Queries are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, the result is empty.
    """
    data = _filter_valid_vectors(data)
    with Scratch() as scratch:
        queries = scratch.write(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        row_counts, max_sizes = zip(
            *(
                df.agg(count("*"), F.max(size("vector"))).first()
                for df in (queries, data)
            )
        )
        if not all(row_counts):
            return data.sparkSession.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score bigint"
            )
        dimensions = max(1, *max_sizes)
        query_index, data_index = (
            _build_index(
                df,
                n_rows,
                dimensions,
                max(k + 1, tree_coordinates // dimensions),
                sample_rows,
                scratch,
            )
            for df, n_rows in zip((queries, data), row_counts)
        )
        blocks = _iter_query_blocks(query_index, block_bytes)
        hits = [
            _search_block(trees, query_index, data_index, k, scratch)
            for trees in blocks
        ]
        return materialize(reduce(DataFrame.union, hits))
