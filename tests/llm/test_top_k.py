import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from centroidal.llm.cover_tree import BASE, LEAF_POINTS, CoverTree, DualSearch
from centroidal.llm.queries import embedding_neighbours
from centroidal.llm.queries_sql import EMBEDDING_NEIGHBOURS
from centroidal.llm.top_k import top_inner_products
from centroidal.session import create_local_dataframe
from tests.llm.samples import sorted_rows


def make_clustered_vectors(
    count: int, dimensions: int = 6, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(99).normal(0, 300, (25, dimensions))
    return (
        centres[rng.integers(25, size=count)] + rng.normal(0, 12, (count, dimensions))
    ).astype(np.int64)


def vectors(spark, rows):
    schema = "vec_id bigint, vector array<bigint>, score int, cell int"
    return create_local_dataframe(spark, [(*row, 0, 0) for row in rows], schema)


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in candidates
            if i != query_id
        )
        scores = [
            (i, -neg_score if -(2**63) <= -neg_score < 2**63 else None)
            for neg_score, i in ranked[:k]
        ]
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(scores, 1)]
    return sorted_rows(rows)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3000), make_clustered_vectors(3000))
    centres = tree.balls().centres
    assert sorted(tree.ids) == list(range(3000)) and np.array_equal(
        tree.points, make_clustered_vectors(3000)[tree.ids]
    )
    for node in np.arange(len(centres))[:, None]:
        radius = tree.radii[node[0]]
        children = tree.children(node)
        assert np.linalg.norm(
            tree.points[tree.members(node)] - centres[node], axis=1
        ).max() == pytest.approx(radius)
        if not len(children):
            assert tree.sizes[node] <= LEAF_POINTS
            continue
        assert np.array_equal(tree.members(children), tree.members(node))
        assert (
            np.array_equal(centres[children[:1]], centres[node])
            and tree.radii[children].max() <= radius / BASE
        )
        pairwise_distances = np.linalg.norm(
            centres[children, None] - centres[children], axis=2
        )
        assert (
            pairwise_distances[~np.eye(len(children), dtype=bool)].min() > radius / BASE
        )


def test_dual_search_is_exact_and_prunes_most_pairs_of_clustered_data():
    query_tree = CoverTree.build(
        np.arange(-800, 0), make_clustered_vectors(800, seed=1)
    )
    search = DualSearch(query_tree, k=5).visit(
        CoverTree.build(np.arange(20_000), make_clustered_vectors(20_000))
    )
    scores = query_tree.points.astype(np.int64) @ make_clustered_vectors(20_000).T
    assert np.array_equal(search.ids, np.argsort(-scores, axis=1, kind="stable")[:, :5])
    assert search.pairs_scored < scores.size / 5


@pytest.mark.parametrize(
    "points",
    [make_clustered_vectors(1200), np.random.default_rng(2).integers(-1, 2, (1200, 3))],
)
def test_matches_brute_force_with_many_cells_skew_and_ties(spark, points):
    rows = [(i, points[0 if i % 3 == 0 else i].tolist()) for i in range(len(points))]
    size_options = {"tree_coordinates": 300, "block_bytes": 5000}
    actual = top_inner_products(
        vectors(spark, rows[::7]), vectors(spark, rows), k=4, **size_options
    )
    assert sorted_rows(actual) == brute_force(rows[::7], rows, 4)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [5]),
        (4, [1, 1, 9]),
        (4, [1, 1, 9]),
        (5, [10**9 + 1, 3]),
        (6, [10**9 + 3, 1]),
    ]
    valid_rows += [
        (9, [2**62, 2**62]),
        (10, [2**62, 2**62 + 1]),
        (11, [-(2**63), 0, 1]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    actual = top_inner_products(
        vectors(spark, [*valid_rows, *invalid_rows, (1, [7, 7])]),
        vectors(spark, valid_rows + invalid_rows),
        k=50,
    )
    assert sorted_rows(actual) == brute_force(
        list(dict(valid_rows).items()), valid_rows, 50
    )


@pytest.mark.parametrize(
    "queries, data", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_empty_result_when_no_neighbours_exist(spark, queries, data):
    actual = top_inner_products(vectors(spark, queries), vectors(spark, data), k=5)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert actual.count() == 0


def test_finite_embeddings_are_quantised_and_searched_regardless_of_magnitude(
    spark, tmp_path
):
    base_vectors = np.random.default_rng(3).normal(size=(150, 2)).tolist()
    rows = dict(enumerate(base_vectors)) | {
        0: [0.1, 0.1],
        2: [1e7, 0],
        50: [0, 1e7],
        3: [3e38, -1e-30],
        4: [3e38, 0],
    }
    rows |= {100: [-1e-30, 1 / 256], 150: [-3e38, 3e38]}
    table = pa.table(
        {
            "vec_id": list(rows),
            "embedding": pa.array(rows.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    quantised = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in table.to_pylist()
    ]
    assert sorted_rows(embedding_neighbours(spark, str(tmp_path))) == brute_force(
        quantised[::50], quantised, 5
    )


def test_sample_embeddings_with_invalid_rows_match_sql(spark, medium_data, tmp_path):
    table = pq.read_table(
        f"{medium_data}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_embeddings = [
        None,
        *(
            [value] + [9.0] * 63
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]
    table = pa.concat_tables(
        [
            table,
            pa.table(
                [[-50, -100, -150, -200, -250], invalid_embeddings], schema=table.schema
            ),
        ]
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", table)
        .sql(EMBEDDING_NEIGHBOURS)
        .fetchall()
    )
    assert sorted_rows(embedding_neighbours(spark, str(tmp_path))) == sorted_rows(
        expected
    )
