import random

import numpy as np
import pytest
import xxhash

from centroidal.llm import near_duplicates
from centroidal.llm.components import connected_components
from centroidal.llm.near_duplicates import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from centroidal.llm.queries import simhash_components
from centroidal.operators import relational
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import Scratch
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    with_clashing_values,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices, using an all-pairs comparison."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    groups = [{i} for i in range(len(fingerprints))]
    for left, right in zip(
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    ):
        if groups[left] is not groups[right]:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    return groups


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        (
            doc_id,
            value,
            min((rows[i][0] for i in group if rows[i][0] is not None), default=None),
            len(group),
        )
        for (doc_id, _), value, group in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]


@pytest.mark.parametrize(
    "max_distance, block_rows", [(3, 256), (3, 8), (0, 256), (6, 40)]
)
def test_link_fingerprints_matches_all_pairs_comparison(
    spark, monkeypatch, max_distance, block_rows
):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng, values = random.Random(max_distance), set()
    for n_variants in (400, *[1] * 400):
        centre = rng.getrandbits(64)
        values.add(centre)
        for _ in range(n_variants):
            mutated_bytes = rng.sample(range(8), max_distance + rng.randint(0, 1))
            values.add(
                centre
                ^ sum(1 << 8 * byte + rng.choice([0, 7]) for byte in mutated_bytes)
            )
    values = [value - 2**63 for value in values]
    roots = [
        (value, min(values[i] for i in group))
        for value, group in zip(values, reference_components(values, max_distance))
    ]
    with Scratch() as scratch:
        actual = link_fingerprints(
            create_local_dataframe(spark, list(zip(values)), "fingerprint bigint"),
            max_distance,
            scratch,
        )
        assert sorted_rows(actual) == sorted_rows(
            pair for pair in roots if pair[0] != pair[1]
        )


def test_connected_components_resolves_long_chains_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    chains = [random.Random(0).sample(range(150), 150), list(range(200, 300))]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with Scratch() as scratch:
        actual = connected_components(
            create_local_dataframe(spark, edges, "node bigint, root bigint"), scratch
        )
        assert sorted_rows(actual) == sorted_rows(
            (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
        )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (
            11,
            EDGE_CASE_ROWS[-1][1].upper().replace("É", "é").replace("Ü", "ü") + " more",
        ),
    ]
    actual = [
        (i, value % 2**64, *rest)
        for i, value, *rest in find_near_duplicate_groups(
            documents_frame(spark, rows)
        ).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected_groups(rows))
    assert (11, reference_fingerprint(rows[-1][1]), 10, 2) in actual


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        EDGE_CASE_ROWS[3],
        EDGE_CASE_ROWS[10],
        (None, "one"),
        *((i, "Two words") for i in range(100, 400)),
    ]
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 8, 9, 10, 12, 13)]
    assert sorted_rows(
        drop_near_duplicates(documents_frame(spark, EDGE_CASE_ROWS + duplicates))
    ) == with_clashing_values(expected)


def test_empty_table(spark):
    assert (
        find_near_duplicate_groups(documents_frame(spark, [])).count()
        == drop_near_duplicates(documents_frame(spark, [])).count()
        == 0
    )


def test_sample_components(spark, medium_data, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", *rest)
        for doc_id, value, *rest in expected_groups(sample_rows)
    ]
    assert sorted_rows(simhash_components(spark, medium_data)) == sorted_rows(expected)
