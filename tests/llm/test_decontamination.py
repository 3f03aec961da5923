import math
import random
from collections import Counter
from functools import cache, reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from centroidal.llm import decontamination
from centroidal.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    fingerprint,
)
from centroidal.llm.queries import benchmark_contamination
from centroidal.operators import relational
from centroidal.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    make_prose,
    with_clashing_values,
    random_word,
)

# Synthetic benchmark items. Three of them share a template prefix.
TEMPLATE = "Which of the following statements is true about"
ITEMS = [
    (1, make_prose(501, 6)),
    (2, make_prose(502, 2)),
    (3, f"{TEMPLATE} {make_prose(503, 3)}"),
    (4, f"{TEMPLATE} {make_prose(504, 1)}"),
    (5, f"{TEMPLATE} {make_prose(505, 16)}"),
    (6, make_prose(502, 2)),
    (7, "two words"),
    (8, None),
    (9, "?!"),
    (None, "la la la la la la la la"),
]


def benchmark_frame(spark, items=ITEMS):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@cache
def shingles(text: str | None, width: int) -> list[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ngrams = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), ngram, 42
        )
        for ngram in ngrams
    ]


def reference_simhash(hashes: list[int]) -> int:
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force(text: str | None, config: MatchConfig) -> list[tuple]:
    """Return the best match per benchmark item by comparing every window with every item."""
    width = config.shingle_words
    item_texts = {item for _, item in ITEMS if shingles(item, width)}
    doc_freq = Counter(
        shingle for item in item_texts for shingle in set(shingles(item, width))
    )

    def idf_weight(counts: Counter) -> int:
        return sum(
            n * round(1000 * math.log1p(len(item_texts) / max(doc_freq[s], 1)))
            for s, n in counts.items()
        )

    doc_shingles, matches = shingles(text, width), []
    for item_id, item in ITEMS:
        item_shingles = shingles(item, width)
        candidates = []
        for start in (
            range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
            if set(doc_shingles) & set(item_shingles)
            else ()
        ):
            window = doc_shingles[start : start + len(item_shingles)]
            similarity = idf_weight(
                Counter(window) & Counter(item_shingles)
            ) / idf_weight(Counter(window) | Counter(item_shingles))
            distance = (
                reference_simhash(window) ^ reference_simhash(item_shingles)
            ).bit_count()
            if similarity >= config.threshold and distance <= config.radius:
                candidates.append((item_id, start, distance, similarity))
        matches += sorted(candidates, key=lambda match: -match[3])[:1]
    return sorted_rows(matches)


def make_edited_copies() -> list[tuple]:
    rng, rows = random.Random(5), []
    for doc_id in range(100, 180):
        words = rng.choice(ITEMS[:5])[1].split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [random_word(rng)] * rng.randint(
                0, 1
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_prose(doc_id, rng.choice([0, 1, 15, 17])),
                        *words,
                        make_prose(-doc_id, doc_id % 2),
                    ]
                ),
            )
        )
    return rows


@pytest.mark.parametrize("size", [1, 2, 126, 127, 128, 40_000])
def test_fingerprint_is_the_bitwise_majority(spark, size):
    rng = np.random.default_rng(size)
    hash_lists = [rng.integers(-(2**63), 2**63, size).tolist(), [-1] * size, [0] * size]
    hashes_df = create_local_dataframe(
        spark, [(hashes,) for hashes in hash_lists], "hashes array<bigint>"
    )
    actual = [
        row[0] % 2**64
        for row in hashes_df.select(fingerprint(col("hashes"), size)).collect()
    ]
    assert actual == [
        reference_simhash([value % 2**64 for value in hashes]) for hashes in hash_lists
    ]


@pytest.mark.parametrize(
    "matching, cramped",
    [(MatchConfig(), False), (MatchConfig(5, threshold=0.6, radius=7), True)],
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, matching, cramped):
    if cramped:
        monkeypatch.setattr(decontamination, "STRETCH_SHINGLES", 1)
        monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    rows = [
        *EDGE_CASE_ROWS,
        *make_edited_copies(),
        *[(20, f"{ITEMS[1][1].upper()} -- {ITEMS[0][1].replace(' ', ',  ')}")] * 2,
        (None, f"{EDGE_CASE_ROWS[-1][1]} {ITEMS[1][1]}"),
        (21, "just two words here"),
        (22, "la " * 40),
    ]
    actual = find_contamination(
        documents_frame(spark, rows), benchmark_frame(spark), matching
    ).collect()
    expected = [(doc_id, brute_force(text, matching)) for doc_id, text in rows]
    assert sorted_rows(
        (row.doc_id, sorted_rows(row.matches)) for row in actual
    ) == sorted_rows(expected)
    assert all(
        row.contaminated == (row.similarity > 0) == bool(row.matches) for row in actual
    )
    assert sum(0 < row.similarity < 1 for row in actual) >= 5


def test_filter_drops_only_contaminated_rows(spark):
    docs = documents_frame(
        spark, [*EDGE_CASE_ROWS, (7, f"So: {ITEMS[0][1]}"), (None, ITEMS[2][1])]
    )
    assert sorted_rows(
        drop_contaminated(docs, benchmark_frame(spark, ITEMS[:6]))
    ) == with_clashing_values(EDGE_CASE_ROWS)


def test_passage_matching_detects_truncated_items(spark):
    words = ITEMS[0][1].split()
    rows = [
        (1, f"{make_prose(1)} {' '.join(words[-10:])}"),
        (2, f"{' '.join(words[20:29])} {make_prose(2)}"),
    ]
    clean_df = drop_contaminated(
        documents_frame(spark, rows), benchmark_frame(spark), passage_words=10
    )
    assert sorted_rows(clean_df) == with_clashing_values(rows[1:])


def test_detects_one_word_edits_and_three_word_items_and_reports_shorter_items(
    spark, medium_data
):
    items = list(
        enumerate(pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist())
    )
    rng = random.Random(2)

    def replace_random_word(item: str) -> str:
        words = item.split()
        words[rng.randrange(len(words))] = random_word(rng)
        return " ".join(words)

    rows = [
        (
            i,
            f"{make_prose(i)} {replace_random_word(rng.choice(items)[1])} {make_prose(-i)}",
        )
        for i in range(1, 201)
    ]
    benchmark_df = benchmark_frame(
        spark, [*items, (-1, "just three words"), (-2, "two words")]
    )
    result = find_contamination(
        documents_frame(spark, [*rows, (0, "Here are just three words of it.")]),
        benchmark_df,
    )
    contaminated_ids = {row.doc_id for row in result.filter("contaminated").collect()}
    assert 0 in contaminated_ids and len(contaminated_ids) > 0.9 * len(rows)
    assert decontamination.find_too_short_items(benchmark_df).collect() == [
        (-2, "two words")
    ]


def test_half_matching_detects_truncated_and_edited_items_but_ignores_shared_templates(
    spark,
):
    # Synthetic items: the last two consist mostly of a shared instruction.
    words = ITEMS[0][1].split()
    instruction = make_prose(600, 3)
    items = [
        *ITEMS[:6],
        *ITEMS[7:],
        ITEMS[0],
        *((10 + n, f"{instruction} {make_prose(600 + n, n)}") for n in (1, 2)),
    ]
    middle = len(words) // 2
    rows = [
        (101, " ".join([*words[: middle + 2], make_prose(1)])),
        (102, " ".join(["one", "two", *words[middle:], make_prose(2)])),
        (103, " ".join([*words[:middle], *["interrupted"] * 40, *words[middle:]])),
        (104, f"{make_prose(3)} {instruction} {make_prose(4)}"),
        (105, " ".join([*ITEMS[1][1].split()[:9], make_prose(5)])),
        (106, " ".join([*ITEMS[1][1].split()[:10], make_prose(6)])),
    ]
    actual = find_contamination(
        documents_frame(spark, [*EDGE_CASE_ROWS, *rows]),
        benchmark_frame(spark, items),
        with_halves=True,
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + len(rows) and not any(
        row.matches or row.similarity for row in actual
    )
    assert {row.doc_id: row.half_matches for row in actual if row.contaminated} == {
        101: [(1, 1, 0, 0, 1.0)],
        102: [(1, 2, 2, 0, 1.0)],
        103: [(1, 1, 0, 0, 1.0), (1, 2, middle + 40, 0, 1.0)],
        106: [(2, 1, 0, 0, 1.0), (6, 1, 0, 0, 1.0)],
    }


def test_empty_tables(spark):
    assert drop_contaminated(
        documents_frame(spark, EDGE_CASE_ROWS), benchmark_frame(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(documents_frame(spark, []), benchmark_frame(spark)).count()
        == 0
    )


def test_sample_contamination_matches_substring_search(spark, medium_data, sample_rows):
    items = pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        doc_id for doc_id, text in sample_rows if any(item in text for item in items)
    }
    assert expected_ids == {
        row.doc_id
        for row in benchmark_contamination(spark, medium_data)
        .filter("contaminated")
        .collect()
    }
    assert expected_ids
