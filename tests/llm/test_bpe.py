import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from centroidal.llm import bpe
from centroidal.llm.queries import bpe_round_trip
from centroidal.llm.vocabularies import ByteVocabulary
from centroidal.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents_frame, sorted_rows

FRAGMENTS = [
    *" \n\t \x85\x1f'.,!1é中🙂，",
    "  ",
    "'s",
    "'ll",
    "re",
    "the",
    "inter",
    "national",
    "2024",
    "́",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=25
)


@pytest.fixture(scope="module")
def vocabulary(ranks_path) -> ByteVocabulary:
    return ByteVocabulary(Path(ranks_path).read_bytes())


@settings(max_examples=1500, deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_and_matches_whole_text_encoding(
    vocabulary, whole_text_encoding, a, b, c
):
    a_ids, b_ids, c_ids = map(vocabulary.encode, (a, b, c))
    expected = whole_text_encoding.encode_ordinary(a + b + c)
    assert bpe.join(vocabulary, bpe.join(vocabulary, a_ids, b_ids), c_ids) == expected
    assert bpe.join(vocabulary, a_ids, bpe.join(vocabulary, b_ids, c_ids)) == expected
    assert bpe.encode_tree(vocabulary, a + b + c, leaf_chars=1) == expected


@pytest.mark.parametrize("unit", ["a", " ", "\n", "ab", "7", "=", "中", "' "])
def test_window_expands_when_text_has_no_stable_token_boundary(
    vocabulary, whole_text_encoding, unit
):
    text = f"x{unit * 3001}y"
    assert bpe.encode_tree(
        vocabulary, text, leaf_chars=100
    ) == whole_text_encoding.encode_ordinary(text)


@pytest.mark.parametrize("code_point", [0xC5C, 0x558])
def test_encode_tree_handles_newer_unicode_letter_at_split_point(
    vocabulary, whole_text_encoding, code_point
):
    left = "ab " * 400 + chr(code_point) + "'s"
    text = left + (" cd" * 500)[: len(left)]
    assert bpe.encode_tree(vocabulary, text) == whole_text_encoding.encode_ordinary(
        text
    )


def test_join_handles_contraction_after_any_code_point_in_planes_0_to_3(
    vocabulary, whole_text_encoding
):
    right = vocabulary.encode(" cd")
    for code_point in [*range(0xD800), *range(0xE000, 0x40000)]:
        left = f"a b c d e f g {chr(code_point)}'s"
        assert bpe.join(
            vocabulary, vocabulary.encode(left), right
        ) == whole_text_encoding.encode_ordinary(f"{left} cd")


def test_encodes_very_long_whitespace_runs(vocabulary, whole_text_encoding):
    text = "a" + "\n" * 100_007 + " b" + " " * 100_001
    assert vocabulary.encode(text) == whole_text_encoding.encode_ordinary(text)
    text = "\n" * 1_500_000 + "end"
    assert vocabulary.decode(vocabulary.encode(text)).decode() == text


@pytest.mark.parametrize("sizes", [{}, {"leaf_chars": 11, "segment_chars": 37}])
def test_edge_case_rows_round_trip_within_and_across_tasks(
    spark, ranks_path, whole_text_encoding, sizes
):
    result = bpe.decode(
        bpe.encode(documents_frame(spark, EDGE_CASE_ROWS), ranks_path, **sizes),
        ranks_path,
    )
    expected = [
        (i, whole_text_encoding.encode_ordinary(text or ""), (text or "").encode())
        for i, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(result) == sorted_rows(expected)
    assert sorted_rows(
        bpe.encode(
            documents_frame(spark, EDGE_CASE_ROWS), ranks_path, round_trip=True, **sizes
        )
    ) == sorted_rows(expected)


def test_handles_null_ids_invalid_bytes_and_empty_tables(spark, ranks_path):
    assert (
        bpe.decode(
            create_local_dataframe(spark, [(None,)], "ids array<int>"), ranks_path
        )
        .first()
        .decoded
        == b""
    )
    assert (
        bpe.decode(
            bpe.encode(documents_frame(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )
    # The text deliberately contains invalid UTF-8.
    corrupt_docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        bpe.decode(bpe.encode(corrupt_docs, ranks_path), ranks_path).first().decoded
        == "a�b".encode()
    )


def test_sample_round_trip(spark, medium_data, sample_rows, whole_text_encoding):
    def expected_summary(text: str) -> tuple:
        ids = whole_text_encoding.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    result = bpe_round_trip(spark, medium_data)
    assert result.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *expected_summary(text)) for doc_id, text in sample_rows
    )
