import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from centroidal.llm.queries import paragraph_token_counts
from centroidal.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    fields,
    paragraphs,
)
from centroidal.llm.vocabularies import resolve_tokenizer_path
from centroidal.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    physical_plan,
)


@pytest.fixture(scope="module")
def offset_tokenizer() -> Tokenizer:
    """Load the same vocabulary with Hugging Face tokenizers, an independent reference for character offsets."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return tokenizer


def brute_force(tokenizer: Tokenizer, sections: list[str], rule: str) -> list[tuple]:
    spans = list(pairwise(accumulate(map(len, sections), initial=0)))
    token_offsets = tokenizer.encode(
        "".join(sections), add_special_tokens=False
    ).offsets
    contained, crossing, allocated = ([0] * len(sections) for _ in range(3))
    for start, end in token_offsets:
        overlaps = {
            i: n
            for i, (span_start, span_end) in enumerate(spans)
            if (n := min(end, span_end) - max(start, span_start)) > 0
        }
        for i, overlap in overlaps.items():
            (contained if len(overlaps) == 1 else crossing)[i] += 1
            assigned_section = (
                min(overlaps) if rule == "first" else max(overlaps, key=overlaps.get)
            )
            allocated[i] += (
                overlap / (end - start)
                if rule == "proportional"
                else i == assigned_section
            )
    allocated = [round(float(count), 6) for count in allocated]
    return [
        (i, *spans[i], contained[i], crossing[i], allocated[i], len(token_offsets))
        for i in range(len(sections))
    ]


def normalise_counts(counts):
    return sorted_rows(
        counts.drop("section").withColumn("n_tokens", F.round("n_tokens", 6))
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_crossing_field_boundaries_follow_allocation_rule(
    spark, ranks_path, offset_tokenizer, rule
):
    rows = [
        (1, "Hello wor", "ld, inter", "national"),
        (2, "th", None, "at is ab"),
        (3, "in", "for", "mation 🙂"),
        (4, None, None, None),
        (5, "中文", "没有", "空格"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, title string, lead string, body string"
    )
    counts = count_tokens(
        docs, fields(["title", "lead", "body"], separator=""), ranks_path, rule
    )
    expected = [
        (doc_id, *section)
        for doc_id, *field_values in rows
        for section in brute_force(
            offset_tokenizer, [value or "" for value in field_values], rule
        )
    ]
    assert normalise_counts(counts) == sorted_rows(expected)
    assert sum(row[5] for row in expected) >= 6


def test_separator_is_counted_in_preceding_field(spark, ranks_path):
    docs = create_local_dataframe(
        spark, [(1, "Title", "Some text")], "doc_id bigint, title string, body string"
    )
    counts = count_tokens(docs, fields(["title", "body"]), ranks_path)
    assert sorted_rows(counts.select("section", "end_char", "n_tokens")) == [
        ("body", 15, 2.0),
        ("title", 6, 2.0),
    ]


def test_paragraph_counts_match_brute_force_on_edge_cases(
    spark, ranks_path, offset_tokenizer
):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (11, "first\n\n\nsecond\n"),
        (12, "long " * 30_000 + "\nend"),
    ]
    expected = [
        (doc_id, *section)
        for doc_id, text in rows
        for section in brute_force(
            offset_tokenizer,
            re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""],
            ALLOCATION_RULES[1],
        )
    ]
    counts = count_tokens(
        documents_frame(spark, rows), paragraphs(col("text")), ranks_path
    )
    assert normalise_counts(counts) == sorted_rows(expected)


def test_handles_empty_table_without_shuffle_and_rejects_unknown_rule(
    spark, ranks_path
):
    docs = create_local_dataframe(spark, [], "doc_id bigint, text string")
    counts = count_tokens(docs, paragraphs(col("text")), ranks_path)
    assert counts.count() == 0 and "Exchange" not in physical_plan(counts)
    with pytest.raises(ValueError, match="rule"):
        count_tokens(docs, paragraphs(col("text")), ranks_path, "nearest")


def test_sample_paragraph_counts_sum_to_document_totals(
    spark, medium_data, sample_rows, whole_text_encoding
):
    totals = (
        paragraph_token_counts(spark, medium_data)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    assert dict(totals.collect()) == {
        i: len(whole_text_encoding.encode_ordinary(text)) for i, text in sample_rows
    }
