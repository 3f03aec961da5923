import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, length, lit

from centroidal.llm import repeated_spans
from centroidal.llm.queries import sentence_span_dedup
from centroidal.llm.repeated_spans import cut_repeated_spans, drop_repeated_spans
from centroidal.operators import relational
from centroidal.session import temporary_settings
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    make_prose,
    make_sentences,
    with_clashing_values,
)


def split_sentences(text: bytes) -> list[bytes]:
    sentences = [b""]
    for word in re.findall(rb"\S+\s*", text):
        sentences[-1] += word
        if b"\n" in word or re.search(rb"""[.!?]["')\]]?\s*\Z""", word):
            sentences.append(b"")
    return [sentence for sentence in sentences if sentence]


def brute_force(
    rows: list[tuple], span_sentences: int = 3, min_words: int = 16
) -> list[tuple]:
    """Deduplicate sentence spans and 51-word windows in document id order, as a reference implementation."""
    seen_spans = set()
    seen_windows = set()
    result = []
    for doc_id, text in sorted(rows):
        sentences, duplicate_indices = split_sentences(text.encode()), set()
        word_offsets = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
        for first in range(len(sentences)):
            words = ()
            for last in range(first, len(sentences)):
                words += tuple(sentences[last].lower().split())
                is_full_span = (
                    len(words) >= min_words and last - first + 1 >= span_sentences
                )
                if is_full_span or len(words) >= max(min_words, 20):
                    duplicate_indices.update(
                        range(word_offsets[first], word_offsets[last + 1])
                        if words in seen_spans
                        else ()
                    )
                    seen_spans.add(words)
                if is_full_span:
                    break
        words = text.encode().lower().split()
        for first in range(len(words) - 50):
            window = b" ".join(words[first : first + 51])
            duplicate_indices.update(
                range(first, first + 51) if window in seen_windows else ()
            )
            seen_windows.add(window)
        retained_words = (
            word
            for i, word in enumerate(re.findall(rb"\S+\s*", text.encode()))
            if i not in duplicate_indices
        )
        deduplicated = re.match(rb"\s*", text.encode())[0] + b"".join(retained_words)
        result.append(
            (doc_id, deduplicated.decode(), len(text) - len(deduplicated.decode()))
        )
    return sorted_rows(result)


def test_removes_later_duplicate_passages_and_keeps_short_repeats(spark):
    passage, (long_sentence,) = make_prose(1, 3), make_sentences(2, 1, words=55)
    rows = [
        (
            2,
            f"Été. {passage.replace(' ', '  ').replace('b', 'B')}\nStays. Yes. No. So.",
        ),
        (1, f"{passage} {long_sentence} Yes. No. So."),
        (3, f"Intro\n{long_sentence}"),
    ]
    actual = {
        row.doc_id: row
        for row in cut_repeated_spans(documents_frame(spark, rows)).collect()
    }
    assert [actual[i].text for i in (1, 2, 3)] == [
        rows[1][1],
        "Été. Stays. Yes. No. So.",
        "Intro\n",
    ]
    assert actual[1].removed == [] and actual[2].removed == [
        (7, rows[0][1].encode().index(b"Stays"))
    ]


def test_removes_repeated_banner_of_short_sentences(spark):
    banner = "We use cookies. They help us. Accept them all? You can change this at any time."
    rows = [(i, f"{make_prose(i)} {banner}") for i in range(3)]
    actual = cut_repeated_spans(documents_frame(spark, rows)).select(
        "doc_id", "n_removed_chars"
    )
    assert sorted_rows(actual) == [(0, 0), (1, len(banner)), (2, len(banner))]


@pytest.mark.parametrize(
    "span_sentences, min_words, broadcast_bytes",
    [(3, 20, 1 << 20), (3, 0, 1 << 20), (2, 4, 0)],
)
def test_recombined_sentences_match_brute_force(
    spark, monkeypatch, span_sentences, min_words, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    sentence_pool = [
        "No!",
        '"Why?"',
        "and so",
        *make_sentences(4, 3),
        *make_sentences(5, 2, words=3),
        *make_sentences(6, 1, words=21),
    ]
    separators = [" ", " ", "\n", " \t"]
    rows = [
        (
            i,
            "".join(
                rng.choice(separators) + rng.choice(sentence_pool)
                for _ in range(i % 23)
            ),
        )
        for i in range(150)
    ]
    actual = cut_repeated_spans(
        documents_frame(spark, rows), span_sentences, min_words
    ).drop("removed")
    assert sorted_rows(actual) == brute_force(rows, span_sentences, min_words)


@pytest.mark.parametrize("sentence_ends", [(), (25,), (18, 22, 26, 30)])
def test_removes_duplicates_over_fifty_words_regardless_of_sentence_boundaries(
    spark, sentence_ends
):
    words = [f"wörd{i}." if i in sentence_ends else f"wörd{i}" for i in range(51)]
    passage = " ".join(words)
    short_passage = " ".join(words[:50])
    rows = [
        (1, f"First {passage} here."),
        (2, f"Then {passage} again."),
        (3, f"Only {short_passage} now."),
    ]
    expected = [rows[0], (2, "Then again."), rows[2]]
    assert (
        sorted_rows(
            cut_repeated_spans(documents_frame(spark, rows)).select("doc_id", "text")
        )
        == expected
    )
    assert sorted_rows(
        drop_repeated_spans(documents_frame(spark, rows))
    ) == with_clashing_values(expected)


@pytest.mark.parametrize("batch_spans, broadcast_bytes", [(1 << 20, 1 << 20), (10, 0)])
def test_overlapping_and_periodic_excerpts_match_brute_force(
    spark, monkeypatch, batch_spans, broadcast_bytes
):
    monkeypatch.setattr(repeated_spans, "_BATCH_SPANS", batch_spans)
    monkeypatch.setattr(repeated_spans, "_MAX_RANKED", batch_spans)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(11)
    sources = [
        text.split()
        for text in (
            *make_sentences(12, 4, words=600),
            make_prose(13, 60),
            "la " * 200,
            "a b c " * 70,
        )
    ]

    def sample_excerpt() -> str:
        source = rng.choice(sources)
        return " ".join(
            source[rng.randrange(len(source)) :][: rng.choice([5, 50, 51, 52, 70, 140])]
        )

    rows = [(i, " ".join(sample_excerpt() for _ in range(i % 4))) for i in range(200)]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        actual = sorted_rows(
            cut_repeated_spans(
                documents_frame(spark, rng.sample(2 * rows, 2 * len(rows)))
            ).drop("removed")
        )
    assert actual == sorted_rows(2 * brute_force(rows))


@pytest.mark.parametrize("batch_spans", [10, 1 << 20])
def test_deduplication_is_independent_of_batching_and_row_order(
    spark, monkeypatch, batch_spans
):
    monkeypatch.setattr(repeated_spans, "_BATCH_SPANS", batch_spans)
    rng = random.Random(8)
    rows = [
        (i, " ".join(make_prose(rng.randrange(12), 4) for _ in range(i % 5)))
        for i in range(60)
    ]
    docs = documents_frame(spark, rng.sample(2 * rows, 2 * len(rows))).coalesce(1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual = sorted_rows(cut_repeated_spans(docs).drop("removed"))
    assert actual == sorted_rows(2 * brute_force(rows))


def test_passage_shared_by_all_documents_is_shuffled_once_per_batch(spark):
    def count_spans_by_repeated_flag(n_copies: int) -> dict[bool, int]:
        docs = documents_frame(
            spark, [(i, make_prose(9, 6)) for i in range(n_copies)]
        ).coalesce(1)
        return dict(
            repeated_spans._extract_spans(docs, 3, 20)
            .groupBy("repeated")
            .count()
            .collect()
        )

    assert count_spans_by_repeated_flag(500) == {
        False: count_spans_by_repeated_flag(1)[False],
        True: 499,
    }


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_edge_case_rows(spark, partitions):
    rows = [*EDGE_CASE_ROWS, (None, EDGE_CASE_ROWS[-1][1])]
    emptied_indices = (6, 7, len(rows) - 1)
    expected = [
        (i, "", len(text)) if row_index in emptied_indices else (i, text, 0)
        for row_index, (i, text) in enumerate(rows)
    ]
    docs = documents_frame(spark, rows).repartition(partitions)
    assert sorted_rows(cut_repeated_spans(docs).drop("removed")) == sorted_rows(
        expected
    )
    assert cut_repeated_spans(documents_frame(spark, [])).count() == 0


def test_filter_preserves_columns_updates_lengths_and_drops_emptied_rows(spark):
    docs = documents_frame(
        spark, [*EDGE_CASE_ROWS, (20, f"New. {make_prose(70)}")]
    ).withColumn("n_chars", length("text"))
    deduplicated = drop_repeated_spans(docs, length_column="n_chars")
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.drop("n_chars")) == with_clashing_values(
        [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[8:], (20, "New. ")]
    )
    assert deduplicated.filter(~length("text").eqNullSafe(col("n_chars"))).count() == 0
    array_column_result = drop_repeated_spans(
        docs.withColumn("n_chars", lit([7])), length_column="n_chars"
    )
    assert array_column_result.select("n_chars").distinct().collect() == [([7],)]


def test_sample_data_matches_brute_force(spark, medium_data, sample_rows):
    assert sorted_rows(
        sentence_span_dedup(spark, medium_data).drop("removed")
    ) == brute_force(sample_rows)
