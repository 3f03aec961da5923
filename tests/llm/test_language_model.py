import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from centroidal.llm import language_model
from centroidal.llm.frequency_filter import build_pages, page_numbers, probe_counts
from centroidal.llm.language_model import PRIOR, score_texts, train_model
from centroidal.llm.queries import language_model_scores
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    make_sentences,
)


def ngrams(text: str | None, n: int) -> list[tuple]:
    tokens = [*["start"] * (n - 1), *(text or "").encode().lower().split(), "end"]
    return list(zip(*(tokens[shift:] for shift in range(n))))


def quantised(count: int) -> float:
    lower_bound = 1 << count.bit_length() >> 1
    return math.sqrt(lower_bound * (2 * lower_bound - 1))


class ExactModel:
    """Reference n-gram model that stores counts in a dictionary instead of the frequency filter."""

    def __init__(self, texts: list[str | None], order: int):
        self.texts, self.order = len(texts), order
        self.counts = Counter(
            gram
            for text in texts
            for n in range(1, order + 1)
            for gram in ngrams(text, n)
        )
        unigram_counts = [
            count for gram, count in self.counts.items() if len(gram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1

    def score(self, text: str | None, prior: float = PRIOR) -> tuple:
        ngram_counts = [self.counts[gram] for gram in ngrams(text, 1)]
        n_known = sum(count > 0 for count in ngram_counts)
        unigram_probs = smoothed_probs = [
            (count + 1) / self.denominator for count in ngram_counts
        ]
        for n in range(2, self.order + 1):
            context_counts = [self.texts, *ngram_counts[:-1]]
            ngram_counts = list(
                map(
                    min,
                    (quantised(self.counts[gram]) for gram in ngrams(text, n)),
                    context_counts,
                    ngram_counts,
                )
            )
            smoothed_probs = [
                (c + prior * p) / (context + prior)
                for c, p, context in zip(ngram_counts, smoothed_probs, context_counts)
            ]
        return (
            len(unigram_probs),
            n_known,
            sum(map(math.log10, unigram_probs)),
            sum(map(math.log10, smoothed_probs)),
        )


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 2**40)
    pages = build_pages(keys, counts)
    actual = probe_counts(pages, page_numbers(keys, len(pages)), keys)
    expected = list(map(quantised, counts.tolist()))
    assert (actual >= np.multiply(expected, 1 - 1e-12)).all() and np.mean(
        np.isclose(actual, expected)
    ) > 0.98
    assert (
        np.mean(
            probe_counts(pages, page_numbers(absent_keys, len(pages)), absent_keys) > 0
        )
        < 0.02
    )
    assert pages.nbytes < 3 * len(keys)


@pytest.mark.parametrize("order", [2, 3])
def test_edge_case_scores_match_with_and_without_broadcast(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "LOT_BYTES", 2000)
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 500)
    train_rows = EDGE_CASE_ROWS[:8] + EDGE_CASE_ROWS[-1:]
    model = train_model(documents_frame(spark, train_rows), order)
    exact_model = ExactModel([text for _, text in train_rows], order)
    actual = sorted_rows(
        score_texts(documents_frame(spark, EDGE_CASE_ROWS), model, prior=5.0)
    )
    assert actual == sorted_rows(
        score_texts(
            documents_frame(spark, EDGE_CASE_ROWS),
            model,
            prior=5.0,
            max_broadcast_bytes=0,
        )
    )
    for row, expected in zip(
        actual,
        sorted_rows((i, *exact_model.score(text, 5.0)) for i, text in EDGE_CASE_ROWS),
        strict=True,
    ):
        assert row[:4] == pytest.approx(expected[:4])
        assert row[4] == pytest.approx(expected[4], rel=0.03) and row[4] <= 0


def test_small_model_scores_many_batches_and_probes_are_deduplicated_per_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "LOT_BYTES", 1000)
    rows = [*enumerate(make_sentences(2, 100)), *[(7, "again " * 20)] * 200]
    docs = documents_frame(spark, rows)
    model = train_model(documents_frame(spark, rows[50:150]))
    assert sorted_rows(score_texts(docs, model, max_broadcast_bytes=0)) == sorted_rows(
        score_texts(docs, model)
    )

    batched_df, n_batches = language_model._assign_batches(
        documents_frame(spark, rows[100:])
    )
    assert (
        n_batches > 20
        and max(row["count"] for row in batched_df.groupBy("lot").count().collect())
        < 30
    )
    # The text has two distinct unigrams and three distinct bigrams.
    assert (
        sum(
            row.n_keys
            for row in language_model._build_probes(
                batched_df.groupBy("lot"), 2, 4
            ).collect()
        )
        <= 5 * n_batches
    )


def test_held_out_texts_score_higher_than_shuffled_copies(spark):
    rng = random.Random(1)
    sentences = make_sentences(0, 60)
    texts = [" ".join(rng.choices(sentences, k=10)) for _ in range(220)]
    model = train_model(documents_frame(spark, list(enumerate(texts[:200]))))
    shuffled_texts = [" ".join(rng.sample(text.split(), 90)) for text in texts[200:]]
    rows = sorted(
        score_texts(
            documents_frame(spark, list(enumerate(texts[200:] + shuffled_texts))), model
        ).collect()
    )
    for original, shuffled in zip(rows[:20], rows[20:]):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > max(shuffled.score, original.base_score) + 30


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_empty_tables(spark, limit):
    model = train_model(documents_frame(spark, []))
    assert sorted_rows(
        score_texts(
            documents_frame(spark, [(1, "a b")]), model, max_broadcast_bytes=limit - 1
        )
    ) == [(1, 3, 0, 0, 0)]
    assert (
        score_texts(
            documents_frame(spark, []), model, max_broadcast_bytes=limit - 1
        ).count()
        == 0
    )


def test_sample_scores(spark, medium_data, sample_rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    exact_model = ExactModel(
        [text for doc_id, text in sample_rows if not held_out[doc_id]],
        language_model.ORDER,
    )
    rows_by_id = {
        row.doc_id: row for row in language_model_scores(spark, medium_data).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        row, (n_tokens, n_known, base_score, score) = rows_by_id[
            doc_id
        ], exact_model.score(text)
        assert row[1:5] == (held_out[doc_id], n_tokens, n_known, exact_model.tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert score - 1e-6 <= row.score <= 0.97 * score + 3
