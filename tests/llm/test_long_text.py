"""Check that every operator processes a synthetic multi-megabyte text without truncation."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from centroidal.llm import bpe
from centroidal.llm.decontamination import find_contamination
from centroidal.llm.exact_repeats import remove_repeats
from centroidal.llm.filter_audit import evaluate_heuristic_filters
from centroidal.llm.language_model import score_texts, train_model
from centroidal.llm.licenses import scan_licenses
from centroidal.llm.near_duplicates import HASH_SEED, find_near_duplicate_groups
from centroidal.llm.queries import WORD_TOKENIZER_FILE
from centroidal.llm.repeated_spans import cut_repeated_spans
from centroidal.llm.text_statistics import STATISTICS, compute_text_statistics
from centroidal.llm.token_counts import count_tokens, paragraphs
from centroidal.llm.token_files import read_tokens, write_tokens
from centroidal.llm.vocabularies import resolve_tokenizer_path
from centroidal.session import create_local_dataframe
from tests.llm.samples import make_prose, random_word

PASSAGE, ITEM, NOTICE = make_prose(1, 10), make_prose(2, 4), "#All rights reserved"


@pytest.fixture(scope="module")
def text() -> str:
    """Generate about 8 MB of text ending with a repeat of its opening passage, a benchmark item and a license notice."""
    rng = random.Random(0)
    vocabulary = [random_word(rng) + random_word(rng) for _ in range(20_000)]
    body = " ".join(
        " ".join(rng.choices(vocabulary, k=20)) + "." for _ in range(35_000)
    )
    return f"{PASSAGE}\n{body} {PASSAGE} {ITEM} {NOTICE}"


@pytest.fixture(scope="module")
def docs(spark, text, tmp_path_factory):
    path = tmp_path_factory.mktemp("long-text") / "documents.parquet"
    pq.write_table(pa.table({"doc_id": [1], "text": [text]}), path)
    return spark.read.parquet(str(path))


def test_word_counts_cover_full_text(docs, text):
    n_words = len(text.split())
    assert (
        compute_text_statistics(pa.array([text]))[0, STATISTICS.index("n_words")]
        == n_words
    )
    assert score_texts(docs, train_model(docs)).select(
        "n_tokens", "n_known"
    ).first() == (n_words + 1, n_words + 1)
    assert evaluate_heuristic_filters(docs, lit("all")).first().symbolic
    assert scan_licenses(docs).select("n_words", "labels").first() == (
        n_words,
        ["reserved"],
    )


def test_simhash_includes_every_shingle(docs, text):
    words = text.encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
        for shingle in zip(words, words[1:], words[2:])
    ]
    hashes = np.array(hashes, np.uint64)
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )
    assert find_near_duplicate_groups(docs).first().fingerprint % 2**64 == expected


def test_all_tokens_are_encoded(
    spark, docs, text, ranks_path, whole_text_encoding, tmp_path
):
    ids = whole_text_encoding.encode_ordinary(text)
    encoded = bpe.encode(docs, ranks_path, round_trip=True).toArrow()
    assert (
        encoded["ids"][0].as_py() == ids
        and encoded["decoded"][0].as_py() == text.encode()
    )
    assert sum(
        row.n_tokens
        for row in count_tokens(docs, paragraphs(col("text")), ranks_path).collect()
    ) == len(ids)

    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    write_tokens(docs, str(tmp_path), tokenizer_path, end_id=2, by_word=True)
    (expected,) = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text], add_special_tokens=False
    )
    assert read_tokens(spark, str(tmp_path)).toArrow()["ids"][0].as_py() == [
        *expected.ids,
        2,
    ]


def test_detects_repeats_and_contamination_at_end_of_text(spark, docs, text):
    size = len(PASSAGE.encode())
    repeat_start = text.encode().rindex(PASSAGE.encode())
    assert remove_repeats(docs).select("removed").first()[0] == [
        (0, size),
        (repeat_start, repeat_start + size),
    ]
    assert cut_repeated_spans(docs).select("removed").first()[0] == [
        (repeat_start, repeat_start + size + 1)
    ]
    (match,) = (
        find_contamination(
            docs,
            create_local_dataframe(spark, [(9, ITEM)], "item_id bigint, text string"),
        )
        .first()
        .matches
    )
    assert (match.item_id, match.start_word) == (
        9,
        len(text[: text.index(ITEM)].split()),
    )
