import random
import struct
import zlib
from itertools import accumulate

import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from centroidal.llm.queries import WORD_TOKENIZER_FILE, token_file_export
from centroidal.llm.token_files import read_manifest, read_tokens, write_tokens
from centroidal.llm.vocabularies import resolve_tokenizer_path
from centroidal.sources.paths import SharedPath
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    physical_plan,
    make_prose,
)


def expected_token_ids(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, name, by_word):
    rows = [*EDGE_CASE_ROWS, (11, "ΟΔΟΣ ΟΔΟΣ. e ́ <|startoftext|>x \x7f a\x7f")]
    write_tokens(
        documents_frame(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(name),
        2,
        by_word,
        shard_bytes=1 << 15,
    )
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert sorted_rows((row.doc_id, row.ids) for row in actual) == sorted_rows(
        expected_token_ids(name, rows)
    )
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    n_docs, n_shards = (
        read_manifest(spark, str(tmp_path)).agg(F.sum("n_docs"), count("*")).first()
    )
    assert n_docs == len(rows) and n_shards > 3


@pytest.mark.parametrize("change", ["none", "added word", "no split at punctuation"])
def test_by_word_tokenization_matches_full_text_tokenization(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    rng = random.Random(0)
    if change == "added word":
        tokenizer.add_tokens(["the"])
    elif change == "no split at punctuation":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    fragments = [
        *map(chr, range(0x21, 0x180)),
        "\u0301",
        "'s",
        "<|endoftext|>",
        *["the", "Ing", "é", "ß", ".", "!"] * 40,
    ]
    text = " ".join(
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    write_tokens(
        documents_frame(spark, [(1, text)]),
        f"{tmp_path}/tokens",
        f"{tmp_path}/tokenizer.json",
        2,
        by_word=True,
    )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert read_tokens(spark, f"{tmp_path}/tokens").first().ids == [*expected, 2]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_args = str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
    write_tokens(documents_frame(spark, []), *write_args)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError, match="already exists"):
        write_tokens(documents_frame(spark, EDGE_CASE_ROWS), *write_args)


def test_retry_overwrites_partial_output_of_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    write_args = str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", raise_interrupted)
        write_tokens(documents_frame(spark, [(1, "first try")]), *write_args)
    write_tokens(documents_frame(spark, [(5, "")]), *write_args)
    assert read_tokens(spark, str(tmp_path)).collect() == [(5, 0, 1, [2])]


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(Exception, match="word by word"):
        write_tokens(
            documents_frame(spark, [(1, "a b")]),
            str(tmp_path),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_stripes_row_indexes_and_bloom_filters_prune_lookups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    docs = documents_frame(session, [(2 * i, make_prose(i, 3)) for i in range(6000)])
    write_tokens(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        True,
        stripe_bytes=1 << 14,
    )
    (shard_path,) = (tmp_path / "shards").glob("*/*.orc")
    assert (
        orc.ORCFile(shard_path).nstripes > 1
        and orc.ORCFile(shard_path).row_index_stride == 1000
    )
    assert orc.ORCFile(shard_path).read(["doc_id"])["doc_id"].to_pylist() == list(
        range(0, 12_000, 2)
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup = session.read.orc(str(shard_path)).filter(col("doc_id") == doc_id)
        lookup.collect()
        return (
            lookup._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(5050) <= 1000
    # This id is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert count_scanned_rows(5051) == 0
    assert "EqualTo(doc_id,5050)" in physical_plan(
        read_tokens(spark, str(tmp_path)).filter("doc_id = 5050")
    )
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", shard_path.stat().st_size // 3
    )
    assert (
        read_tokens(session, str(tmp_path))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_sample_export_has_expected_offsets_and_checksums(
    spark, medium_data, sample_rows, tmp_path
):
    expected, offset = [], 0
    for doc_id, ids in expected_token_ids(WORD_TOKENIZER_FILE, sorted(sample_rows)):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted_rows(
        token_file_export(spark, medium_data, str(tmp_path))
    ) == sorted_rows(expected)
