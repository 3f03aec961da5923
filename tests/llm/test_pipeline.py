import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents_frame, sorted_rows, make_prose
from tests.llm.test_quality import EXAMPLE_LABELS, EXAMPLES

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(BATCH_LIMIT)


def test_pipeline_applies_every_stage(spark, tmp_path, whole_text_encoding):
    item = make_prose(900, 3)
    passage = make_prose(901, 6)
    clean_rows = [
        (1, make_prose(1, 300)),
        (4, f"{make_prose(4)} {passage}"),
        *EXAMPLES[::2],
    ]
    dirty_rows = [
        (2, make_prose(1, 300)),
        (3, f"Well, {make_prose(1, 300)}"),
        (5, f"{passage} {make_prose(5)}"),
        (6, f"{make_prose(6)} As in {item} {make_prose(60)}"),
    ]
    documents_frame(spark, clean_rows + dirty_rows + EXAMPLES[1::2]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(
        spark, EXAMPLE_LABELS, "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    create_local_dataframe(
        spark, [(1, item)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    def encode_and_hash(text: str) -> tuple:
        ids = whole_text_encoding.encode_ordinary(text)
        return len(ids), ids, hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, *encode_and_hash(text))
        for doc_id, text in [*clean_rows, (5, make_prose(5))]
    ]
    assert sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == sorted_rows(
        expected
    )
    assert spark.conf.get(BATCH_LIMIT, None) is None


def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, small_data):
    texts = pq.read_table(f"{small_data}/documents.parquet")["text"].to_pylist()
    high_quality_text = max(texts, key=lambda text: len(set(text.split())))
    edge_case_df = materialize(
        documents_frame(spark, [*EDGE_CASE_ROWS, (50, high_quality_text)])
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, edge_case_df, small_data)
        assert name == "bpe" or result.dtypes == edge_case_df.dtypes
        assert 50 in [row.doc_id for row in result.collect()]
        assert stage(spark, edge_case_df.limit(0), small_data).count() == 0
