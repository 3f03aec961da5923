"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes a session, the previous stage's output and the data folder. All but the last preserve their
input columns. Null texts are treated as empty, empty input produces empty output, and extra columns pass
through regardless of name. The only exception is a numeric `n_chars`, which is updated when the text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from centroidal.llm import bpe
from centroidal.llm.decontamination import PASSAGE_WORDS, drop_contaminated
from centroidal.llm.near_duplicates import drop_near_duplicates
from centroidal.llm.quality import filter_by_quality
from centroidal.llm.queries import BYTE_RANKS_FILE, quality_classifier, read_documents
from centroidal.llm.repeated_spans import drop_repeated_spans
from centroidal.llm.vocabularies import resolve_tokenizer_path
from centroidal.session import temporary_settings
from centroidal.sources.paths import Scratch
from centroidal.sources.tables import read_table

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "2m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Executors and their workers retain the buffers of their largest batch across stages, and the operators process
    a megabyte at a time anyway. Stages are evaluated lazily, so the setting is left in place; `run` restores it.
    """
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, _SMALL_BATCH))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on the labelled documents in `sf_dir`. Keep all if there are none."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs, quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts with no words form a single group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence, and drop documents that contain only repeats."""
    _limit_arrow_batch_size(spark)
    return drop_repeated_spans(docs, length_column="n_chars")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item from `sf_dir`, or a passage of one left by substring deduplication."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), passage_words=PASSAGE_WORDS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded tokens, which matches that of the input text."""
    _limit_arrow_batch_size(spark)
    return bpe.encode(
        docs, resolve_tokenizer_path(BYTE_RANKS_FILE), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared folder as Parquet and read back, so losing an executor never
    forces an earlier stage to be recomputed. Only the latest output is retained.
    """
    docs = read_documents(spark, sf_dir)
    scratch = Scratch()
    with temporary_settings(
        spark, {_BATCH_LIMIT: spark.conf.get(_BATCH_LIMIT, _SMALL_BATCH)}
    ):
        for _, stage in STAGES:
            previous_docs, docs = docs, scratch.write(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
    return docs
