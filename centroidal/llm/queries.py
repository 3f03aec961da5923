"""Jobs that run the corpus operators on full tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the directory given by TOKENIZER_DIR.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    bool_or,
    col,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from centroidal.llm import bpe, quality
from centroidal.llm.batches import get_list_offsets
from centroidal.llm.boosted_trees import Forest
from centroidal.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from centroidal.llm.corpus import in_fold
from centroidal.llm.decontamination import MatchConfig, find_contamination
from centroidal.llm.exact_repeats import remove_repeats
from centroidal.llm.filter_audit import audit_filters, evaluate_heuristic_filters
from centroidal.llm.language_model import score_texts, train_model
from centroidal.llm.license_rules import BASE_RULES
from centroidal.llm.licenses import scan_licenses, sorted_labels
from centroidal.llm.near_duplicates import find_near_duplicate_groups
from centroidal.llm.repeated_spans import cut_repeated_spans
from centroidal.llm.token_counts import count_tokens, paragraphs
from centroidal.llm.token_files import read_tokens, write_tokens
from centroidal.llm.top_k import top_inner_products
from centroidal.llm.vocabularies import resolve_tokenizer_path
from centroidal.sources.paths import materialize, output_folder
from centroidal.sources.store import output_table
from centroidal.sources.tables import read_table, repartition_if_needed

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

FILTER_LETTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbolic",
    "E": "copied",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the byte-level tokens allocated to each paragraph of each document."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return count_tokens(
        read_documents(spark, data_dir), paragraphs(col("text")), ranks_path
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> Forest:
    """Train a classifier on `labels.quality`, holding out a quarter of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    labels = labels.select("doc_id", col("quality").alias("label"))
    return quality.train_classifier(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted class and holdout flag."""
    score = quality.quality_score(quality_classifier(spark, data_dir))
    scored = read_documents(spark, data_dir).select(
        "doc_id", in_fold(4, 2).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return bpe.encode(
        read_documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `ids` with the CRC-32 of its values encoded as little-endian 32-bit integers."""
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(get_list_offsets(batch["ids"]))
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as ORC files under `tokens`, then read back each document's offset and checksum."""
    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(spark, tokens_dir).mapInArrow(_compute_checksums, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items, and of their halves, in each document.

    The threshold is low enough to match a 15-word item with one word changed.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir),
        benchmark,
        MatchConfig(threshold=0.6),
        with_halves=True,
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k other embeddings by inner product for each one whose id is a multiple of `query_every`.

    Components are quantised to floor(256 x). Vectors with a null, NaN or infinite component are excluded.
    """
    doubles = col("embedding").cast("array<double>")
    # Spark's floor returns a long; doubles too large for a long are already whole numbers.
    quantised = transform(
        doubles, lambda x: when(F.abs(x) < 2.0**52, floor(256 * x)).otherwise(256 * x)
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a seventh of the corpus held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_model(docs.filter(~held_out))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id and size of its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and match positions for the three base phrases, even if suppressed."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    scanned = scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"] < len(BASE_RULES)),
    )
    base_labels = sorted_labels(col("base"))
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start_word").alias("first_word"),
        array_max("base.start_word").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join(array_sort(array_union("labels", base_labels)), ",").alias("labels"),
        "score",
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return cut_repeated_spans(read_documents(spark, data_dir))


def conversation_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair all conversations, overwrite the `repaired_turns` table, and report the defects and edits."""
    chunks = materialize(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
    output_table(spark, output_dir, "repaired_turns").replace(repaired_turns(chunks))
    return repair_report(chunks)


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, plus a digest of the rest."""
    zero = lit(0).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        aggregate(
            "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source for every ordering of five heuristic filters, with separate good and toxic counts."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    results = evaluate_heuristic_filters(
        read_documents(spark, data_dir), col("source")
    ).join(labels, "doc_id", "left")
    filters = {letter: col(name) for letter, name in FILTER_LETTERS.items()}
    return audit_filters(
        results, filters, col("part"), {name: col(name) for name in ("good", "toxic")}
    )
