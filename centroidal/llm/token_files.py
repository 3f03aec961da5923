"""Store token ids as ORC files that support parallel training reads and single-document lookups.

A token folder contains `shards/<attempt>/`, with one ORC file per range of document ids, and `manifest/`, with one
row per shard. The manifest is committed last and records the attempt id, so it acts as a completion marker. If an
interrupted run leaves a folder without a manifest, the write can safely be retried.

ORC stores the ids of a stripe as one run-length encoded integer stream, and Spark splits files at stripe
boundaries. Each stripe has a row index with min/max statistics and a Bloom filter on `doc_id` for every
row group. A filter on `doc_id` can therefore skip files, stripes and row groups using only metadata.
"""

import math
import re
import string
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from centroidal.llm.batches import (
    WorkerCache,
    list_array,
    get_list_offsets,
    get_bytes_and_offsets,
    chunk_batches,
)
from centroidal.llm.corpus import sanitized_text
from centroidal.operators.relational import broadcast_if_small
from centroidal.session import core_count, create_local_dataframe
from centroidal.sources.paths import SharedPath

SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint, attempt string"

# Target text size per shard for a large corpus, and the minimum worthwhile shard size for a small one.
SHARD_BYTES = 128 << 20
_MIN_SHARD_BYTES = 2 << 20

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 192 << 20
_CACHE_ENTRY_BYTES = 128

# Uncached words are encoded in batches, delimited by a rare byte whose token marks the end of each word.
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "\x7f"

_PROBE_TEXT = " It's  two\twords,\n\n12 more. "

# Characters allowed on the fast path: Latin letters, which Unicode never composes together, and trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'


class _FastPathWordEncoder:
    """Encode alphabetic words directly with the model, as normalization and pre-tokenization cost more than merging.

    The tokenizer must map each letter independently of context, and split after letters but not between them.
    The fast path is disabled if a probe of this behavior fails, or if an added token could occur in such a word.
    """

    def __init__(self, tokenizer: Tokenizer, full_encode: Callable[[str], bytes]):
        def preprocess_letter(letter: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            pieces = (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)
                if tokenizer.pre_tokenizer
                else [(text, None)]
            )
            return "".join(piece for piece, _ in pieces)

        self._tokenize = tokenizer.model.tokenize
        self._ending = lru_cache(4096)(full_encode)
        self._spelling = {ord(letter): preprocess_letter(letter) for letter in _LETTERS}
        self._match = re.compile(
            f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]{{0,8}})"
        ).fullmatch
        added_token_probes = (
            f"a{token.content}"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = [
            _LETTERS,
            *(f"ab{letter}ab{letter}" for letter in _LETTERS),
            *(f"Word{mark}" for mark in _PUNCTUATION),
        ]
        if any(map(self._match, added_token_probes)) or any(
            self.packed(word) != full_encode(word) for word in probes
        ):
            self._match = lambda _: None

    def packed(self, word: str) -> bytes | None:
        """Return the word's token ids as int32 bytes, or None if the fast path does not apply."""
        if not (match := self._match(word)):
            return None
        tokens = self._tokenize(match[1].translate(self._spelling))
        return array("i", [token.id for token in tokens]).tobytes() + self._ending(
            match[2]
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word when `by_word` is set."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._divider = self._tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self._plain = _FastPathWordEncoder(self._tokenizer, self._packed)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        if by_word and self._packed(_PROBE_TEXT) != b"".join(
            map(self._packed, _PROBE_TEXT.split())
        ):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word"
            )

    def _packed(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        ).tobytes()

    def _packed_words(self, words: list[str]) -> list[bytes]:
        """Encode words in one call to amortize overhead, or individually if the separator token is ambiguous."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [f" {_WORD_SEPARATOR} ".join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        end_offsets = (
            (4 * np.flatnonzero(ids == self._divider[0])).tolist()
            if len(self._divider) == 1
            else []
        )
        if len(end_offsets) != len(words):
            return [self._packed(word) for word in words]
        data = ids.tobytes()
        return [
            data[prev_end + 4 : end] for prev_end, end in pairwise([-4, *end_offsets])
        ]

    def _packed_new(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._plain.packed, words))
        fallback_indices = [i for i, packed in enumerate(encoded) if packed is None]
        for start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch_indices = fallback_indices[start : start + _WORDS_PER_CALL]
            for i, packed in zip(
                batch_indices, self._packed_words([words[i] for i in batch_indices])
            ):
                encoded[i] = packed
        return encoded

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self._memo_bytes > _CACHE_BYTES:
            self._memo.clear()
            self._memo_bytes = 0
        encoded = list(map(self._memo.get, words))
        miss_indices = [i for i, packed in enumerate(encoded) if packed is None]
        uncached_words = [words[i] for i in miss_indices]
        for i, word, packed in zip(
            miss_indices, uncached_words, self._packed_new(uncached_words)
        ):
            encoded[i] = self._memo[word] = packed
            self._memo_bytes += _CACHE_ENTRY_BYTES + len(word) + len(packed)
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            word_encodings = self._look_up(
                dict_encoded.dictionary.to_numpy(False).tolist()
            )
            data, offsets = get_bytes_and_offsets(
                pa.array(word_encodings, pa.large_binary()).take(dict_encoded.indices)
            )
            offsets = offsets[get_list_offsets(words)]
        else:
            data, offsets = get_bytes_and_offsets(
                pa.array(map(self._packed, texts.to_pylist()), pa.large_binary())
            )
        return data.view(np.int32), offsets // 4


def _shard_count(texts: DataFrame, shard_bytes: int) -> int:
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    target_parallelism = min(
        2 * core_count(texts.sparkSession), n_bytes // _MIN_SHARD_BYTES
    )
    return max(1, target_parallelism, math.ceil(n_bytes / shard_bytes))


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids to a new token folder in `doc_id` order.

    `by_word` is several times faster and produces the same ids if the tokenizer discards whitespace.
    The output has one shard per `shard_bytes` of text, or more if cores would be idle, and one row index entry per
    `index_stride` rows (at least 1,000).

    Null or empty text produces only `end_id`. Null document ids sort last. Rows with duplicate ids are all
    written, ordered by a hash of their text. A complete token folder is never overwritten.
    """
    spark = docs.sparkSession
    attempt_id = uuid.uuid4().hex
    if SharedPath(spark, folder).has("manifest"):
        raise FileExistsError(f"A complete token folder already exists at {folder}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerCache(
        spark, tokenizer_json, lambda payload: _CachingEncoder(payload, by_word)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            ids, offsets = encoder.get().encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(offsets, ids),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing: range partitioning samples its input, which would run the tokenizer twice.
    sort_keys = col("doc_id").asc_nulls_last(), "tie"
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange(_shard_count(texts, shard_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", spark_partition_id().alias("shard"), "text")
        .mapInArrow(encode_shard, SHARD_SCHEMA)
        .write.option("orc.write.format", "0.12")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.rows.between.memory.checks", index_stride)
        .option("orc.row.index.stride", index_stride)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(f"{folder}/shards/{attempt_id}", compression="zstd")
    )
    shard_stats = (
        _read_shards(spark, folder, attempt_id)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumns(
        {"start": start_offset, "attempt": lit(attempt_id)}
    ).write.orc(f"{folder}/_draft-{attempt_id}")
    SharedPath(spark, folder).rename(f"_draft-{attempt_id}", "manifest")


def _read_shards(spark: SparkSession, folder: str, attempt_id: str | None) -> DataFrame:
    if attempt_id is None:
        return create_local_dataframe(spark, [], SHARD_SCHEMA)
    return spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards/{attempt_id}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's document id range, size and global token offset."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the files.
    """
    manifest = read_manifest(spark, folder)
    n_shards, attempt_id = manifest.agg(count("*"), F.max("attempt")).first()
    shard_offsets = broadcast_if_small(
        manifest.select("shard", "start"), row_bytes=24, rows=n_shards
    )
    joined = _read_shards(spark, folder, attempt_id).join(shard_offsets, "shard")
    return joined.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
