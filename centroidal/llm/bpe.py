"""Byte-level BPE as a tree reduction.

Encodings form a monoid: `join(encode(a), encode(b)) == encode(a + b)`, with the empty list as identity.
A text can therefore be split recursively at any position and the parts encoded independently, on one
executor or on many.

`join` re-encodes only a window around the split point, which it expands until each end is a *safe boundary*:
a position between non-whitespace and whitespace, or between a letter or digit and punctuation. No branch of
the pre-tokenizer pattern matches such a pair or uses lookbehind, and lookahead only follows whitespace. A safe
boundary thus separates two pre-tokens in any context, and since merges never cross pre-tokens, the tokens
outside the window cannot change. Each end is also verified: its text must encode to exactly the ids it replaces.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from centroidal.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    list_array,
    get_list_offsets,
    chunk_batches,
)
from centroidal.llm.corpus import text_hash_key, sanitized_text
from centroidal.llm.vocabularies import ByteVocabulary, load_byte_vocabulary

LEAF_CHARS = 2048
LEAF_TOKENS = 2048
SEGMENT_CHARS = 1 << 16

# Number of adjacent segments that one task merges before a final task merges the partial results.
_FAN_IN = 128

# Letters, digits and punctuation that are stable across Unicode versions, since the tokenizer has its own tables.
_LETTERS = "0-9A-Za-zぁ-んァ-ヶ一-龥"
_PUNCTUATION = "!-/:-?、。！，？"

_SAFE_BOUNDARY_PATTERN = rf"(?<=\P{{White_Space}})(?=\p{{White_Space}})|(?<=[{_LETTERS}])(?=[{_PUNCTUATION}])"
_FIRST_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN)
_LAST_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN, regex.REVERSE)


def _get_boundary_fragment(
    vocabulary: ByteVocabulary, ids: list[int], at_end: bool
) -> tuple[str, int]:
    """Return the text after the last safe boundary (if `at_end`) or before the first, and its token count.

    Falls back to the full text if no safe boundary is found.
    """

    def get_edge_ids(count: int) -> list[int]:
        return ids[-count:] if at_end else ids[:count]

    window_size = 8
    while window_size < len(ids):
        # The window may split a multi-byte character, in which case the partial character is dropped.
        window = vocabulary.decode(get_edge_ids(window_size)).decode(errors="ignore")
        if boundary := (_LAST_BOUNDARY_RE if at_end else _FIRST_BOUNDARY_RE).search(
            window
        ):
            fragment = (
                window[boundary.start() :] if at_end else window[: boundary.start()]
            )
            if (fragment_ids := vocabulary.encode(fragment)) == get_edge_ids(
                len(fragment_ids)
            ):
                return fragment, len(fragment_ids)
        window_size *= 4
    return vocabulary.decode(ids).decode(), len(ids)


def join(vocabulary: ByteVocabulary, left: list[int], right: list[int]) -> list[int]:
    """Merge the encodings of two adjacent texts into the encoding of their concatenation."""
    tail, n_tail = _get_boundary_fragment(vocabulary, left, at_end=True)
    head, n_head = _get_boundary_fragment(vocabulary, right, at_end=False)
    return left[: len(left) - n_tail] + vocabulary.encode(tail + head) + right[n_head:]


def join_all(vocabulary: ByteVocabulary, parts: Sequence[list[int]]) -> list[int]:
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return join(
        vocabulary,
        join_all(vocabulary, parts[:middle]),
        join_all(vocabulary, parts[middle:]),
    )


def encode_tree(
    vocabulary: ByteVocabulary, text: str, leaf_chars: int = LEAF_CHARS
) -> list[int]:
    if len(text) <= leaf_chars:
        return vocabulary.encode(text)
    halves = text[: len(text) // 2], text[len(text) // 2 :]
    return join(
        vocabulary, *(encode_tree(vocabulary, half, leaf_chars) for half in halves)
    )


def decode_tree(vocabulary: ByteVocabulary, ids: np.ndarray) -> bytes:
    if len(ids) <= LEAF_TOKENS:
        return vocabulary.decode(ids.tolist())
    return decode_tree(vocabulary, ids[: len(ids) // 2]) + decode_tree(
        vocabulary, ids[len(ids) // 2 :]
    )


def _decode_lists(vocabulary: ByteVocabulary, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    texts = (
        decode_tree(vocabulary, ids[start:stop])
        for start, stop in pairwise(get_list_offsets(id_lists))
    )
    return pa.array(texts, pa.binary(), size=len(id_lists))


def _encode_or_merge_rows(
    rows: DataFrame, shared: WorkerCache, leaf_chars: int, round_trip: bool = False
) -> DataFrame:
    """Encode each row's `text`, or merge the encodings in its `children`, and replace that column with `ids`."""
    input_col = "text" if "text" in rows.columns else "children"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches) if input_col == "text" else batches:
            vocabulary = shared.get()
            if input_col == "text":
                encodings = (
                    encode_tree(vocabulary, text.as_py(), leaf_chars)
                    for text in batch[input_col]
                )
            else:
                child_encodings = (
                    [ids.values.to_numpy().tolist() for ids in children]
                    for children in batch[input_col]
                )
                encodings = (
                    join_all(vocabulary, children) for children in child_encodings
                )
            arrays = [np.array(ids, np.int32) for ids in encodings]
            id_lists = list_array(
                sizes_to_offsets([len(ids) for ids in arrays]), np.concatenate(arrays)
            )
            result = batch.drop_columns(input_col).append_column("ids", id_lists)
            yield (
                result.append_column("decoded", _decode_lists(vocabulary, id_lists))
                if round_trip
                else result
            )

    added_fields = StructType.fromDDL(
        "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    )
    return rows.mapInArrow(
        encode_batches, StructType([*rows.drop(input_col).schema, *added_fields])
    )


def _split_into_segments(texts: DataFrame, segment_chars: int) -> DataFrame:
    """Split texts into segments and shuffle them across tasks. Duplicate rows are collapsed and counted in `copies`."""
    segments = regexp_extract_all("text", lit(f"(?s).{{1,{segment_chars}}}+"), 0)
    return (
        texts.withColumn("key", text_hash_key())
        .select("doc_id", "key", posexplode(segments).alias("place", "text"))
        .groupBy("doc_id", "key", "place", "text")
        .agg(F.count("*").alias("copies"))
    )


def _group_by_parent(nodes: DataFrame, fan_in: int) -> DataFrame:
    """Build the next level of each text's reduction tree, collecting encodings into `children` in text order."""
    parents = nodes.groupBy(
        "doc_id", "key", "copies", floor(col("place") / fan_in).alias("place")
    )
    return parents.agg(
        sort_array(collect_list(struct("place", "ids")))["ids"].alias("children")
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    round_trip: bool = False,
    leaf_chars: int = LEAF_CHARS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, identical to encoding its text in a single pass.

    `round_trip` adds the same column as `decode`, without a second Python worker per task. Texts of up to
    `segment_chars` characters are encoded without a shuffle. Longer texts are shuffled, and the top two
    levels of their reduction tree run as aggregations. Neither size parameter affects the result.

    Null or empty text produces no ids. Duplicate rows and rows that share a `doc_id` are all preserved.
    """
    reduce_rows = partial(
        _encode_or_merge_rows,
        shared=load_byte_vocabulary(docs.sparkSession, ranks_path),
        leaf_chars=leaf_chars,
    )
    is_long = (octet_length("text") > segment_chars) & (length("text") > segment_chars)
    short_docs, long_docs = (
        docs.filter(condition).select("doc_id", sanitized_text().alias("text"))
        for condition in (col("text").isNull() | ~is_long, is_long)
    )
    subtrees = reduce_rows(
        _group_by_parent(
            reduce_rows(_split_into_segments(long_docs, segment_chars)), _FAN_IN
        )
    )
    roots = reduce_rows(_group_by_parent(subtrees, 1 << 31), round_trip=round_trip)
    roots = roots.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "key", "place", "copies"
    )
    return reduce_rows(short_docs, round_trip=round_trip).unionByName(roots)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into the binary column `decoded`. Null or empty `ids` produce empty bytes."""
    vocabulary_cache = load_byte_vocabulary(encoded.sparkSession, ranks_path)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(vocabulary_cache.get(), id_lists)

    return encoded.withColumn("decoded", decode_udf("ids"))
