"""Deduplicate passages across a corpus by matching sequences of consecutive sentences or words.

A sentence ends at a line feed, or at a word ending in `.`, `!` or `?`, optionally followed by a closing quote
or bracket. A *span* starts at every sentence and covers `span_sentences` sentences, extended until it has
`min_words` words. With 0, spans are never extended; the default avoids cutting documents that only share a
stock phrase. A sequence of fewer sentences also counts as a span once it reaches 20 words. Spans are compared
by a 96-bit hash of their words, ignoring whitespace and ASCII case.

A passage may also start or end mid-sentence, so every sliding *window* of `PASSAGE_WORDS` words is checked too.
Most windows do not need their own row. A window's *anchor* is its minimizer (the 16-gram with the smallest hash),
and consecutive windows with the same anchor form a *segment*, which is compared as a whole, like a span. Identical
windows have identical anchors, so they fall either in identical segments or in different segments that share an
anchor. Only the latter are compared window by window, and no duplicate is missed.

Only hashes and offsets are compared across tasks. Each task first deduplicates within batches of about 260,000
spans. Then only the high 64 bits of each hash are shuffled to find recurring hashes, and positions are shuffled
only for those. Occurrences are ranked per hash; for hot keys, a distributed min aggregation finds the first
occurrence instead.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    rank,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType, StructType

from centroidal.llm.batches import (
    Words,
    get_list_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    chunk_batches,
)
from centroidal.llm.corpus import (
    document_key,
    pack_rows_with_keys,
    merge_ranges_agg,
    sanitized_text,
)
from centroidal.operators.relational import (
    broadcast_if_small,
    computed_once,
    lookup_join,
    bloom_filter_rows,
    sparse_join,
)
from centroidal.sources.paths import Scratch, materialize

SPAN_SENTENCES = 3
MIN_WORDS = 16
PASSAGE_WORDS = 51

_LONG_RUN_WORDS = 20
_ANCHOR_WORDS = 1 << 4
_BATCH_SPANS = 1 << 18
_RETURNED_SPANS = 1 << 15
_MAX_RANKED = 1 << 14
_KEY = ["unnamed", "doc_id", "hash"]
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


def _find_sentence_boundaries(words: Words, data: np.ndarray) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.from_end(1)
    prev_byte = words.from_end(2)
    is_start = np.append(
        True,
        np.isin(last_byte, _STOPS)
        | np.isin(last_byte, _CLOSERS) & np.isin(prev_byte, _STOPS),
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_start[words.firsts] = True
    return np.flatnonzero(is_start)


def _find_sentence_spans(
    words: Words, data: np.ndarray, span_sentences: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start and exclusive end word index of each span."""
    boundaries = _find_sentence_boundaries(words, data)
    text_offsets = np.searchsorted(boundaries, words.firsts)
    text_idx = offsets_to_parent_indices(text_offsets)

    stops = np.arange(len(text_idx))[:, None] + np.arange(1, span_sentences + 1)
    stops[:, -1] = np.maximum(
        stops[:, -1], np.searchsorted(boundaries, boundaries[:-1] + min_words)
    )
    is_span = (
        stops
        >= np.searchsorted(
            boundaries, boundaries[:-1] + max(min_words, _LONG_RUN_WORDS)
        )[:, None]
    )
    is_span[:, -1] = True
    first_sentence, length_idx = np.nonzero(
        is_span & (stops <= text_offsets[text_idx + 1, None])
    )
    return boundaries[first_sentence], boundaries[stops[first_sentence, length_idx]]


def _find_word_segments(words: Words, window_words: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start word index, exclusive end word index and anchor hash."""
    encoded = words.coded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = hashes[encoded.indices.to_numpy()]
    width = 1
    while width < _ANCHOR_WORDS:
        hashes = mix64(hashes[:-width]) + hashes[width:]
        width = 2 * width

    # The low 32 bits store the position. Ties resolve to the leftmost, so identical windows never share a segment.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    while width < window_words:
        step = min(width - _ANCHOR_WORDS + 1, window_words - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    starts = concat_ranges(
        words.firsts[:-1], np.maximum(np.diff(words.firsts) - window_words + 1, 0)
    )
    anchor_idx, first_idx, n_windows = np.unique(
        minima[starts] & 0xFFFFFFFF, return_index=True, return_counts=True
    )
    return (
        starts[first_idx],
        starts[first_idx] + n_windows + window_words - 1,
        hashes[anchor_idx].view(np.int64),
    )


def _hash_ranges(
    rows: pa.RecordBatch, words: Words, start_word: np.ndarray, stop_word: np.ndarray
) -> dict:
    """Return columns with each word range's hash and byte offsets in its text, including trailing whitespace."""
    data, text_offsets = get_bytes_and_offsets(rows["text"])
    text_idx = np.searchsorted(words.firsts, start_word, "right") - 1
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words.phrases(start_word, stop_word))),
        np.int64,
    )
    end = np.minimum(
        np.append(words.starts, len(data))[stop_word], text_offsets[text_idx + 1]
    )
    return {
        **{name: rows[name].take(text_idx) for name in _KEY},
        "high": hashes[::2],
        "low": hashes[1::2].astype(np.int32),
        "start": (words.starts[start_word] - text_offsets[text_idx]).astype(np.int32),
        "end": (end - text_offsets[text_idx]).astype(np.int32),
    }


def _hash_spans(
    rows: pa.RecordBatch, span_sentences: int, min_words: int
) -> pa.RecordBatch:
    """Hash all spans and segments, in text order. Only segments have a non-null `anchor`."""
    words = Words.of(rows["text"])
    sentence_spans = _find_sentence_spans(
        words, get_bytes_and_offsets(rows["text"])[0], span_sentences, min_words
    )
    *segments, anchors = _find_word_segments(words, PASSAGE_WORDS)
    start_word, stop_word = map(np.append, segments, sentence_spans)
    order = np.argsort(start_word, kind="stable")
    is_sentence_span = order >= len(anchors)
    columns = _hash_ranges(rows, words, start_word[order], stop_word[order])
    # Flip a hash bit so a segment is never deduplicated against an identical span, which would lose its anchor.
    columns["low"] = columns["low"] ^ is_sentence_span
    return pa.record_batch(
        {
            **columns,
            "anchor": pa.array(anchors).take(pa.array(order, mask=is_sentence_span)),
        }
    )


def _hash_windows(rows: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Hash every window within the byte ranges given by each row's `starts` and `ends`."""
    words = Words.of(rows["text"])
    offsets = get_bytes_and_offsets(rows["text"])[1][
        offsets_to_parent_indices(get_list_offsets(rows["starts"]))
    ]
    start, stop = (
        words.starts.searchsorted(offsets + rows[name].flatten().to_numpy())
        for name in ("starts", "ends")
    )
    window_starts = concat_ranges(start, stop - start - window_words + 1)
    columns = _hash_ranges(rows, words, window_starts, window_starts + window_words)
    return pa.record_batch(
        {**columns, "anchor": pa.nulls(len(window_starts), pa.int64())}
    )


def _deduplicate_batch(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Return each span's first occurrence in the batch, plus merged ranges of duplicates flagged as `repeated`."""
    high, low, text_hash, start, end = (
        spans[name].to_numpy() for name in ("high", "low", "hash", "start", "end")
    )
    doc_codes = (
        spans["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )

    def is_same_document(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (doc_codes[left] == doc_codes[right]) & (
            text_hash[left] == text_hash[right]
        )

    order = pc.sort_indices(
        spans, [(name, "ascending") for name in ("high", "low", *_KEY, "start")]
    ).to_numpy()
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    first_idx = order[is_first]
    group_first_idx = first_idx[np.cumsum(is_first) - 1]
    duplicate_idx = np.sort(
        order[
            ~is_same_document(order, group_first_idx)
            | (start[order] != start[group_first_idx])
        ]
    )

    prev, curr = duplicate_idx[:-1], duplicate_idx[1:]
    is_range_start = np.ones(len(duplicate_idx), bool)
    is_range_start[1:] = (
        ~is_same_document(prev, curr)
        | (start[curr] < start[prev])
        | (start[curr] > end[prev])
    )
    first_idx = np.sort(first_idx)
    result = spans.drop_columns("end").take(
        np.append(first_idx, duplicate_idx[is_range_start])
    )
    ends = np.append(
        end[first_idx],
        np.maximum.reduceat(end[duplicate_idx], np.flatnonzero(is_range_start)),
    )
    is_repeated = np.arange(len(result)) >= len(first_idx)
    return result.append_column("end", pa.array(ends)).append_column(
        "repeated", pa.array(is_repeated)
    )


def _coalesce_batches(
    parts: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last may be smaller."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= min_rows:
            batch, buffer = pa.concat_batches(buffer), []
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), sanitized_text().alias("text"))


def _hash_and_deduplicate(
    texts: DataFrame, hash_chunk: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply `hash_chunk` to keyed texts and deduplicate each batch with `_deduplicate_batch`."""
    batch_size = _BATCH_SPANS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for deduped in map(
            _deduplicate_batch,
            _coalesce_batches(map(hash_chunk, chunk_batches(batches)), batch_size),
        ):
            for start in range(0, len(deduped), _RETURNED_SPANS):
                yield deduped.slice(start, _RETURNED_SPANS)

    texts = texts.select("key.*", *texts.drop("key").columns)
    span_schema = StructType.fromDDL(
        "high bigint, low int, start int, anchor bigint, end int, repeated boolean"
    )
    return texts.mapInArrow(
        process_partition, StructType([*texts.select(_KEY).schema, *span_schema])
    )


def _extract_spans(docs: DataFrame, span_sentences: int, min_words: int) -> DataFrame:
    """Extract the hashed spans and segments of all documents."""
    return _hash_and_deduplicate(
        _select_keyed_texts(docs),
        lambda rows: _hash_spans(rows, span_sentences, min_words),
    )


def _extract_candidate_windows(
    docs: DataFrame, spans: DataFrame, window_words: int, scratch: Scratch
) -> DataFrame:
    """Extract the windows of segments that share an anchor with a non-identical segment."""
    segments = spans.filter(col("anchor").isNotNull() & ~col("repeated"))
    anchors = segments.groupBy("anchor").agg(
        (F.min("high") != F.max("high")).alias("is_shared")
    )
    shared_anchors = scratch.write(anchors.filter("is_shared").select("anchor"))
    candidate_ranges = scratch.write(
        sparse_join(
            segments, shared_anchors, "anchor", 32 * shared_anchors.count(), "left_semi"
        )
        .groupBy(struct(*_KEY).alias("key"))
        .agg(sort_array(collect_set(struct("start", "end"))).alias("places"))
        .select(
            "key", col("places.start").alias("starts"), col("places.end").alias("ends")
        )
    )
    estimated_bytes = (
        candidate_ranges.agg(F.sum(112 + 8 * size("starts").cast("long"))).first()[0]
        or 0
    )
    texts = sparse_join(
        _select_keyed_texts(docs), candidate_ranges, "key", estimated_bytes
    )
    return _hash_and_deduplicate(texts, lambda rows: _hash_windows(rows, window_words))


def _find_cross_batch_duplicates(
    batch_firsts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the per-batch first occurrences that duplicate an earlier occurrence in the corpus."""
    counts = scratch.write(
        batch_firsts.groupBy("high").count().filter(col("count") > 1)
    )
    candidates = bloom_filter_rows(batch_firsts, counts, "high")
    hot_keys = counts.filter(col("count") > _MAX_RANKED)

    def find_duplicates_by_rank(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("high", "low").orderBy(*_KEY, "start")
        return df.withColumn("repeated", rank().over(window_spec) > 1).filter(
            "repeated"
        )

    if not (n_hot_keys := hot_keys.count()):
        return find_duplicates_by_rank(candidates)
    hot_keys = broadcast_if_small(hot_keys, 32, n_hot_keys)
    position = struct(*_KEY, "start")
    hot_rows = batch_firsts.join(hot_keys, "high", "left_semi")
    earliest = hot_rows.groupBy("high", "low").agg(F.min(position).alias("first"))
    hot_duplicates = (
        lookup_join(hot_rows, earliest, ["high", "low"])
        .filter(position > col("first"))
        .drop("first")
    )
    return hot_duplicates.unionByName(
        find_duplicates_by_rank(candidates.join(hot_keys, "high", "left_anti"))
    )


def _find_duplicate_ranges(
    docs: DataFrame, span_sentences: int, min_words: int, scratch: Scratch
) -> DataFrame:
    """Return the byte ranges covered by spans and windows that duplicate an earlier one."""
    # A retried task may batch rows differently, so write the results before splitting them on `repeated`.
    spans = scratch.write(_extract_spans(docs, span_sentences, min_words))
    spans = spans.unionByName(
        scratch.write(_extract_candidate_windows(docs, spans, PASSAGE_WORDS, scratch))
    ).drop("anchor")
    duplicates = spans.filter("repeated").unionByName(
        _find_cross_batch_duplicates(spans.filter(~col("repeated")), scratch)
    )
    return duplicates.select(struct(*_KEY).alias("key"), "start", "end")


def _with_removed_ranges(
    docs: DataFrame, span_sentences: int, min_words: int
) -> DataFrame:
    """Return each `row` with its `removed` byte ranges and remaining text `rest`, both null if unchanged."""
    with Scratch() as scratch:
        duplicates = _find_duplicate_ranges(docs, span_sentences, min_words, scratch)
        removed_ranges = materialize(
            duplicates.groupBy("key").agg(merge_ranges_agg().alias("removed"))
        )
    estimated_bytes = (
        removed_ranges.agg(F.sum(96 + 32 * size("removed").cast("long"))).first()[0]
        or 0
    )
    rows = sparse_join(
        pack_rows_with_keys(docs, key=document_key()),
        removed_ranges,
        "key",
        estimated_bytes,
        "left",
    )

    data = col("data")
    retained_parts = zip_with(
        array_prepend("removed.end", 0),
        array_append("removed.start", F.length(data)),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    has_removals = col("removed").isNotNull()
    rows = computed_once(
        rows, data=when(has_removals, make_valid_utf8("row.text").cast("binary"))
    )
    return rows.select(
        "row",
        "removed",
        when(has_removals, array_join(retained_parts, "")).alias("rest"),
    )


def cut_repeated_spans(
    docs: DataFrame, span_sentences: int = SPAN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_removed_chars` and `removed` UTF-8 byte ranges.

    A word and its trailing whitespace are removed if a span or window covering it has already occurred, either in
    a document with a smaller id or earlier in the same document. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Texts that are null, empty or too short for a span are returned unchanged. Each text is processed whole by a
    single task, which needs tens of times the text's size in memory.
    """
    text = coalesce("rest", "row.text")
    return _with_removed_ranges(
        docs.select("doc_id", "text"), span_sentences, min_words
    ).select(
        "row.doc_id",
        text.alias("text"),
        coalesce(F.length("row.text") - F.length("rest"), lit(0))
        .cast("long")
        .alias("n_removed_chars"),
        coalesce("removed", array()).alias("removed"),
    )


def drop_repeated_spans(
    docs: DataFrame,
    span_sentences: int = SPAN_SENTENCES,
    min_words: int = MIN_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate texts as in `cut_repeated_spans`, dropping rows whose words are all removed.

    If `length_column` names a numeric column, it is updated to the new character count for modified texts.
    """
    remaining_text = col("rest")
    column_types = {field.name: field.dataType for field in docs.schema}
    row = col("row").withField("text", coalesce(remaining_text, "row.text"))
    if isinstance(column_types.get(length_column), NumericType):
        length = when(remaining_text.isNull(), col("row")[length_column]).otherwise(
            F.length(remaining_text)
        )
        row = row.withField(
            f"`{length_column}`", length.try_cast(column_types[length_column])
        )
    deduped = _with_removed_ranges(docs, span_sentences, min_words).filter(
        remaining_text.isNull() | remaining_text.rlike(r"\S")
    )
    return deduped.select(row.alias("row")).select("row.*")
