"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives incorrect counts because a token can span a boundary. Instead, the document
is encoded as a model would see it, each token is mapped to its character span, and those spans are joined
with the section spans. Both are in the same row, so the join needs no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from centroidal.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    get_list_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    slices_by_size,
)
from centroidal.llm.vocabularies import ByteVocabulary, load_byte_vocabulary

ALLOCATION_RULES = ("first", "largest_overlap", "proportional")

_SECTION_COUNTS_SCHEMA = (
    "section_no int, section string, start_char bigint, end_char bigint, "
    "n_inside bigint, n_crossing bigint, n_tokens double, doc_tokens bigint"
)


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def paragraphs(text: Column) -> Column:
    """Split a text into sections, each ending with a line feed or at the end of the text."""
    lines = regexp_extract_all(text, lit(r"[^\n]++\n?|\n"), 0)
    return transform(lines, lambda line: _section_struct(lit("paragraph"), line))


def fields(names: Sequence[str], separator: str = "\n") -> Column:
    """Build one document section per named column. Each separator counts towards the preceding field."""
    texts = [coalesce(col(name).cast("string"), lit("")) for name in names]
    texts[:-1] = [concat(text, lit(separator)) for text in texts[:-1]]
    return array(
        *(_section_struct(lit(name), text) for name, text in zip(names, texts))
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    """Join token spans with the sections they overlap, and count each section's tokens."""
    n_sections = len(boundaries) - 1
    first_section = np.searchsorted(boundaries, starts, "right") - 1
    is_crossing = ends > boundaries[first_section + 1]
    n_inside = np.bincount(first_section[~is_crossing], minlength=n_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    sections_per_token = np.searchsorted(boundaries, ends) - first_section
    pair_offsets = sizes_to_offsets(sections_per_token)
    token_idx = offsets_to_parent_indices(pair_offsets)
    section_idx = concat_ranges(first_section, sections_per_token)
    overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1]) - np.maximum(
        starts[token_idx], boundaries[section_idx]
    )
    if rule == "proportional":
        allocated = np.bincount(
            section_idx, overlap / (ends - starts)[token_idx], n_sections
        )
    else:
        targets = (
            first_section
            if rule == "first"
            else section_idx[np.lexsort((-overlap, token_idx))[pair_offsets[:-1]]]
        )
        allocated = np.bincount(targets, minlength=n_sections)
    return {
        "n_inside": n_inside,
        "n_crossing": np.bincount(section_idx[overlap > 0], minlength=n_sections),
        "n_tokens": (n_inside + allocated).astype(np.float64),
    }


def _count_chunk_tokens(
    rows: pa.RecordBatch, vocabulary: ByteVocabulary, rule: str
) -> pa.RecordBatch:
    sections = rows["sections"].flatten()
    doc_offsets = get_list_offsets(rows["sections"])
    data, byte_offsets = get_bytes_and_offsets(sections.field("text"))
    texts = (
        doc_bytes.tobytes().decode()
        for doc_bytes in np.split(data, byte_offsets[doc_offsets[1:-1]])
    )
    token_sizes = [vocabulary.token_bytes[vocabulary.encode(text)] for text in texts]
    token_offsets = sizes_to_offsets(np.concatenate(token_sizes))
    byte_to_char = sizes_to_offsets((data & 0xC0) != 0x80)
    char_offsets = byte_to_char[byte_offsets]
    doc_idx = offsets_to_parent_indices(doc_offsets)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "section_no": (np.arange(len(doc_idx)) - doc_offsets[doc_idx]).astype(
                np.int32
            ),
            "section": sections.field("name"),
            "start_char": char_offsets[:-1] - char_offsets[doc_offsets[doc_idx]],
            "end_char": char_offsets[1:] - char_offsets[doc_offsets[doc_idx]],
            **_allocate_tokens(
                byte_to_char[token_offsets[:-1] + 1] - 1,
                byte_to_char[token_offsets[1:]],
                char_offsets,
                rule,
            ),
            "doc_tokens": np.array([len(sizes) for sizes in token_sizes], np.int64)[
                doc_idx
            ],
        }
    )


def count_tokens(
    docs: DataFrame, sections: Column, ranks_path: str, rule: str = "largest_overlap"
) -> DataFrame:
    """Return one row per document section with its character span and token counts.

    `sections` is an array of (name, text) structs, as returned by `paragraphs` or `fields`; the document is their
    concatenation. `n_inside` counts tokens fully inside the section and `n_crossing` those partly inside it.
    `n_tokens` is `n_inside` plus the crossing tokens allocated by `rule`, and sums to `doc_tokens` per document:

    * `first`: assign the token to the section containing its first character;
    * `largest_overlap`: assign it to the section with most of its characters, the earliest on a tie;
    * `proportional`: split it between sections by their share of its characters.

    A token containing part of a character spans that whole character. Null or empty sections have no tokens, and
    a document without sections produces one such row with a null name. Duplicate rows are counted separately.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    vocabulary = load_byte_vocabulary(docs.sparkSession, ranks_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, byte_offsets = get_bytes_and_offsets(
                batch["sections"].flatten().field("text")
            )
            for row_slice in slices_by_size(
                np.diff(byte_offsets[get_list_offsets(batch["sections"])]), CHUNK_BYTES
            ):
                yield _count_chunk_tokens(batch[row_slice], vocabulary.get(), rule)

    def sanitize_section(section: Column) -> Column:
        return _section_struct(
            section["name"].cast("string"),
            make_valid_utf8(coalesce(section["text"], lit(""))),
        )

    sections_or_placeholder = when(size("sections") > 0, col("sections")).otherwise(
        array(lit(None))
    )
    return (
        docs.select("doc_id", sections.alias("sections"))
        .select(
            col("doc_id").cast("long"),
            transform(sections_or_placeholder, sanitize_section).alias("sections"),
        )
        .mapInArrow(count_partition_tokens, f"doc_id bigint, {_SECTION_COUNTS_SCHEMA}")
    )
