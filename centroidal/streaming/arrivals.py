"""Deduplicate a stream of sequence-numbered rows, such as log lines, using one bit of state per row.

Duplicates can arrive arbitrarily late, so state can never expire, and `dropDuplicates` would keep a state entry for
every row. Instead, adjacent sequence numbers of adjacent series share a *page*, stored in Spark's state store as a
compressed bitmap. Series without gaps produce long runs of set bits, which compress to far less than a bit per row.

Rows are deduplicated within each Arrow batch, then shuffled to their page as serialised chunks. Pages have a fixed
size, so an unbounded series is distributed across all state partitions, and a heavily duplicated row overloads none.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A page covers 4,096 sequence numbers for each of 64 series, so its bitmap is 32 KiB before compression.
_SERIES_BITS, _NUMBER_BITS = 6, 12
_PAGE_BYTES = (1 << _SERIES_BITS + _NUMBER_BITS) // 8

# Keep chunks small: Spark batches thousands of them, regardless of size, into and out of the stateful operator.
_PARCEL_ROWS, _PARCEL_BYTES = 512, 2048

_CHUNK_SCHEMA = "series_page bigint, number_page bigint, places binary, rows binary"


def _rows_per_chunk(batch: pa.RecordBatch) -> int:
    return max(1, min(_PARCEL_ROWS, _PARCEL_BYTES * len(batch) // batch.nbytes))


def _serialise_rows(batch: pa.RecordBatch, indices: np.ndarray) -> bytes:
    """Serialise only the given rows. A slice may include the whole batch's buffers, e.g. if all its lists are empty."""
    return batch.take(indices).serialize().to_pybytes()


def chunk_by_page(
    batch: pa.RecordBatch, series_col: str, number_col: str
) -> pa.RecordBatch:
    """Deduplicate a non-empty batch and chunk it by page into bitmap offsets (`places`) and serialised `rows`."""
    series_page, slot = np.divmod(
        batch[series_col].to_numpy().astype(np.int64), 1 << _SERIES_BITS
    )
    number_page, offset = np.divmod(
        batch[number_col].to_numpy().astype(np.int64), 1 << _NUMBER_BITS
    )
    keys = np.stack([slot << _NUMBER_BITS | offset, number_page, series_page])
    order = np.lexsort(keys)
    order = order[np.append(True, np.diff(keys[:, order]).any(axis=0))]
    keys = keys[:, order]
    is_page_start = np.append(True, np.diff(keys[1:]).any(axis=0))
    starts = np.flatnonzero(
        is_page_start | (np.arange(len(order)) % _rows_per_chunk(batch) == 0)
    )
    chunks = [slice(start, stop) for start, stop in pairwise([*starts, len(order)])]
    return pa.record_batch(
        {
            "series_page": keys[2, starts],
            "number_page": keys[1, starts],
            "places": [keys[0, chunk].astype("<u4").tobytes() for chunk in chunks],
            "rows": [_serialise_rows(batch, order[chunk]) for chunk in chunks],
        }
    )


def mark_seen(
    page_state: bytes | None, bit_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Set bits in a page's bitmap. Return the new state and the index of each unseen offset's first occurrence."""
    bitmap = np.frombuffer(
        zlib.decompress(page_state) if page_state else bytes(_PAGE_BYTES), np.uint8
    ).copy()
    unique_offsets, first_indices = np.unique(bit_offsets, return_index=True)
    byte_indices = unique_offsets >> 3
    bit_masks = (1 << (unique_offsets & 7)).astype(np.uint8)
    unseen_indices = first_indices[(bitmap[byte_indices] & bit_masks) == 0]
    np.bitwise_or.at(bitmap, byte_indices, bit_masks)
    return zlib.compress(bitmap), unseen_indices


def deduplicate_stream(df: DataFrame, series_col: str, number_col: str) -> DataFrame:
    """Deduplicate a stream on the composite integer key (`series_col`, `number_col`).

    Rows with equal keys must be identical, since an arbitrary one is kept. Keys may be negative but not null. Sparse
    keys, such as hashes, take a page each; prefer `feed.deduplicate_rows` for those. A micro-batch reads only the
    pages it has rows for, and writes only those that gain a new key.
    """
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deserialise_rows(chunks: Iterable[bytes]) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                pa.ipc.read_record_batch(pa.py_buffer(chunk), arrow_schema)
                for chunk in chunks
            ]
        )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_by_page(batch.cast(arrow_schema), series_col, number_col)
            for batch in filter(len, batches)
        )

    def deduplicate_page(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (page_state,) = state.getOption or (None,)
        for pdf in pdfs:
            page_state, unseen_indices = mark_seen(
                page_state, np.frombuffer(b"".join(pdf["places"]), "<u4")
            )
            if len(unseen_indices):
                state.update((page_state,))
                batch = deserialise_rows(pdf["rows"])
                chunks = np.array_split(
                    unseen_indices,
                    math.ceil(len(unseen_indices) / _rows_per_chunk(batch)),
                )
                yield pd.DataFrame(
                    {"rows": [_serialise_rows(batch, chunk) for chunk in chunks]}
                )

    def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            deserialise_rows(batch["rows"].to_pylist())
            for batch in filter(len, batches)
        )

    return (
        df.mapInArrow(pack_chunks, _CHUNK_SCHEMA)
        .groupBy("series_page", "number_page")
        .applyInPandasWithState(
            deduplicate_page,
            "rows binary",
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(unpack_chunks, schema)
    )
