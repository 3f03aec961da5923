"""Arrow and numpy helpers that the corpus operators use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in chunks of about this size to bound the memory used by intermediate arrays.
CHUNK_BYTES = 1 << 20


class WorkerCache:
    """Lazily builds an object from broadcast data once per Python worker and caches it across tasks."""

    def __init__(self, spark: SparkSession, data: object, build_fn: Callable):
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = build_fn

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices that each total about `target_size`, exceeding it by at most one element."""
    split_indices = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(sizes)])
    ]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 finaliser, which is bijective."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists in `lists.flatten()`, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[pa.Array]:
    return [
        texts[row_slice]
        for row_slice in slices_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `chunk_bytes` bytes in their `text` column."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def map_texts(
    map_fn: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `map_fn` to chunks of texts in an Arrow UDF, producing one value per text. Texts must not be null."""

    @arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([map_fn(chunk) for chunk in chunk_texts(texts)])

    return map_chunks(text)


class Words(NamedTuple):
    """A chunk of texts tokenized on ASCII whitespace, with A-Z converted to lowercase."""

    joined: bytes  # all words, each followed by one space
    edges: np.ndarray  # byte offset of each word in `joined`
    firsts: np.ndarray  # index of each text's first word
    starts: (
        np.ndarray
    )  # byte offset of each word in the buffer returned by `get_bytes_and_offsets`

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        data = np.insert(data, text_offsets[1:], ord(" "))
        word_mask = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        data[ends], word_mask[ends] = ord(" "), True
        first_word_indices = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        return cls(
            data[word_mask].tobytes(),
            sizes_to_offsets(ends - starts + 1),
            first_word_indices,
            starts - offsets_to_parent_indices(first_word_indices),
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range of word indices, joined by single spaces."""
        joined = self.joined
        byte_ranges = zip(
            memoryview(self.edges[starts]), memoryview(self.edges[stops] - 1)
        )
        return (joined[start:stop] for start, stop in byte_ranges)

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, each including its trailing space."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()

    def from_end(self, n: int) -> np.ndarray:
        """Return each word's last byte (`n=1`) or second-to-last byte (`n=2`, a space for one-byte words)."""
        return np.frombuffer(self.joined, np.uint8)[self.edges[1:] - 1 - n]
