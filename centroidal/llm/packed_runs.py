"""Pack each run of unsigned 64-bit integers into a compact binary value to reduce shuffle size.

Hashes do not compress, but the deltas between many sorted hashes need fewer bytes, and most counts fit in one
byte. Each run is therefore stored at the smallest byte width that fits its maximum value. The width is derived
from the run's byte length and value count, so runs from different tasks can be decoded together.
"""

import numpy as np
import pyarrow as pa

from centroidal.llm.batches import sizes_to_offsets, get_bytes_and_offsets

# Maximum unsigned value for each width from 1 to 8 bytes.
_MAX_VALUE_BY_WIDTH = np.array(
    [(1 << 8 * width) - 1 for width in range(1, 9)], np.uint64
)


def pack_runs(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Pack each run delimited by `run_offsets` into one binary value. Runs must be non-empty."""
    values = values.astype("<u8")
    sizes = np.diff(run_offsets)
    widths = (
        np.searchsorted(
            _MAX_VALUE_BY_WIDTH, np.maximum.reduceat(values, run_offsets[:-1])
        )
        + 1
    ).astype(np.uint8)
    data = values.view(np.uint8)[
        np.repeat(_MAX_VALUE_BY_WIDTH[widths - 1].astype("<u8"), sizes).view(np.uint8)
        > 0
    ]
    byte_offsets = sizes_to_offsets(widths * sizes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )


def unpack_runs(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode packed runs into one flat array, given the number of values in each run."""
    data, byte_offsets = get_bytes_and_offsets(packed)
    widths = np.diff(byte_offsets) // sizes
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return uint64_windows[sizes_to_offsets(np.repeat(widths, sizes))[:-1]] & np.repeat(
        _MAX_VALUE_BY_WIDTH[widths - 1], sizes
    )


def pack_sorted_runs(
    values: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Delta-encode ascending runs, returning the first value and the packed deltas of each run."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[run_offsets[:-1]] = 0
    return values[run_offsets[:-1]], pack_runs(deltas, run_offsets)


def unpack_sorted_runs(
    first_values: np.ndarray, packed_deltas: pa.Array, sizes: np.ndarray
) -> np.ndarray:
    """Decode the output of `pack_sorted_runs`. Any overflow in the prefix sums cancels out in the subtraction."""
    prefix_sums = np.cumsum(unpack_runs(packed_deltas, sizes))
    return prefix_sums + np.repeat(
        first_values - prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
    )
