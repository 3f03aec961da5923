"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, taking the leftmost on a tie, as
in winnowing (Schleimer et al., 2003). It depends only on the window's bytes. A segment is a run of consecutive
windows that share an anchor position, so it is shorter than two windows.
"""

from typing import NamedTuple

import numpy as np

from centroidal.llm.batches import mix64

# Number of windows hashed at a time, which keeps the arrays in the CPU cache regardless of text length.
_SLICE_WINDOWS = 1 << 15


class AnchorSegments(NamedTuple):
    texts: np.ndarray
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray
    anchors: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining the hashes of possibly overlapping halves."""
    width = 8 if length >= 8 else 1
    hashes = mix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[step:]
        )
        width = width + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, offset: int, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, anchor position and anchor hash of each run of windows in one slice."""
    hashes = _substring_hashes(
        data[offset : offset + _SLICE_WINDOWS + window_bytes - 1], anchor_bytes
    )
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = anchor_bytes
    while width < window_bytes:
        step = min(width - anchor_bytes + 1, window_bytes - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    anchor_positions = (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64)
    return (
        offset + run_starts,
        offset + anchor_positions,
        hashes[anchor_positions].view(np.int64),
    )


def find_anchor_segments(
    data: np.ndarray, text_offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> AnchorSegments:
    """Split concatenated texts into anchor segments. Every window within a text belongs to exactly one segment."""
    n_windows = len(data) - window_bytes + 1
    if n_windows < 1:
        return AnchorSegments(*np.empty((4, 0), np.int64))
    runs = (
        _find_anchor_runs(data, offset, window_bytes, anchor_bytes)
        for offset in range(0, n_windows, _SLICE_WINDOWS)
    )
    run_starts, anchor_positions, anchors = map(np.concatenate, zip(*runs))
    is_new = np.diff(anchor_positions, prepend=-1) != 0
    run_starts, anchors, text_indices = (
        run_starts[is_new],
        anchors[is_new],
        np.searchsorted(text_offsets, anchor_positions[is_new], "right") - 1,
    )
    starts = np.maximum(run_starts, text_offsets[text_indices])
    ends = np.minimum(
        np.append(run_starts[1:], n_windows) + window_bytes - 1,
        text_offsets[text_indices + 1],
    )
    return AnchorSegments(
        *(
            values[ends - starts >= window_bytes]
            for values in (text_indices, starts, ends, anchors)
        )
    )
