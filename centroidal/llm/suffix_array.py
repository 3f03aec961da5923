"""Build an enhanced suffix array for one shard of texts and find its maximal repeats (Abouelhoda et al., 2004)."""

from typing import NamedTuple

import numpy as np

from centroidal.llm.batches import offsets_to_parent_indices, concat_ranges

_TEXT_START = -1


class Repeats(NamedTuple):
    """Nodes of the longest common prefix (LCP) interval tree, in post-order."""

    firsts: (
        np.ndarray
    )  # a repeat's occurrences are the suffix array interval [`firsts`, `stops`)
    stops: np.ndarray
    lengths: np.ndarray


def _compute_prefix_ranks(
    data: np.ndarray, suffix_lengths: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return 1-based suffix ranks for increasing prefix widths in bytes. The last level orders whole suffixes.

    Uses prefix doubling, packing as many ranks as fit into each sort key and re-sorting only tied suffixes.
    Positions past the end of a suffix, as given by `suffix_lengths`, have rank 0.
    """
    width = 1
    ranks = data.astype(np.int32) + 1
    bits = 9
    levels = [(width, ranks)]
    tied = slots = np.arange(len(data))
    while len(tied):
        keys = np.zeros(len(tied), np.int64)
        tied_lengths = suffix_lengths[tied]
        for offset in range(0, 63 // bits * width, width):
            keys <<= bits
            keys |= ranks.take(tied + offset, mode="clip") * (tied_lengths > offset)
        order = np.argsort(keys)
        tied = tied[order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        width = 63 // bits * width
        ranks = ranks.copy()
        bits = len(data).bit_length()
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        levels.append((width, ranks))
        still_tied = ~(is_boundary[:-1] & is_boundary[1:]) & (
            suffix_lengths[tied] >= width
        )
        tied, slots = tied[still_tied], slots[still_tied]
    return levels


def _compute_lcp_lengths(
    levels: list[tuple], suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length in bytes of each suffix pair, stepping through rank levels from widest to narrowest."""
    lengths = np.zeros(len(left), np.int64)
    limits = np.minimum(suffix_lengths[left], suffix_lengths[right])
    for width, ranks in reversed(levels):
        active = np.flatnonzero(lengths < limits)
        while len(active):
            active = active[
                ranks[left[active] + lengths[active]]
                == ranks[right[active] + lengths[active]]
            ]
            lengths[active] += width
            active = active[lengths[active] < limits[active]]
    return np.minimum(lengths, limits)


class SuffixArray(NamedTuple):
    """Generalized suffix array over several texts, in byte order. Suffixes never cross text boundaries."""

    places: np.ndarray  # start offset of each suffix in the concatenated text bytes
    shared: (
        np.ndarray
    )  # LCP length with the previous suffix, or 0 if below the minimum length
    before: np.ndarray  # the byte preceding each suffix

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        copy_counts: np.ndarray,
        min_length: int,
    ) -> "SuffixArray":
        """Sort the suffixes of at least `min_length` bytes. Suffixes of texts with `copy_counts` > 1 appear twice."""
        text_idx = offsets_to_parent_indices(offsets)
        suffix_lengths = offsets[text_idx + 1] - np.arange(len(data))
        levels = _compute_prefix_ranks(data, suffix_lengths)
        starts = np.flatnonzero(suffix_lengths >= min_length)
        starts = starts[np.argsort(levels[-1][1][starts])]
        starts = np.repeat(starts, np.minimum(copy_counts, 2)[text_idx[starts]])
        lcp = np.zeros(len(starts), np.int64)
        lcp[1:] = _compute_lcp_lengths(levels, suffix_lengths, starts[:-1], starts[1:])
        prev_bytes = np.where(
            starts == offsets[text_idx[starts]],
            _TEXT_START,
            data[starts - 1].astype(np.int16),
        )
        return cls(starts, lcp * (lcp >= min_length), prev_bytes)

    def maximal_repeats(self) -> Repeats:
        """Traverse the LCP interval tree bottom-up with a stack and return the left-maximal nodes.

        Each node is an interval of suffixes sharing a longest common prefix, so it is already right-maximal.
        It is left-maximal (left-diverse) if two of its suffixes follow different bytes, or one starts a text.
        """
        left_differs = (self.shared > 0) & (
            (self.before != np.roll(self.before, 1)) | (self.before == _TEXT_START)
        )
        cumulative_diffs = np.cumsum(left_differs)
        subtree_ids = np.cumsum(self.shared == 0)
        # Skip subtrees whose suffixes all follow the same byte: none of their nodes can be left-diverse.
        candidates = np.flatnonzero(np.bincount(subtree_ids, left_differs)[subtree_ids])
        repeats, stack = [], [(0, 0)]
        for idx, depth in zip(
            candidates.tolist(), np.roll(self.shared, -1)[candidates].tolist()
        ):
            start = idx
            while depth < stack[-1][0]:
                length, start = stack.pop()
                if cumulative_diffs[idx] > cumulative_diffs[start]:
                    repeats.append((start, idx + 1, length))
            if depth > stack[-1][0]:
                stack.append((depth, start))
        return Repeats(*np.array(repeats, np.int64).reshape(-1, 3).T)

    def occurrences(self, repeats: Repeats) -> tuple[np.ndarray, np.ndarray]:
        """Return the repeat index and start offset of every occurrence of every repeat."""
        counts = repeats.stops - repeats.firsts
        return (
            np.repeat(np.arange(len(counts)), counts),
            self.places[concat_ranges(repeats.firsts, counts)],
        )

    def covered(self, repeats: Repeats) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of all occurrences' merged ranges, without enumerating nested occurrences."""
        max_lengths = np.zeros(len(self.places), np.int64)
        for start, stop, length in zip(*(values[::-1].tolist() for values in repeats)):
            max_lengths[start:stop] = length
        order = np.flatnonzero(max_lengths)
        order = order[np.argsort(self.places[order])]
        starts = self.places[order]
        max_ends = np.maximum.accumulate((self.places + max_lengths)[order])
        is_range_start = np.ones(len(starts), bool)
        is_range_start[1:] = starts[1:] >= max_ends[:-1]
        return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]
