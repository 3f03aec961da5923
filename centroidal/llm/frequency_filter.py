"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

A count c is quantised to the level 1 + floor(log2 c), and the events (key, 1) to (key, level) are inserted into
a Bloom filter. A lookup probes successive levels until the first miss. A level is therefore never
underestimated, and is overestimated by j only after j consecutive false positives.

The filter is an array of small *pages*. All events for a key are stored in the same page, so repeated probes
for that key stay within a few cache lines.
"""

import math

import numpy as np

from centroidal.llm.batches import mix64

PAGE_WORDS = 32
PAGE_BYTES = 8 * PAGE_WORDS

# 12 bits per event and 5 hash functions give a false positive rate of about 1%.
BITS_PER_EVENT = 12
_NUM_HASHES = 5

_MAX_LEVEL = 63

# The estimated count for each level is the geometric mean of its minimum and maximum counts.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(_MAX_LEVEL)
COUNT_OF_LEVEL = np.append(
    0.0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))
)


def page_numbers(keys: np.ndarray, n_pages: np.ndarray | int) -> np.ndarray:
    return (keys & 0xFFFFFFFF).astype(np.int64) % n_pages


def _event_bits(
    keys: np.ndarray, page_indices: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and the bitmask for each key's event at this level."""
    hashes = mix64(keys + level)
    masks = np.zeros(len(keys), np.uint64)
    for hash_idx in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return (
        page_indices * PAGE_WORDS + (hashes >> 32 & PAGE_WORDS - 1).astype(np.int64),
        masks,
    )


def build_pages(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter, one page per row, sized for the given distinct keys and their positive counts."""
    levels = np.frexp(counts)[1]
    n_pages = max(1, math.ceil(levels.sum() * BITS_PER_EVENT / (8 * PAGE_BYTES)))
    words = np.zeros(n_pages * PAGE_WORDS, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_event_bits(keys, page_numbers(keys, n_pages), level))
    return words.reshape(n_pages, PAGE_WORDS)


def probe_levels(
    pages: np.ndarray, page_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level. `page_indices` gives the row of `pages` that stores each key's events."""
    words = pages.ravel()
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _event_bits(
            keys[active_indices], page_indices[active_indices], level
        )
        active_indices = active_indices[words[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def probe_counts(
    pages: np.ndarray, page_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from its level."""
    return COUNT_OF_LEVEL[probe_levels(pages, page_indices, keys)]
