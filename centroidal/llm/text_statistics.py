"""Language-independent composition and repetition features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from centroidal.llm.batches import (
    Words,
    mix64,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
)

# Any byte not listed here is classified as a symbol.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": b" \t\r\v\f",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
}
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _kind
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])

STATISTICS = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "letter_start_share",
    "letter_end_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_triple_share",
    "top_triple_share",
)


def _compute_repetition_stats(
    keys: np.ndarray, key_text_idx: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return the distinct key count and the highest key frequency for each text."""
    text_bits = n_texts.bit_length()
    packed_keys, counts = np.unique(
        keys << text_bits | key_text_idx.astype(np.uint64), return_counts=True
    )
    text_idx = (packed_keys & ((1 << text_bits) - 1)).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    return [np.bincount(text_idx, minlength=n_texts), max_counts]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. Empty texts produce all zeros."""
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)
    data, offsets = get_bytes_and_offsets(texts)
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + _BYTE_CLASS_LOOKUP[data],
        minlength=n_texts * n_classes,
    )
    byte_shares = (
        class_counts.reshape(n_texts, n_classes)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.of(texts)
    text_idx = offsets_to_parent_indices(words.firsts)
    n_words = np.diff(words.firsts)
    sizes = np.diff(words.edges) - 1
    codes = words.coded().indices.to_numpy().astype(np.uint64) + 1
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[1:] = (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    per_word = (
        sizes,
        sizes <= 3,
        sizes > 15,
        _IS_LETTER[data[words.starts]],
        _IS_LETTER[words.from_end(1)],
        is_repeat,
    )
    totals = [np.bincount(text_idx, values, n_texts) for values in per_word]

    ngram_keys = codes
    totals += _compute_repetition_stats(ngram_keys, text_idx, n_texts)
    for lag in (1, 2):
        ngram_keys = mix64(ngram_keys[:-1]) + codes[lag:]
        is_same_text = text_idx[lag:] == text_idx[:-lag]
        totals += _compute_repetition_stats(
            ngram_keys[is_same_text], text_idx[lag:][is_same_text], n_texts
        )
    word_shares = np.column_stack(totals) / np.maximum(n_words, 1)[:, None]
    return np.column_stack([byte_shares, n_words, word_shares]).astype(np.float32)
