"""Load tokenizer files on the driver and broadcast them, so executors do not need a local copy."""

import base64
import os
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

from centroidal.llm.batches import WorkerCache

# Pre-tokenization pattern. Byte-level BPE merges bytes only within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matching a whitespace run this long could overflow the stack of the tokenizer's regex engine.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_RE = regex.compile(
    rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}})(?!\P{{White_Space}})"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteVocabulary:
    """Byte-level BPE vocabulary without special tokens, parsed from a file with one base64 token and rank per line."""

    def __init__(self, rank_data: bytes):
        lines = map(bytes.split, rank_data.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._by_piece = self._encoding(SPLIT_PATTERN)
        self._unsplit = None
        self.token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self.token_bytes[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids by applying BPE merges to each pre-tokenized piece."""
        if len(text) < _LONG_WHITESPACE_CHARS:
            return self._by_piece.encode_ordinary(text)
        first, *rest = _LONG_WHITESPACE_RE.split(text)
        ids = self._by_piece.encode_ordinary(first)
        for whitespace, segment in zip(rest[::2], rest[1::2]):
            self._unsplit = self._unsplit or self._encoding("(?s).+")
            ids += self._unsplit.encode_ordinary(
                whitespace
            ) + self._by_piece.encode_ordinary(segment)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._by_piece.decode_bytes(ids)


def load_byte_vocabulary(spark: SparkSession, ranks_path: str) -> WorkerCache:
    return WorkerCache(spark, Path(ranks_path).read_bytes(), ByteVocabulary)
