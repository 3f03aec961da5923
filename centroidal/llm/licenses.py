"""Detect license notices in documents using prioritised regex rules.

Text is tokenised into words (runs of ASCII letters, digits and non-ASCII characters) with A-Z lowercased,
so comment markers, punctuation and line breaks within a notice are ignored. A keyword prefilter runs only
the rules with a keyword in the text; most texts need no regex matching at all.

Overlapping matches are resolved by highest priority, then longest match, then rule order. For example, "GNU
Lesser General Public License, version 3" is LGPL 3.0, and the nested "General Public License" is suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from centroidal.llm.batches import map_texts
from centroidal.llm.corpus import sanitized_text
from centroidal.llm.license_rules import RULES, Rule

_SCAN_SCHEMA = (
    "n_words bigint, detections array<struct<"
    "rule: int, label: string, priority: int, start_word: bigint, end_word: bigint, suppressed: string>>"
)

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    for byte in range(256)
)


def _find_match_ranges(pattern: str, padded_text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the word range of each match. Every word in `padded_text` must have a space on both sides."""
    word_index = byte_offset = 0
    for match in re.finditer(f" (?:{pattern})(?= )".encode(), padded_text):
        word_index += padded_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_index, word_index + match[0].count(b" ")


class LicenseScanner:
    """Match text against license rules, using a keyword index to select candidate rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and all matches in text order, each with its suppression reason, if any."""
        words = text.translate(_NORMALISATION_TABLE).split()
        rule_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated[keyword]
        }
        if not rule_ids:
            return len(words), []
        padded_text = b" ".join([b"", *words, b""])
        covered_mask = bytearray(len(words))
        detections = []
        ranked_matches = sorted(
            (-self._rules[rule_id].priority, start - end, rule_id, start, end)
            for rule_id in rule_ids
            for start, end in _find_match_ranges(
                self._rules[rule_id].pattern, padded_text
            )
        )
        for _, _, rule_id, start, end in ranked_matches:
            n_covered = covered_mask.count(1, start, end)
            rule = self._rules[rule_id]
            reason = (
                "contained"
                if n_covered == end - start
                else "overlapped" if n_covered else None
            )
            if not n_covered:
                covered_mask[start:end] = b"\1" * (end - start)
            detections.append((rule_id, rule.label, rule.priority, start, end, reason))
        return len(words), sorted(detections, key=lambda detection: detection[3])


def sorted_labels(detections: Column) -> Column:
    return array_sort(array_distinct(detections["label"]))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` per row, in one scan without a shuffle.

    Each detection has its rule's index, label and priority, its word range (zero-based, end-exclusive) and
    `suppressed`: `contained` if accepted matches cover it fully, `overlapped` if partially, otherwise null.
    `labels` comes from the accepted (unsuppressed) matches, and `score` is their highest priority divided by 100.

    Null or empty text has no words, no labels and a score of 0. Duplicate rows are scanned independently.
    """
    scanner = LicenseScanner(rules)
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()],
            arrow_type,
        )

    accepted_matches = F.filter(
        "scan.detections", lambda detection: detection["suppressed"].isNull()
    )
    return docs.select(
        "doc_id", map_texts(scan_batch, sanitized_text(), _SCAN_SCHEMA).alias("scan")
    ).select(
        "doc_id",
        "scan.*",
        sorted_labels(accepted_matches).alias("labels"),
        coalesce(array_max(accepted_matches["priority"]) / 100, lit(0.0)).alias(
            "score"
        ),
    )
