"""Extract power, temperature and instructions per cycle (IPC) readings from sampler logs in a single scan.

Logs are unstructured text in several formats. The patterns are ASCII, case-insensitive, and never span lines.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    posexplode_outer,
    regexp_extract_all,
    right,
    split,
    when,
)

from centroidal.functions.numbers import DECIMAL, finite_or_null, is_positive
from centroidal.operators.relational import computed_once

# Sampler output patterns: power (one prefix per kind), temperature, and three IPC formats.
POWER_PREFIXES = {
    "cpu": "CPU Power:",
    "gpu": "GPU Power:",
    "package": "(?:Combined|Package).*Power.*:",
}
NARROW_PACKAGE_PREFIX = "(?:Package|Combined).*Power:"
AMOUNT_AND_UNIT = r"\s*([0-9.]+\s*(?:mW|W))"
TEMPERATURE = r"(?:CPU|GPU).*temperature:\s*([0-9.]+)\s*C"
IPC_IN_WORDS = r"([0-9]+(?:\.[0-9]+)?)\s*(?:insn|instructions)\s+per\s+cycle"
IPC_BY_NAME = r"IPC\s*[:=]\s*([0-9]+(?:\.[0-9]+)?)"
IPC_AS_RATIO = r"instructions/cycle\s*[:=]\s*([0-9]+(?:\.[0-9]+)?)"

# Processes whose rows count toward a run's recorded IPC, and all benchmark programs.
RECORDED_PROCESSES = ("serial_kmeans", "naive_parallel_kmeans", "python", "Python")
ALL_PROCESSES = (*RECORDED_PROCESSES, "optimized_parallel_kmeans")


class ReadingExtractor(NamedTuple):
    """Extractor for one kind of reading: `texts` holds a line's regex matches, and `value` parses a match.

    `clue` is a cheap prefilter that skips the regex for most lines. It must be true for every matching line.
    """

    clue: Column
    texts: Column
    value: Callable[[Column], Column] = lambda text: text.try_cast("double")


def _contains_any(*substrings: str) -> Column:
    return reduce(or_, (col("line").contains(text) for text in substrings))


def _extract_matches(pattern: str) -> Column:
    """Extract the first capture group of every match. The `d` flag lets `.` match a carriage return."""
    return regexp_extract_all("line", lit(f"(?id){pattern}"), 1)


def in_watts(
    text: Column, milliwatt_units: Sequence[str] = ("mW", "mw", "MW", "Mw")
) -> Column:
    """Convert a power reading such as `3120 mW` to watts, or null if the amount is not numeric."""
    amount = btrim(text, lit("mMwW")).try_cast("double")
    return amount / when(right(text, lit(2)).isin(*milliwatt_units), 1000).otherwise(1)


def power_readings() -> dict[str, ReadingExtractor]:
    """Return extractors for all CPU, GPU and package power samples in a line, in watts."""
    prefilter = _contains_any(":") & _contains_any("w", "W")
    return {
        kind: ReadingExtractor(
            prefilter, _extract_matches(prefix + AMOUNT_AND_UNIT), in_watts
        )
        for kind, prefix in POWER_PREFIXES.items()
    }


def first_match_power_readings() -> dict[str, ReadingExtractor]:
    """Return extractors for the first power sample of each kind in a line.

    These use a stricter package prefix and treat only `mW` and `mw` as milliwatts.
    """
    prefixes = POWER_PREFIXES | {"package": NARROW_PACKAGE_PREFIX}
    return {
        kind: ReadingExtractor(
            extractor.clue,
            F.slice(_extract_matches(prefixes[kind] + AMOUNT_AND_UNIT), 1, 1),
            lambda text: in_watts(text, ("mW", "mw")),
        )
        for kind, extractor in power_readings().items()
    }


def temperature_readings() -> dict[str, ReadingExtractor]:
    """Return an extractor for the last CPU or GPU temperature in a line."""
    return {
        "temperature": ReadingExtractor(
            _contains_any("e:", "E:"), F.slice(_extract_matches(TEMPERATURE), 1, 1)
        )
    }


def reported_ipc_readings() -> dict[str, ReadingExtractor]:
    """Every value of instructions per cycle that a line states, in any of the three forms."""
    prefilters = {
        IPC_IN_WORDS: _contains_any("y", "Y"),
        IPC_BY_NAME: _contains_any(":", "=") & _contains_any("i", "I"),
        IPC_AS_RATIO: _contains_any("/"),
    }
    matches = concat(
        *(
            when(prefilter, _extract_matches(pattern)).otherwise(array())
            for pattern, prefilter in prefilters.items()
        )
    )
    return {"stated_ipc": ReadingExtractor(reduce(or_, prefilters.values()), matches)}


def first_reported_ipc_readings() -> dict[str, ReadingExtractor]:
    """Return an extractor for one IPC value per line: the first match of the first matching format."""
    return {
        kind: extractor._replace(texts=F.slice(extractor.texts, 1, 1))
        for kind, extractor in reported_ipc_readings().items()
    }


def parse_process_counters(text: Column) -> tuple[Column, Column]:
    """Parse instructions and cycles per second from text matched by `process_ipc_readings`."""
    counters = split(text, r"\s+")
    return counters[0].cast("double"), counters[1].cast("double")


def process_ipc_readings(
    processes: Sequence[str] = RECORDED_PROCESSES,
) -> dict[str, ReadingExtractor]:
    """Return an extractor that computes IPC from process rows whose first token contains one of `processes`.

    A process row has six or more tokens; the fourth and third from last are the instruction and cycle counters.
    Process names are case-sensitive.
    """

    def compute_ipc(text: Column) -> Column:
        instructions, cycles = parse_process_counters(text)
        return when(is_positive(cycles), instructions / cycles)

    name_pattern = "|".join(map(re.escape, processes))
    row_pattern = rf"(?s-i)\A\s*+(?=\S*?(?:{name_pattern}))\S++\s++\S.*\s({DECIMAL}\s++{DECIMAL})\s++\S++\s++\S++\s*+\z"
    return {
        "process_ipc": ReadingExtractor(
            _contains_any(*processes), _extract_matches(row_pattern), compute_ipc
        )
    }


def extract_readings(
    lines: DataFrame, extractors: Mapping[str, ReadingExtractor]
) -> DataFrame:
    """Explode each line into one row per reading `kind` and match, keeping lines with no matches.

    `text` is the match, `position` is its index in that kind's `texts`, and `value` is its finite value or null.
    """
    kind = col("kind")
    candidate_kinds = array(
        *(
            when(extractor.clue, name).otherwise("")
            for name, extractor in extractors.items()
        )
    )
    matches = coalesce(
        *(when(kind == name, extractor.texts) for name, extractor in extractors.items())
    )
    value = coalesce(
        *(
            when(kind == name, extractor.value(col("text")))
            for name, extractor in extractors.items()
        )
    )
    return (
        lines.withColumn("kind", explode_outer(array_remove(candidate_kinds, "")))
        .withColumn("texts", matches)
        .select("*", posexplode_outer("texts").alias("position", "text"))
        .transform(computed_once, value=value)
        .withColumn("value", finite_or_null(col("value")))
    )
