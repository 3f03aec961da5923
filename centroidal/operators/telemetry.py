"""Summaries of power sampler logs: watts, instructions per cycle and temperatures.

The input is a table of `run_id`, `line_no` and `line`, in which a line may occur more than once. Lines
are parsed where they are read, and only the readings are shuffled. Copies are dropped by run and line,
never by run alone, so one endless log spreads over all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from centroidal.functions.numbers import finite_or_null, is_finite
from centroidal.functions.text import or_not_available
from centroidal.operators.relational import computed_once
from centroidal.sources import power_log
from centroidal.sources.power_log import POWER_PREFIXES, ReadingExtractor

LINE_KEY = ("run_id", "line_no")


def _all_readings() -> dict[str, ReadingExtractor]:
    return (
        power_log.power_readings()
        | power_log.reported_ipc_readings()
        | power_log.process_ipc_readings()
        | power_log.temperature_readings()
    )


def _group_readings_by_log(
    lines: DataFrame, extractors: Mapping[str, ReadingExtractor]
) -> GroupedData:
    """Deduplicate readings and group them by log. The raw `text` is retained only for temperatures.

    Rows without a reading collapse into one row of nulls per log, so every log appears in the result.
    """
    is_reading = col("text").isNotNull()
    reading_cols = (
        when(is_reading, col(name)).alias(name)
        for name in ("line_no", "kind", "position", "value")
    )
    text = when(col("kind") == "temperature", col("text")).alias("text")
    return (
        power_log.extract_readings(lines, extractors)
        .select("run_id", *reading_cols, text)
        .distinct()
        .groupBy("run_id")
    )


def _value_for_kinds(*kinds: str) -> Column:
    return when(col("kind").isin(*kinds), col("value"))


def power_totals() -> list[Column]:
    """Return aggregates for the sample count (e.g. `n_cpu`) and `value` sum (e.g. `sum_cpu`) of each power `kind`."""
    counts = [
        count(_value_for_kinds(kind)).alias(f"n_{kind}") for kind in POWER_PREFIXES
    ]
    return counts + [
        F.sum(_value_for_kinds(kind)).alias(f"sum_{kind}") for kind in POWER_PREFIXES
    ]


def _mean_ipc() -> Column:
    return avg(_value_for_kinds("stated_ipc", "process_ipc")).alias("ipc")


def _last_temperature() -> Column:
    return concat(
        max_by("text", when(col("text").isNotNull(), col("line_no"))), lit(" C")
    )


def power_samples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per sample: `run_id`, `line_no`, `kind`, 1-based `sample_no`, the `keep` columns and `watts`."""
    position = col("position")
    preceding_samples = F.filter(
        F.slice("texts", 1, position), lambda text: is_finite(power_log.in_watts(text))
    )
    sample_no = (
        when(position == 0, 1).otherwise(size(preceding_samples) + 1).alias("sample_no")
    )
    samples = power_log.extract_readings(lines, power_log.power_readings()).filter(
        col("value").isNotNull()
    )
    return samples.select(
        *LINE_KEY, "kind", sample_no, *keep, col("value").alias("watts")
    ).distinct()


def with_power_samples(lines: DataFrame) -> DataFrame:
    """Add a `samples` array with the `kind` and `value` in watts of each power sample in a line.

    The column is null for most lines that have no samples.
    """

    def extract_samples(kind: str, extractor: ReadingExtractor) -> Column:
        values = F.filter(
            transform(extractor.texts, lambda text: extractor.value(text)), is_finite
        )
        return transform(
            values, lambda value: struct(lit(kind).alias("kind"), value.alias("value"))
        )

    extractors = power_log.power_readings()
    all_samples = concat(
        *(extract_samples(kind, extractor) for kind, extractor in extractors.items())
    )
    return computed_once(lines, samples=when(extractors["cpu"].clue, all_samples))


def mean_watts() -> list[Column]:
    """Return mean `cpu_w`, `gpu_w` and `package_w` columns computed from `power_totals`.

    If there are no package samples, package power falls back to CPU power plus any GPU power.
    """
    cpu, gpu, package = (
        try_divide(f"sum_{kind}", f"n_{kind}") for kind in POWER_PREFIXES
    )
    return [
        cpu.alias("cpu_w"),
        gpu.alias("gpu_w"),
        coalesce(package, cpu + zeroifnull(gpu)).alias("package_w"),
    ]


def mean_power(lines: DataFrame, first_match: bool = False) -> DataFrame:
    """Return mean `cpu_w`, `gpu_w` and `package_w` per log, and whether any sample was `captured`."""
    totals = _group_readings_by_log(
        lines,
        (
            power_log.first_match_power_readings()
            if first_match
            else power_log.power_readings()
        ),
    ).agg(*power_totals())
    has_samples = greatest(*(f"n_{kind}" for kind in POWER_PREFIXES)) > 0
    return totals.select("run_id", *mean_watts(), has_samples.alias("captured"))


def mean_ipc(lines: DataFrame, first_match: bool = False) -> DataFrame:
    """Return the counts of reported and process-derived IPC values per log, and the mean `ipc` across both."""
    reported_extractors = (
        power_log.first_reported_ipc_readings()
        if first_match
        else power_log.reported_ipc_readings()
    )
    return _group_readings_by_log(
        lines, reported_extractors | power_log.process_ipc_readings()
    ).agg(
        count(_value_for_kinds("stated_ipc")).alias("n_stated"),
        count(_value_for_kinds("process_ipc")).alias("n_process"),
        _mean_ipc(),
    )


def summarize_temperatures(lines: DataFrame) -> DataFrame:
    """Return the temperature reading count, the last reading as logged and the maximum for each log."""
    return _group_readings_by_log(lines, power_log.temperature_readings()).agg(
        count("text").alias("n_readings"),
        or_not_available(_last_temperature()).alias("thermals"),
        F.max("value").alias("max_celsius"),
    )


def summarize_log_readings(lines: DataFrame) -> DataFrame:
    """Compute each log's run record fields in a single scan: mean watts, `ipc` and `thermals`."""
    totals = _group_readings_by_log(lines, _all_readings()).agg(
        *power_totals(), _mean_ipc(), _last_temperature().alias("thermals")
    )
    return totals.select("run_id", *mean_watts(), "ipc", "thermals")


def with_readings(lines: DataFrame) -> DataFrame:
    """Add a `readings` array with each reading's `kind`, `value` (finite or null) and, for temperatures, raw `text`."""

    def parse_readings(kind: str, extractor: ReadingExtractor) -> Column:
        def build_reading(text: Column) -> Column:
            raw_text = text if kind == "temperature" else lit(None).cast("string")
            value = finite_or_null(extractor.value(text))
            return struct(
                lit(kind).alias("kind"), value.alias("value"), raw_text.alias("text")
            )

        return when(
            extractor.clue, transform(extractor.texts, build_reading)
        ).otherwise(array())

    return lines.withColumn(
        "readings", concat(*(parse_readings(*item) for item in _all_readings().items()))
    )


def aggregate_stream_readings(distinct_lines: DataFrame) -> DataFrame:
    """Compute `summarize_log_readings` as a single streaming-compatible aggregation over `with_readings` output.

    Also adds `n_lines`, `n_missing` (line numbers missing between a log's first and last line) and `max_celsius`.
    """
    n_lines = count_if(zeroifnull("nth") == 0)
    n_missing = try_subtract(F.max("line_no"), F.min("line_no")) - (n_lines - 1)
    return (
        distinct_lines.select(
            *LINE_KEY, posexplode_outer("readings").alias("nth", "reading")
        )
        .select(*LINE_KEY, "nth", "reading.*")
        .groupBy("run_id")
        .agg(
            n_lines.alias("n_lines"),
            n_missing.alias("n_missing"),
            *power_totals(),
            _mean_ipc(),
            or_not_available(_last_temperature()).alias("thermals"),
            F.max(_value_for_kinds("temperature")).alias("max_celsius"),
        )
        .select(
            "run_id",
            "n_lines",
            "n_missing",
            *mean_watts(),
            "ipc",
            "thermals",
            "max_celsius",
        )
    )


def ipc_by_process(
    lines: DataFrame, processes: Sequence[str] = power_log.ALL_PROCESSES
) -> DataFrame:
    """Return row and run counts and the unweighted and cycle-weighted mean IPC per process name, across all logs."""
    instructions, cycles = power_log.parse_process_counters(col("text"))
    process = regexp_extract("line", r"\S+", 0)
    return (
        power_log.extract_readings(lines, power_log.process_ipc_readings(processes))
        .filter(col("value").isNotNull())
        .select(
            *LINE_KEY,
            process.alias("process"),
            instructions.alias("instructions"),
            cycles.alias("cycles"),
        )
        .distinct()
        .groupBy("process")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("run_id").alias("n_runs"),
            avg(col("instructions") / col("cycles")).alias("mean_ipc"),
            (F.sum("instructions") / F.sum("cycles")).alias("weighted_ipc"),
        )
    )


def _bitmap_word_index() -> Column:
    return shiftright("line_no", 6)


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, int(line_no & 63))")


def line_bitmaps(lines: DataFrame) -> DataFrame:
    """Encode each log's line numbers as a bitmap with 64 `bits` per `word`, reducing shuffle size by up to 64x."""
    return lines.groupBy("run_id", _bitmap_word_index().alias("word")).agg(
        bit_or(_bitmap_bit_mask()).alias("bits"), count("*").alias("n_rows")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Count the distinct lines (`n_lines`) and duplicate rows (`n_repeats`) in each log."""
    n_lines = F.sum(bit_count("bits"))
    bitmaps_by_log = line_bitmaps(lines).groupBy("run_id")
    return bitmaps_by_log.agg(
        n_lines.alias("n_lines"), (F.sum("n_rows") - n_lines).alias("n_repeats")
    )
