"""Synthetic datasets of balanced Gaussian blobs, generated in parallel from a table of specs.

A spec has a unique `spec_id`, a `dataset_name`, `n_points`, `dimensions` and `clusters`. Its rows are
generated in fixed-size chunks, each with an independently seeded RNG, so the output is deterministic
regardless of how chunks are assigned to tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    least,
    lit,
    pmod,
    sequence,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from centroidal.functions.geometry import to_vectors, uniform_by_id
from centroidal.functions.text import sanitize_file_name
from centroidal.operators.seeding import SEED
from centroidal.session import core_count
from centroidal.sources.csv_datasets import CsvDatasets

# Centre coordinates are uniform in [-CENTRE_RANGE, CENTRE_RANGE]; points add Gaussian noise to their centre.
CENTRE_RANGE = 10.0
STANDARD_DEVIATION = 1.5

# The standard benchmark workload, as rows of `dataset_specs`.
STANDARD_TIERS = (
    (1, "tier1_small", 10_000, 8, 5),
    (2, "tier2_medium", 100_000, 16, 8),
    (3, "tier3_large", 2_000_000, 64, 10),
)

_CHUNK_CELLS = 1 << 16
_TASK_CELLS = 1 << 24
_POINT_SCHEMA = "spec_id bigint, dataset string, row_no bigint, label int, features array<float>, starts_part boolean"


def with_spec_rejection_reason(specs: DataFrame) -> DataFrame:
    """Add a `reason` column with each spec's validation error, or null if the spec is valid."""
    n_points = col("n_points")
    dimensions = col("dimensions")
    clusters = col("clusters")
    reason = (
        when(
            n_points.isNull() | dimensions.isNull() | clusters.isNull(), "missing_size"
        )
        .when(dimensions < 1, "no_dimensions")
        .when(clusters < 1, "no_clusters")
        .when(n_points < clusters, "too_few_points")
    )
    return specs.withColumn("reason", reason)


def filter_invalid_specs(specs: DataFrame) -> DataFrame:
    """Return the invalid specs with their rejection `reason`."""
    return with_spec_rejection_reason(specs).filter(col("reason").isNotNull())


def filter_valid_specs(specs: DataFrame) -> DataFrame:
    """Return the valid specs with their output directory name in `dataset`."""
    dir_name = concat_ws(
        "_", "spec_id", substring(sanitize_file_name(col("dataset_name")), 1, 64)
    )
    return (
        with_spec_rejection_reason(specs)
        .filter(col("reason").isNull())
        .drop("reason")
        .withColumn("dataset", dir_name)
    )


def generate_blobs(
    specs: DataFrame, seed: int = SEED, parallelism: int | None = None
) -> DataFrame:
    """Generate points for each valid spec: `spec_id`, zero-based `row_no`, `label` and single-precision `features`."""
    return _generate(filter_valid_specs(specs), seed, parallelism).drop(
        "dataset", "starts_part"
    )


def _generate(specs: DataFrame, seed: int, parallelism: int | None) -> DataFrame:
    """Split each spec into parts in proportion to its size, and generate them in consecutive partitions."""
    cells = col("n_points").cast("double") * col("dimensions")
    total_cells = specs.agg(F.sum(cells)).collect()[0][0] or 1.0
    n_tasks = max(
        parallelism or core_count(specs.sparkSession),
        math.ceil(total_cells / _TASK_CELLS),
    )
    n_parts = col("n_parts")
    parts = specs.withColumn(
        "n_parts", least(ceil(cells / total_cells * n_tasks), lit(n_tasks))
    ).withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    partition_id = pmod(xxhash64("spec_id"), n_tasks - n_parts + 1) + col("part")

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spec in batch.to_pylist():
                yield from _generate_part(spec, seed)

    return parts.repartitionById(n_tasks, partition_id.cast("int")).mapInArrow(
        generate_batches, _POINT_SCHEMA
    )


def _generate_part(spec: dict, seed: int) -> Iterator[pa.RecordBatch]:
    n_points = spec["n_points"]
    part = spec["part"]
    n_parts = spec["n_parts"]
    rows_per_chunk = max(1, _CHUNK_CELLS // spec["dimensions"])
    all_offsets = range(0, n_points, rows_per_chunk)
    offsets = all_offsets[
        len(all_offsets) * part // n_parts : len(all_offsets) * (part + 1) // n_parts
    ]
    for offset in offsets:
        yield _generate_chunk(
            spec,
            np.arange(offset, min(offset + rows_per_chunk, n_points)),
            seed,
            first_row=offsets[0],
        )


def _permute_indices(indices: np.ndarray, size: int, *seeds: int) -> np.ndarray:
    """Map indices through a seeded permutation of [0, size) without materializing the full permutation.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    round_keys = np.random.default_rng([seed % 2**64 for seed in seeds]).integers(
        1 << 62, size=4
    )
    indices, pending = indices.copy(), np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(indices[pending], 1 << half_bits)
        for key in round_keys:
            left, right = right, left ^ (
                uniform_by_id(right, key) * (1 << half_bits)
            ).astype(np.int64)
        indices[pending] = left << half_bits | right
        pending = pending[indices[pending] >= size]
    return indices


def _generate_chunk(
    spec: dict, row_numbers: np.ndarray, seed: int, first_row: int
) -> pa.RecordBatch:
    """Generate one chunk, assigning labels round-robin over all permuted rows to shuffle and exactly balance them."""
    dimensions = spec["dimensions"]
    n_rows = len(row_numbers)
    rng = np.random.default_rng(
        [seed % 2**64, spec["spec_id"] % 2**64, int(row_numbers[0])]
    )
    labels = (
        _permute_indices(row_numbers, spec["n_points"], spec["spec_id"], seed)
        % spec["clusters"]
    )
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    uniform_samples = uniform_by_id(
        unique_labels[:, None] * dimensions + np.arange(dimensions),
        seed,
        spec["spec_id"],
    )
    centres = (CENTRE_RANGE * (2 * uniform_samples - 1)).astype(np.float32)
    features = centres[label_indices] + STANDARD_DEVIATION * rng.standard_normal(
        (n_rows, dimensions), dtype=np.float32
    )
    return pa.record_batch(
        {
            "spec_id": np.full(n_rows, spec["spec_id"], np.int64),
            "dataset": pa.repeat(spec["dataset"], n_rows),
            "row_no": row_numbers,
            "label": labels.astype(np.int32),
            "features": to_vectors(features),
            "starts_part": row_numbers == first_row,
        }
    )


def write_blobs(
    target: CsvDatasets,
    specs: DataFrame,
    seed: int = SEED,
    parallelism: int | None = None,
) -> DataFrame:
    """Generate a dataset for each valid spec, write it as point CSV, and return the lines of the written files.

    Headers and records are formatted as text so that datasets with different column counts can share one write.
    """
    specs = filter_valid_specs(specs)
    feature_names = transform(
        sequence(lit(1), F.size("features")), lambda i: concat(lit("x"), i)
    )
    header = concat_ws(",", feature_names, lit("label"))
    record = concat_ws(",", col("features").cast("array<string>"), "label")
    lines = (
        _generate(specs, seed, parallelism)
        .withColumn(
            "is_record",
            explode(
                when(col("starts_part"), lit([False, True])).otherwise(lit([True]))
            ),
        )
        .sortWithinPartitions("dataset", "row_no", "is_record")
        .select(
            "dataset", when(col("is_record"), record).otherwise(header).alias("line")
        )
    )
    # Lines never contain tabs, so a tab delimiter prevents the CSV writer from quoting them.
    return target.write(
        lines, specs.select("dataset", "spec_id", "dataset_name"), sep="\t"
    )


def parse_blob_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines returned by `write_blobs` into rows with the `generate_blobs` schema."""
    fields = col("fields")
    return (
        lines.filter(col("row_no") > 0)
        .withColumn("fields", split("line", ","))
        .select(
            "spec_id",
            (col("row_no") - 1).alias("row_no"),
            element_at(fields, -1).cast("int").alias("label"),
            F.slice(fields, 1, F.size(fields) - 1)
            .cast("array<float>")
            .alias("features"),
        )
    )
