"""Stateful operators for streams in which new rows supersede earlier ones, backed by Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from centroidal.functions.geometry import to_matrix
from centroidal.functions.numbers import is_finite
from centroidal.operators.run_records import BASELINE_KEY, is_baseline

# Consecutive point ids share a state entry (a page), which amortises the per-call overhead over up to 64 points.
_PAGE_BITS = 6

# Single-precision values are bucketed into this many magnitude bands, each 2^14 times as wide as the previous one.
_BANDS, _BAND_BITS = 10, 14

_MIN_INT64 = -(2**63)


def _event_dtype(dimensions: int) -> np.dtype:
    key_fields = [
        (name, "<i8") for name in ("point_id", "time", "event_id", "cluster_id")
    ]
    return np.dtype([*key_fields, ("features", "<f4", dimensions)])


def _latest_event_indices(events: np.ndarray) -> np.ndarray:
    """Return the index of each point's latest event, ordered by point id. Ties resolve to the last occurrence."""
    order = np.lexsort((events["event_id"], events["time"], events["point_id"]))
    sorted_ids = events["point_id"][order]
    return order[np.append(sorted_ids[1:] != sorted_ids[:-1], True)]


def _pack_latest_events(events: DataFrame, event_dtype: np.dtype) -> DataFrame:
    """Deduplicate each Arrow batch to the latest event per point and pack by page, to limit skew from hot points."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed = np.empty(len(batch), event_dtype)
            for name in event_dtype.names:
                packed[name] = (
                    to_matrix(batch[name])
                    if name == "features"
                    else batch[name].to_numpy()
                )
            packed = packed[_latest_event_indices(packed)]
            pages, starts = np.unique(
                packed["point_id"] >> _PAGE_BITS, return_index=True
            )
            yield pa.record_batch(
                {
                    "page": pages,
                    "events": [page.tobytes() for page in np.split(packed, starts[1:])],
                }
            )

    timestamped = events.withColumn(
        "time", coalesce(unix_micros("event_time"), lit(_MIN_INT64))
    )
    return timestamped.select(*event_dtype.names).mapInArrow(
        pack_batches, "page bigint, events binary"
    )


def _compute_band_deltas(added: np.ndarray, retracted: np.ndarray) -> pa.RecordBatch:
    """Compute the count and sum deltas per cluster, dimension and magnitude band."""
    events = np.concatenate([added, retracted])
    values = events["features"].astype(np.float64)
    signs = np.broadcast_to(
        np.where(np.arange(len(events)) < len(added), 1, -1)[:, None], values.shape
    )
    clusters, labels = np.unique(events["cluster_id"], return_inverse=True)
    shape = len(clusters), values.shape[1], _BANDS
    bands = np.maximum(np.frexp(values)[1], 0) // _BAND_BITS
    flat_indices = np.ravel_multi_index(
        (labels[:, None], np.arange(shape[1]), bands), shape
    )
    unique_indices, bins = np.unique(flat_indices.ravel(), return_inverse=True)
    label, dim, band = (
        np.array(index) for index in np.unravel_index(unique_indices, shape)
    )
    n = np.bincount(bins, signs.ravel()).astype(np.int64)
    total = np.bincount(bins, (signs * values).ravel())
    return pa.record_batch(
        {
            "cluster_id": clusters[label],
            "dim": dim + 1,
            "band": band,
            "n": n,
            "total": total,
        }
    )


def current_means(events: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate assigned events into `n_points` and mean `coord` updates per `cluster_id` and `dim`.

    The state holds each point's latest event. A newer event is added to the sums and the previous one is retracted.
    Sums are tracked per magnitude band, so retracting an extreme outlier leaves no rounding error in the mean.
    """
    event_dtype = _event_dtype(dimensions)

    def unpack_events(buffers) -> np.ndarray:
        return np.frombuffer(b"".join(buffers), event_dtype)

    def upsert_events(
        _, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = unpack_events(state.getOption or ())
        for frame in frames:
            incoming = unpack_events(frame["events"])
            merged = np.concatenate([incoming, stored])
            is_latest = np.zeros(len(incoming) + len(stored), bool)
            is_latest[_latest_event_indices(merged)] = True
            added = incoming[is_latest[: len(incoming)]]
            retracted = stored[~is_latest[len(incoming) :]]
            stored = merged[is_latest]
            if len(added):
                state.update((stored.tobytes(),))
                yield pd.DataFrame(
                    {"entering": [added.tobytes()], "leaving": [retracted.tobytes()]}
                )

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield _compute_band_deltas(
                    *(
                        unpack_events(col.to_pylist())
                        for col in batch.slice(start, 256).columns
                    )
                )

    pages = _pack_latest_events(events, event_dtype).groupBy("page")
    changelog = pages.applyInPandasWithState(
        upsert_events,
        "entering binary, leaving binary",
        "events binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    deltas = changelog.mapInArrow(
        compute_deltas,
        "cluster_id bigint, dim bigint, band bigint, n bigint, total double",
    )
    band_masks = (F.col("band") == band for band in range(_BANDS))
    totals = (
        when(F.sum(when(mask, F.col("n"))) > 0, F.sum(when(mask, F.col("total"))))
        for mask in band_masks
    )
    return deltas.groupBy("cluster_id", F.col("dim").cast("int").alias("dim")).agg(
        F.sum("n").alias("n_points"),
        try_divide(sum(map(zeroifnull, totals)), F.sum("n")).alias("coord"),
    )


def _update_baseline_state(
    _, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state and emit the new runs, or all runs if the baseline changed."""
    *baseline, run_ids, durations = state.getOption or (
        _MIN_INT64,
        _MIN_INT64,
        np.nan,
        b"",
        b"",
    )
    runs = dict(
        zip(
            np.frombuffer(run_ids, np.int64).tolist(), np.frombuffer(durations).tolist()
        )
    )
    n_unchanged = len(runs)
    for frame in frames:
        columns = (
            frame[name].tolist()
            for name in ("is_baseline", "started", "run_id", "wall_seconds")
        )
        for is_baseline_run, started, run_id, wall_seconds in zip(*columns):
            if not is_baseline_run:
                runs[run_id] = wall_seconds
            elif [started, run_id] > baseline[:2]:
                baseline = [started, run_id, wall_seconds]
                n_unchanged = 0
    run_ids = np.fromiter(runs, np.int64)
    durations = np.fromiter(runs.values(), np.float64)
    state.update((*baseline, run_ids.tobytes(), durations.tobytes()))
    if len(runs) > n_unchanged:
        changed = {
            "run_id": run_ids[n_unchanged:],
            "wall_seconds": durations[n_unchanged:],
        }
        yield pd.DataFrame(changed | {"baseline_seconds": baseline[2]})


def with_latest_baseline(runs: DataFrame, n_salts: int) -> DataFrame:
    """Emit `run_id`, `wall_seconds` and `baseline_seconds` per non-baseline run, re-emitting on each newer baseline.

    The state holds the baseline for each host and dataset, plus 16 bytes per run. To avoid skew from a hot dataset,
    runs are salted across `n_salts` state entries and baselines are replicated to all of them.
    """
    all_salts = sequence(lit(0), lit(n_salts - 1))
    run_salt = array(pmod(F.hash("run_id"), n_salts))
    salted_runs = runs.where(~is_baseline() | is_finite(F.col("wall_seconds"))).select(
        *BASELINE_KEY,
        explode(when(is_baseline(), all_salts).otherwise(run_salt)).alias("salt"),
        is_baseline().alias("is_baseline"),
        unix_micros("started_at").alias("started"),
        "run_id",
        "wall_seconds",
    )
    return salted_runs.groupBy(*BASELINE_KEY, "salt").applyInPandasWithState(
        _update_baseline_state,
        "run_id bigint, wall_seconds double, baseline_seconds double",
        "started bigint, run_id bigint, baseline_seconds double, ids binary, seconds binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
