import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.llm.batches import sizes_to_offsets
from centroidal.llm.packed_runs import (
    pack_runs,
    pack_sorted_runs,
    unpack_runs,
    unpack_sorted_runs,
)

VALUES = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 255, 256, 2**56 - 1, 2**56, 2**64 - 1]
)
RUNS = st.lists(st.lists(VALUES, min_size=1, max_size=6), max_size=6)


def flat(runs: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(runs, []), np.uint64), np.array(
        [len(run) for run in runs], np.int64
    )


@settings(deadline=None, database=None)
@given(RUNS, RUNS)
def test_separately_packed_runs_round_trip_after_concatenation(left, right):
    packed = [
        pack_runs(values, sizes_to_offsets(sizes))
        for values, sizes in map(flat, (left, right))
    ]
    values, sizes = flat(left + right)
    assert unpack_runs(pa.concat_arrays(packed), sizes).tolist() == values.tolist()


@settings(deadline=None, database=None)
@given(RUNS)
def test_sorted_runs_round_trip_from_any_slice_offset(runs):
    runs = [sorted(run) for run in runs]
    values, sizes = flat(runs)
    first_values, deltas = pack_sorted_runs(values, sizes_to_offsets(sizes))
    for start in range(len(runs) + 1):
        assert unpack_sorted_runs(
            first_values[start:], deltas[start:], sizes[start:]
        ).tolist() == sum(runs[start:], [])


def test_packing_uses_six_bytes_per_sorted_hash_and_one_per_small_count():
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, 2_000_000, dtype=np.uint64)
    )
    offsets = np.arange(0, len(hashes) + 1, 10_000)
    assert pack_sorted_runs(hashes, offsets)[1].nbytes < 6.01 * len(hashes)
    assert pack_runs(hashes % 200, offsets).nbytes < 1.01 * len(hashes)
