"""The codebook index meets its accuracy targets across distributions and probes few cells on structured data."""

import numpy as np
import pytest

from centroidal.functions.codebook_index import CodebookIndex
from centroidal.functions.geometry import find_nearest_centroids, sq_distances
from centroidal.operators.approximate import SAMPLE_POINTS, TARGET_EXCESS, TARGET_RECALL
from tests import brute_force


def sample_vectors(shape: str | int, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    if shape == "uniform":
        return rng.uniform(size=(count, 64))
    if shape == "blobs":
        return rng.uniform(-10, 10, (30, 64))[
            rng.integers(30, size=count)
        ] + rng.normal(size=(count, 64))
    return (
        rng.normal(size=(count, shape))
        @ np.linalg.qr(rng.normal(size=(64, shape)))[0].T
    )


@pytest.mark.parametrize(
    "shape, most_probed",
    [("uniform", 1), ("blobs", 0.15), (4, 0.1), (8, 0.2), (16, 0.5)],
)
def test_probe_count_tuned_on_sample_generalizes_to_held_out_points(shape, most_probed):
    codebook, sample, points = np.split(
        sample_vectors(shape, 4096 + SAMPLE_POINTS + 4000), [4096, 4096 + SAMPLE_POINTS]
    )
    index = CodebookIndex.build(np.arange(4096), codebook)
    n_probes = index.probes_needed(
        sample.astype(np.float32), TARGET_RECALL, TARGET_EXCESS
    )
    points = points.astype(np.float32)
    (ids, approx_sq_distances), exact_ids = index.search(
        points, n_probes
    ), find_nearest_centroids(points, codebook)
    assert approx_sq_distances == pytest.approx(
        np.square(points - codebook[ids]).sum(axis=1)
    )
    assert np.mean(ids == exact_ids) >= 0.95
    assert (
        np.sqrt(approx_sq_distances).sum()
        <= 1.01 * np.sqrt(sq_distances(points, codebook[exact_ids])).sum()
    )
    assert n_probes <= most_probed * len(index.centres)
    assert np.array_equal(index.search(points[::-7], n_probes)[0], ids[::-7])


@pytest.mark.parametrize("size", [1, 3, 200])
@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-25, 0), (1e25, 0), (1, 1e9)])
def test_probing_all_cells_is_exact_with_ties_duplicate_centroids_and_extreme_values(
    size, scale, offset
):
    codebook, points = np.split(
        np.random.default_rng(size).integers(-3, 4, (500, 3)) * float(scale) + offset,
        [size],
    )
    index = CodebookIndex.build(np.arange(size), codebook)
    expected = brute_force.all_sq_distances(points, codebook).argmin(axis=1)
    assert np.array_equal(index.search(points, len(index.centres))[0], expected)
