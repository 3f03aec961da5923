"""An interrupted partitioned fit resumes to the same result without recomputing completed iterations."""

from unittest.mock import Mock

import numpy as np
import pytest

from centroidal.operators import partitioned
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.kmeans import refine
from centroidal.operators.lloyd import DOUBLE_PRECISION, RELOCATING
from centroidal.operators.partitioned import resume_partitioned_fit, fit_partitioned
from centroidal.operators.saved_passes import PassCheckpoints
from centroidal.operators.tiles import PointTiles
from centroidal.sources.paths import SharedPath
from tests.support import assert_same_rows, points_frame

VECTORS = np.array(
    [[0, 0], [1, 0], [0, 2], [20, 0], [21, 1], [23, 0], [0, 40], [2, 41], [300, 0]],
    float,
)


@pytest.fixture
def searches(monkeypatch) -> Mock:
    search_spy = Mock(wraps=partitioned._search)
    monkeypatch.setattr(partitioned, "_search", search_spy)
    return search_spy


def test_fit_interrupted_before_model_commit_resumes_with_different_tiles(
    spark, tmp_path, monkeypatch, searches
):
    points = points_frame(spark, VECTORS)
    rules = RELOCATING.limited_to(2)
    initial = Centroids.numbered(np.array([[0.0, 0], [0, 0], [0, 0], [200, 0]]))
    publish = SharedPath.publish
    calls = []
    with PointBlocks(points) as blocks:
        expected = refine(blocks, initial, rules)

    def fail_on_second_model_commit(*args):
        calls.append(args)
        if len(calls) == 4:
            raise InterruptedError("stopped by the test")
        publish(*args)

    monkeypatch.setattr(SharedPath, "publish", fail_on_second_model_commit)
    with PointTiles(points) as tiles, pytest.raises(InterruptedError):
        fit_partitioned(tiles, initial.to_frame(spark), rules, save_in=str(tmp_path))
    searches.reset_mock()
    with PointTiles(points.repartition(3), tile_cells=1) as tiles:
        clusters, relocations = fit_partitioned(
            tiles, initial.to_frame(spark), rules, save_in=str(tmp_path)
        )
    # One search for the second iteration and one to compute the final cluster sizes.
    assert searches.call_count == 2
    assert_same_rows(clusters, expected.clusters(spark))
    assert_same_rows(relocations, expected.relocated_points(spark))
    assert {row.iteration for row in relocations.collect()} == {1, 2}


def test_checkpoints_are_reused_only_for_unchanged_inputs(spark, tmp_path, searches):
    points = points_frame(spark, [[0], [2], [10]])
    checkpoint_dir = str(tmp_path)
    initial = Centroids.numbered(np.array([[0.0], [10], [99]])).to_frame(spark)
    history = [(1, 1, 1, 1.0, pytest.approx(1 / 3)), (2, 0, 1, 0.0, 0.0)]
    with PointTiles(points) as tiles:
        for max_passes in (5, 20, 1):
            passes = resume_partitioned_fit(
                tiles, initial, DOUBLE_PRECISION.limited_to(max_passes), checkpoint_dir
            )
            assert (
                sorted(passes.collect()) == history[:max_passes]
                and searches.call_count == 2
            )
    assert (
        PassCheckpoints(
            checkpoint_dir,
            points_frame(spark, [[0], [2], [11]]),
            initial,
            DOUBLE_PRECISION,
        ).count(20)
        == 0
    )
    assert (
        PassCheckpoints(
            checkpoint_dir, points, initial.limit(2), DOUBLE_PRECISION
        ).count(20)
        == 0
    )
    assert PassCheckpoints(checkpoint_dir, points, initial, RELOCATING).count(20) == 0
