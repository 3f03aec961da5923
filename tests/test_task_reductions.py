"""Per-batch map-side reductions give the same results as processing every point downstream."""

import numpy as np
import pytest

from centroidal.operators.assign import assign_nearest
from centroidal.operators.centroids import Centroids
from centroidal.operators.evaluation import silhouettes
from centroidal.operators.feed import assign_distinct_events
from centroidal.session import create_local_dataframe, temporary_settings


@pytest.mark.parametrize("origin", [0.0, 1e8])
def test_batched_silhouettes_match_pairwise_reference(spark, origin):
    rng = np.random.default_rng(0)
    centroids = origin + np.array([[0.0, 0.0], [4.0, 0.0], [0.0, 5.0]])
    vectors = centroids[np.arange(90) % 3] + rng.normal(size=(90, 2))
    labels = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    membership = labels[:, None] == np.arange(3)
    totals = ((vectors[:, None] - vectors) ** 2).sum(axis=2) @ membership
    sizes = membership.sum(axis=0)
    intra = totals[membership] / (sizes[labels] - 1)
    inter = np.where(membership, np.inf, totals / sizes).min(axis=1)
    expected = np.bincount(labels, (inter - intra) / np.maximum(intra, inter)) / sizes

    points = create_local_dataframe(
        spark, [(vector,) for vector in vectors.tolist()], "features array<double>"
    ).coalesce(2)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = sorted(silhouettes(points, Centroids.numbered(centroids)).collect())
    assert [row.n_points for row in actual] == sizes.tolist()
    assert [row.silhouette for row in actual] == pytest.approx(expected, rel=1e-6)


def test_events_are_deduplicated_during_scoring(spark):
    rows = [(1, [0.0])] * 500 + [(2, [9.0]), (3, None)] * 2
    events = create_local_dataframe(
        spark, rows, "event_id bigint, features array<double>"
    ).coalesce(2)
    centroids = Centroids.numbered(np.array([[1.0], [7.0]]))
    assert (
        assign_nearest(events, centroids, ["event_id"], thin_by="event_id").count() <= 6
    )
    scored = assign_distinct_events(events, centroids, [])
    assert sorted(map(tuple, scored.collect())) == [
        (1, 0, 1.0),
        (2, 1, 4.0),
        (3, None, None),
    ]
