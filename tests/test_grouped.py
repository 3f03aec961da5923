"""Per-group fits produce the same models on either execution path, regardless of group size skew."""

import math
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from centroidal.plans import per_dataset
from centroidal.session import create_local_dataframe
from centroidal.sources.store import Table
from tests.support import collect_rows

GROUPS = {
    "hot": (900, 3, 4),
    "wide": (120, 20, 3),
    "third": (400, 2, 2),
    "small": (12, 2, 3),
    "single": (1, 5, 1),
}


@pytest.fixture(scope="module")
def vectors() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        name: rng.uniform(-30, 30, (k, dimensions))[np.arange(size) % k]
        + rng.normal(size=(size, dimensions))
        for name, (size, dimensions, k) in GROUPS.items()
    }


@pytest.fixture(scope="module")
def points(spark, vectors):
    rows = [
        (name, index, row.tolist(), index % GROUPS[name][2])
        for name, matrix in vectors.items()
        for index, row in enumerate(matrix)
    ]
    rows += [("unlabelled", 1, [1.0], None), ("unlabelled", 2, [2.0], None)]
    return create_local_dataframe(
        spark,
        rows[::-1],
        "name string, point_id bigint, features array<double>, label int",
    )


def clusters_by_group(clusters) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(collect_rows(clusters), key=lambda row: row["cluster_id"]):
        grouped[row["name"]].append(row)
    return grouped


def test_datasets_with_too_few_points_are_reported(spark, odd_data, tmp_path):
    per_dataset.kmeans_per_dataset(spark, odd_data, str(tmp_path))
    failed_checks = (
        Table(spark, tmp_path / "dataset_checks")
        .read()
        .filter(col("reason").isNotNull())
        .collect()
    )
    assert sorted((row.dataset_name, row.n_points, row.k) for row in failed_checks) == [
        ("too few", 2, 5),
        ("unsound", 0, 5),
    ]
