"""Approximate nearest-centroid assignment for large codebooks, using an index calibrated on a sample.

The number of cells to probe depends on the data: a few if it is clustered or has low intrinsic dimensionality,
and most of them if it is uniform noise. An exact search therefore runs on a sample of the points first, to find
the smallest probe count that meets the accuracy targets.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, struct, xxhash64

from centroidal.functions.codebook_index import CodebookIndex
from centroidal.functions.geometry import to_matrix
from centroidal.operators.assign import assign_nearest, map_points
from centroidal.operators.centroids import CentroidSet
from centroidal.sources.paths import Scratch

SAMPLE_POINTS = 1024

# At this sample size, the targets give a margin of seven standard errors over a recall of 0.95 on the full dataset.
TARGET_RECALL = 0.98
TARGET_EXCESS = 0.003


def _sample_points(points: DataFrame) -> np.ndarray:
    sample = (
        points.orderBy(xxhash64("point_id"), "point_id")
        .select("features")
        .limit(SAMPLE_POINTS)
        .toArrow()
    )
    return to_matrix(sample["features"]) if sample.num_rows else np.empty(0)


def _search(points: np.ndarray, model: tuple) -> tuple[np.ndarray, np.ndarray]:
    *index_fields, n_probes = model
    return CodebookIndex(*index_fields).search(points, n_probes)


def assign_approximately(
    points: DataFrame,
    codebook: CentroidSet,
    keep_cols: Sequence[str],
    target_recall: float = TARGET_RECALL,
    target_excess: float = TARGET_EXCESS,
    n_probes: int | None = None,
) -> DataFrame:
    """Return `keep_cols` of valid points with the approximate nearest `cluster_id` and its exact `sq_distance`.

    The calibration sample is selected by a hash of `point_id`, so it is deterministic. Sampling costs one scan, which
    is skipped if `n_probes` is given. Each codebook chunk, sized to fit a broadcast with its index, costs another scan.
    """
    if not len(codebook):
        return assign_nearest(points, codebook, keep_cols)
    sample = None if n_probes else _sample_points(points)
    passthrough_cols = list(dict.fromkeys([*keep_cols, "features"]))
    scratch = Scratch()
    checkpoint = None
    df = points.withColumn(
        "best", lit(None).cast("struct<sq_distance: double, cluster_id: bigint>")
    )
    n_remaining = len(codebook)
    for chunk in codebook.parts(overhead=2):
        index = CodebookIndex.build(chunk.ids, chunk.vectors)
        n_remaining = n_remaining - len(chunk)
        probes = (
            min(n_probes, len(index.centres))
            if n_probes
            else index.probes_needed(sample, target_recall, target_excess)
        )
        selected_cols = passthrough_cols if n_remaining else keep_cols
        result_schema = "cluster_id bigint, sq_distance double"
        assigned = map_points(
            df,
            [*selected_cols, "best"],
            chunk.dimensions,
            (*index, probes),
            _search,
            result_schema,
        )
        df = assigned.select(
            *selected_cols,
            least("best", struct("sq_distance", "cluster_id")).alias("best")
        )
        if n_remaining:
            df = scratch.write(df)
            scratch.release(checkpoint)
            checkpoint = df
    return df.select(*keep_cols, "best.cluster_id", "best.sq_distance")
