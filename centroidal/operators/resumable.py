"""K-means fitting with a checkpoint after every iteration, so a restarted job skips completed iterations."""

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from centroidal.functions.geometry import to_matrix
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.kmeans import VARIANTS, Variant, initialize_fit
from centroidal.operators.lloyd import Fit, passes
from centroidal.sources.store import Table


def _load_latest_checkpoint(
    checkpoint_table: Table, variant: Variant
) -> tuple[Fit | None, int]:
    """Return the last committed fit and the attempt that saved it, or `(None, 0)` if there is no checkpoint."""
    commits = checkpoint_table.commits()
    if not commits:
        return None, 0
    checkpoint = (
        checkpoint_table.read_commits(commits[-1:]).toArrow().sort_by("cluster_id")
    )
    fit = Fit(
        centroids=to_matrix(checkpoint["centroid"]),
        rules=variant.rules,
        counts=checkpoint["n_points"].to_numpy(),
        sums=to_matrix(checkpoint["sums"]),
        iterations=checkpoint["iteration"][0].as_py(),
        converged=checkpoint["converged"][0].as_py(),
    )
    return fit, checkpoint["attempt"][0].as_py()


def resume_fit(
    blocks: PointBlocks,
    checkpoint_table: Table,
    k: int | None = None,
    variant: Variant = VARIANTS["baseline"],
    pass_budget: int | None = None,
) -> DataFrame:
    """Start a fit or resume it from `checkpoint_table`, running at most `pass_budget` more iterations.

    Returns all checkpoints so far: `iteration`, `cluster_id`, `centroid` and the `attempt` that ran the iteration.
    """
    fit, attempt = _load_latest_checkpoint(checkpoint_table, variant)
    if fit is None:
        fit = initialize_fit(blocks, k, variant)
    for (latest_fit,) in islice(passes(blocks, [fit]), pass_budget):
        checkpoint = Centroids.numbered(latest_fit.centroids).to_arrow(
            n_points=latest_fit.counts,
            sums=latest_fit.sums,
            iteration=np.int32(latest_fit.iterations),
            converged=np.bool_(latest_fit.converged),
            attempt=np.int32(attempt + 1),
        )
        checkpoint_table.write_small(
            checkpoint, replace=False, number=latest_fit.iterations
        )
    return checkpoint_table.read(
        "iteration int, cluster_id bigint, centroid array<double>, attempt int"
    ).select("iteration", "cluster_id", "centroid", "attempt")
