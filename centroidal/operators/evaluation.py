"""Clustering metrics. Each pre-aggregates the points to a few rows per cluster before any shuffle."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from centroidal.functions.geometry import (
    cluster_sums,
    find_nearest_centroids,
    sq_distance_matrix,
    sq_distances,
    to_matrix,
    to_vectors,
)
from centroidal.functions.numbers import finite_or_null
from centroidal.operators.assign import (
    assign_nearest,
    assign_per_set,
    assign_from_centroid_table,
    map_points,
)
from centroidal.operators.centroids import (
    MAX_BROADCAST_CELLS,
    Centroids,
    CentroidSet,
    explode_vector,
    collect_if_small,
    fits_broadcast,
    load_centroid_set,
)
from centroidal.operators.relational import (
    broadcast_if_small,
    top_n_per_group,
    lookup_join,
    with_row_numbers,
)
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import Scratch, materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def quantile_columns(value: Column) -> list[Column]:
    """Return `p50`, `p90` and `p99` aggregates from one mergeable sketch, each with at most 0.01% rank error."""
    percentiles = percentile_approx(value, list(QUANTILES.values()), 10_000)
    return [percentiles[index].alias(name) for index, name in enumerate(QUANTILES)]


def share_within_group(*keys: str) -> Column:
    """Return a row's `n_points` as a fraction of its group's total. Intended for pre-aggregated rows."""
    return col("n_points") / F.sum("n_points").over(Window.partitionBy(*keys))


def with_cluster_stats(
    assigned: DataFrame, clusters: DataFrame, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Add `n_points`, `cost` and `radius` to every row of `clusters`, empty clusters included."""
    stats = assigned.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.sum("sq_distance").alias("cost"),
        sqrt(F.max("sq_distance")).alias("radius"),
    )
    return clusters.join(stats, list(keys), "left").fillna({"n_points": 0, "cost": 0.0})


def assign_to_sets(
    points: DataFrame,
    centroid_sets: DataFrame,
    dimensions: int,
    max_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Return `set_name`, `cluster_id` and `sq_distance` for every valid point and stored centroid set.

    Sets that can be broadcast together share a scan, so the number of scans depends on the table size
    rather than the number of sets.
    """
    collected = collect_if_small(centroid_sets, dimensions, max_cells)
    if collected is not None:
        return _assign_to_collected_sets(points, collected, dimensions)
    # Bucket sets by start offset, in ranges of half the broadcast limit. The small sets in a bucket form
    # one batch, and a large set forms its own.
    bucket_size = max(1, max_cells // (2 * dimensions))
    offset = F.min("place") - 1
    numbered = materialize(
        with_row_numbers(centroid_sets, [], ["set_name", "cluster_id"], "place")
    )
    sets = numbered.groupBy("set_name").agg(
        (offset - offset % bucket_size).alias("at"),
        (F.count("*") > bucket_size).alias("is_large"),
    )
    batch_results = []
    for _, is_large, *name_range in (
        sets.groupBy("at", "is_large")
        .agg(F.min("set_name"), F.max("set_name"))
        .collect()
    ):
        batch = numbered.filter(col("set_name").between(*name_range))
        if is_large:
            assigned = assign_from_centroid_table(
                points, batch, dimensions, [], max_cells=max_cells
            )
            batch_results.append(assigned.withColumn("set_name", lit(name_range[0])))
        else:
            batch_results.append(
                _assign_to_collected_sets(points, batch.toArrow(), dimensions)
            )
    return reduce(DataFrame.unionByName, batch_results)


def _assign_to_collected_sets(
    points: DataFrame, centroid_sets: pa.Table, dimensions: int
) -> DataFrame:
    names = centroid_sets["set_name"].unique().to_pylist()
    if not names:
        return create_local_dataframe(
            points.sparkSession,
            [],
            "set_name string, cluster_id bigint, sq_distance double",
        )
    sets = [
        Centroids.from_arrow(
            centroid_sets.filter(pc.field("set_name") == name), dimensions
        )
        for name in names
    ]
    position = col("position")
    return (
        assign_per_set(points, sets)
        .select(
            "sq_distances", posexplode("cluster_ids").alias("position", "cluster_id")
        )
        .select(
            lit(names)[position].alias("set_name"),
            "cluster_id",
            col("sq_distances")[position].alias("sq_distance"),
        )
    )


def _sums_per_batch(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute `n_points`, coordinate `sums` and `scatter` (sum of squared deviations) per batch and cluster.

    The centroids must fit one broadcast.
    """
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        (centroids.ids, centroids.vectors)
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (ids, vectors), matrix = broadcast_centroids.value, to_matrix(
                batch["features"]
            )
            non_empty, labels = np.unique(
                find_nearest_centroids(matrix, vectors), return_inverse=True
            )
            counts, sums = cluster_sums(matrix, labels, len(non_empty))
            scatter = np.bincount(
                labels, sq_distances(matrix, (sums / counts[:, None])[labels])
            )
            yield pa.record_batch(
                {
                    "cluster_id": ids[non_empty],
                    "n_points": counts,
                    "sums": to_vectors(sums),
                    "scatter": scatter,
                }
            )

    schema = "cluster_id bigint, n_points bigint, sums array<double>, scatter double"
    return points.select("features").mapInArrow(aggregate_batches, schema)


def _sums_per_point(assigned: DataFrame) -> DataFrame:
    """Return the same columns as `_sums_per_batch`, treating each point as its own batch."""
    sums = col("features").cast("array<double>").alias("sums")
    return assigned.select(
        "cluster_id", lit(1).alias("n_points"), sums, lit(0.0).alias("scatter")
    )


def _partial_sums(
    points: DataFrame, centroids: DataFrame, dimensions: int, max_cells: int
) -> DataFrame:
    """Return partial cluster sums: per batch if the centroids fit one broadcast, otherwise per point."""
    model = load_centroid_set(centroids, dimensions, max_cells)
    if isinstance(model, Centroids) and len(model):
        return _sums_per_batch(points, model)
    return _sums_per_point(assign_nearest(points, model, ["features"]))


def compute_centroid_updates(
    points: DataFrame,
    centroids: DataFrame,
    dimensions: int,
    tolerance: float,
    max_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Compute the update to every centroid coordinate from one Lloyd iteration over valid points."""
    sums = (
        explode_vector(
            _partial_sums(points, centroids, dimensions, max_cells), "sums", "value"
        )
        .groupBy("cluster_id", "dim")
        .agg(F.sum("n_points").alias("n_points"), F.sum("value").alias("coord_sum"))
    )
    return (
        explode_vector(centroids.select("cluster_id", "centroid"), "centroid", "coord")
        .join(sums, ["cluster_id", "dim"], "left")
        .fillna({"n_points": 0, "coord_sum": 0.0})
        .withColumn("new_coord", coalesce(try_divide("coord_sum", "n_points"), "coord"))
        .withColumn("shift", F.abs(col("new_coord") - col("coord")))
        .withColumn(
            "moved", F.max("shift").over(Window.partitionBy("cluster_id")) > tolerance
        )
        .drop("coord")
    )


def label_costs(points: DataFrame, group_col: str) -> DataFrame:
    """Compute `label_cost` per group: the sum of squared distances from each point to its label's mean."""
    coordinates = explode_vector(
        points.select(group_col, "label", "features"), "features", "value"
    )
    scatter = coordinates.groupBy(group_col, "label", "dim").agg(
        (F.count("*") * var_pop("value")).alias("scatter")
    )
    return scatter.groupBy(group_col).agg(F.sum("scatter").alias("label_cost"))


def count_cluster_transitions(
    points: DataFrame, old_centroids: CentroidSet, new_centroids: CentroidSet
) -> DataFrame:
    """Count the valid points for each pair of old and new cluster assignments."""
    ids = col("cluster_ids")
    return (
        assign_per_set(points, [old_centroids, new_centroids])
        .groupBy(ids[0].alias("old_cluster_id"), ids[1].alias("new_cluster_id"))
        .agg(F.count("*").alias("n_points"))
        .withColumn("share", share_within_group("old_cluster_id"))
        .withColumn("changed", col("old_cluster_id") != col("new_cluster_id"))
    )


def label_contingency_table(assigned: DataFrame) -> DataFrame:
    """Count points per cluster and label, with their share of the cluster and a flag for its most frequent label."""
    counts = assigned.groupBy("cluster_id", "label").agg(F.count("*").alias("n_points"))
    sort_key = when(
        col("label").isNotNull(), struct((-col("n_points")).alias("rarity"), "label")
    )
    clusters = counts.groupBy("cluster_id").agg(
        F.sum("n_points").alias("size"), F.min(sort_key).label.alias("majority")
    )
    return lookup_join(counts, clusters, ["cluster_id"]).select(
        *counts.columns,
        (col("n_points") / col("size")).alias("share"),
        coalesce(col("label") == col("majority"), lit(False)).alias("is_majority"),
    )


def cluster_distribution(assigned: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's distribution over clusters, and its `lift` relative to the overall distribution."""
    counts = materialize(
        assigned.groupBy(group_col, "cluster_id").agg(
            F.count("*").alias("n_points"), avg("sq_distance").alias("mean_sq_distance")
        )
    )
    n_total = counts.agg(F.sum("n_points")).scalar()
    sizes = counts.groupBy("cluster_id").agg(F.sum("n_points").alias("size"))
    return (
        lookup_join(
            counts,
            sizes.select("cluster_id", (col("size") / n_total).alias("overall")),
            ["cluster_id"],
        )
        .withColumn("share", share_within_group(group_col))
        .withColumn("lift", col("share") / col("overall"))
        .drop("overall")
    )


def nearest_and_farthest_points(assigned: DataFrame, top_n: int) -> DataFrame:
    """Return each cluster's `top_n` points nearest to and farthest from its centroid, breaking ties by lowest id."""
    sides = assigned.withColumn("side", explode(lit(["nearest", "farthest"])))
    ranked = sides.withColumn(
        "rank_by", when(col("side") == "nearest", 1).otherwise(-1) * col("sq_distance")
    )
    top_points = top_n_per_group(
        ranked, ["cluster_id", "side"], ["rank_by", "point_id"], top_n, "place"
    )
    return top_points.select("cluster_id", "side", "place", "point_id", "sq_distance")


def summarize_distances(assigned: DataFrame) -> DataFrame:
    """Return each cluster's size, and the quantiles and maximum of its point-to-centroid distances."""
    distance = sqrt("sq_distance")
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("n_points"),
        *quantile_columns(distance),
        F.max(distance).alias("max_distance"),
    )


def _cluster_moments(points: DataFrame, centroids: Centroids) -> pa.Table:
    """Compute `size`, `mean` and a share of the cluster's total `variance` per non-empty cluster and `dim`.

    Deviations are computed within each batch and then between batches, to avoid catastrophic cancellation.
    """
    size = col("size")
    mean = col("mean")
    n_points = col("n_points")
    with Scratch() as scratch:
        partials = explode_vector(
            scratch.write(_sums_per_batch(points, centroids)), "sums", "value"
        )
        totals = partials.groupBy("cluster_id", "dim").agg(
            F.sum(n_points).alias("size"),
            (F.sum("value") / F.sum(n_points)).alias("mean"),
        )
        deviation = col("value") / n_points - mean
        scatter = (
            col("scatter") / centroids.dimensions + n_points * deviation * deviation
        )
        return (
            partials.join(
                broadcast_if_small(totals, 40, centroids.n_cells), ["cluster_id", "dim"]
            )
            .groupBy("cluster_id", "dim", size, mean)
            .agg((F.sum(scatter) / size).alias("variance"))
            .toArrow()
        )


def silhouettes(points: DataFrame, centroids: CentroidSet) -> DataFrame:
    """Compute each non-empty cluster's exact mean silhouette score using squared distances.

    A point's mean squared distance to the members of a cluster is its squared distance to their mean
    plus their total variance. This avoids pairwise distances: one scan computes these moments and
    another scores the points.
    """
    can_broadcast = (
        isinstance(centroids, Centroids)
        and len(centroids)
        and fits_broadcast(2 * centroids.n_cells)
    )
    scored, n_clusters = (
        _silhouettes_broadcast if can_broadcast else _silhouettes_chunked
    )(points, centroids)
    mean = avg("silhouette") if n_clusters > 1 else lit(None).cast("double")
    return scored.groupBy("cluster_id").agg(
        F.count("*").alias("n_points"), mean.alias("silhouette")
    )


def _silhouettes_broadcast(
    points: DataFrame, centroids: Centroids
) -> tuple[DataFrame, int]:
    """Return every point's `cluster_id` and `silhouette`, and the number of non-empty clusters."""
    dimensions = centroids.dimensions
    moments = _cluster_moments(points, centroids).sort_by(
        [("cluster_id", "ascending"), ("dim", "ascending")]
    )
    matrices = {
        name: moments[name].to_numpy().reshape(-1, dimensions)
        for name in ("cluster_id", "size", "mean", "variance")
    }
    model = {
        "ids": matrices["cluster_id"][:, 0],
        "centroids": centroids.vectors[
            np.searchsorted(centroids.ids, matrices["cluster_id"][:, 0])
        ],
        "sizes": matrices["size"][:, 0],
        "means": matrices["mean"],
        "variances": matrices["variance"].sum(axis=1),
    }
    n_clusters = len(model["ids"])
    schema = "cluster_id bigint, silhouette double"
    return (
        map_points(
            points,
            [],
            dimensions,
            model,
            _compute_silhouette_scores,
            schema,
            n_clusters + 1,
        ),
        n_clusters,
    )


def _compute_silhouette_scores(
    points: np.ndarray, model: Mapping[str, np.ndarray]
) -> list[np.ndarray]:
    labels = find_nearest_centroids(points, model["centroids"])
    row_indices = np.arange(len(points))
    mean_sq_distances = sq_distance_matrix(points, model["means"]) + model["variances"]
    size = model["sizes"][labels]
    intra_dist = mean_sq_distances[row_indices, labels] * size / np.maximum(size - 1, 1)
    mean_sq_distances[row_indices, labels] = np.inf
    inter_dist = mean_sq_distances.min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (size > 1) & (max_dist > 0) & (max_dist < np.inf)
    return [
        model["ids"][labels],
        np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(points)),
            where=is_defined,
        ),
    ]


def _silhouettes_chunked(
    points: DataFrame, centroids: CentroidSet
) -> tuple[DataFrame, int]:
    """Compute the same result as `_silhouettes_broadcast` for a model that exceeds the broadcast limit.

    The moments remain in a table. Appending a cluster's standard deviation to its mean as an extra
    coordinate makes a point's squared distance to it equal the mean squared distance to its members,
    so a nearest-centroid search finds the closest other cluster.
    """
    df = assign_nearest(points, centroids, ["features"])
    coordinates = [col("features")[dim] for dim in range(centroids.dimensions)]
    variance = aggregate(
        array(*map(var_pop, coordinates)), lit(0.0), lambda acc, x: acc + x
    )
    augmented_mean = array(*map(avg, coordinates), sqrt(variance)).alias("centroid")
    moments = materialize(
        df.groupBy("cluster_id").agg(F.count("*").alias("size"), augmented_mean)
    )
    augmented_set = load_centroid_set(moments, centroids.dimensions + 1)
    padded = array_append(col("features").cast("array<double>"), 0.0).alias("features")
    df = assign_nearest(
        df.select(col("cluster_id").alias("home"), padded),
        augmented_set,
        ["home", "features"],
        True,
    )
    inter_dist = when(
        col("cluster_id") == col("home"), col("second_sq_distance")
    ).otherwise(col("sq_distance"))
    df = df.select(
        col("home").alias("cluster_id"), "features", inter_dist.alias("other")
    )
    sq_diffs = zip_with("features", "centroid", lambda x, y: (x - y) * (x - y))
    size = col("size")
    intra_dist = try_divide(
        aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x) * size, size - 1
    )
    silhouette = zeroifnull(
        finite_or_null(
            try_divide(col("other") - intra_dist, greatest("other", intra_dist))
        )
    )
    df = lookup_join(df, moments, ["cluster_id"])
    return df.select("cluster_id", silhouette.alias("silhouette")), len(augmented_set)


def label_agreement_metrics(assigned: DataFrame, group_col: str) -> DataFrame:
    """Compute purity and the adjusted Rand index over the labelled points of each group."""

    def count_ordered_pairs(count: Column) -> Column:
        """Sum n * (n - 1) using decimals, which stay exact where a bigint would overflow."""
        return F.sum(count.cast("decimal(14, 0)") * (count - 1).cast("decimal(13, 0)"))

    n = col("n")
    contingency = materialize(
        assigned.filter(col("label").isNotNull())
        .groupBy(group_col, "cluster_id", "label")
        .agg(F.count("*").alias("n"))
    )
    per_cluster = contingency.groupBy(group_col, "cluster_id").agg(
        F.sum(n).alias("n"), F.max(n).alias("top"), count_ordered_pairs(n).alias("both")
    )
    cluster_totals = per_cluster.groupBy(group_col).agg(
        F.sum(n).alias("n_labelled"),
        F.sum("top").alias("top"),
        F.sum("both").alias("both"),
        count_ordered_pairs(n).alias("same_cluster"),
    )
    per_label = contingency.groupBy(group_col, "label").agg(F.sum(n).alias("n"))
    label_totals = per_label.groupBy(group_col).agg(
        F.count("*").cast("int").alias("k"), count_ordered_pairs(n).alias("same_label")
    )

    n_labelled = col("n_labelled")
    all_pairs = n_labelled.cast("decimal(14, 0)") * (n_labelled - 1).cast(
        "decimal(14, 0)"
    )
    both = col("both")
    same_cluster = col("same_cluster")
    same_label = col("same_label")
    # Pair confusion matrix: same cluster and label, same cluster only, same label only, neither.
    a, b, c, d = (
        count.cast("double")
        for count in (
            both,
            same_cluster - both,
            same_label - both,
            all_pairs - same_cluster - same_label + both,
        )
    )
    adjusted_rand = coalesce(
        try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d)), lit(1.0)
    )
    return cluster_totals.join(label_totals, group_col).select(
        group_col,
        "k",
        "n_labelled",
        (col("top") / n_labelled).alias("purity"),
        adjusted_rand.alias("adjusted_rand"),
    )
