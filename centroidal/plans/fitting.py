"""Jobs that fit k-means on a single large dataset.

Unless noted otherwise, k is the number of distinct labels, centroids are initialized to the first k points
by id, and the fit stops when a pass shifts no coordinate by more than 1e-12, or after 20 passes.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size, xxhash64

from centroidal.functions.geometry import to_matrix
from centroidal.operators.assign import assign_nearest
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import (
    Centroids,
    ModelTooLargeError,
    explode_vector,
    fits_memory,
)
from centroidal.operators.evaluation import with_cluster_stats
from centroidal.operators.feed import deduplicate_events, score_events
from centroidal.operators.incremental import minibatch_fit, sample_fit
from centroidal.operators.kmeans import (
    VARIANTS,
    KMeansModel,
    Variant,
    choose_k,
    fit_models,
    kmeans,
    refine,
)
from centroidal.operators.library_fit import fit_mllib_centroids, fit_with_relocation
from centroidal.operators.lloyd import (
    DOUBLE_PRECISION,
    MAX_PASSES,
    NO_CLUSTER,
    RELOCATING,
    UNTIL_ASSIGNMENTS_STABLE,
    Rules,
)
from centroidal.operators.matching import compute_cluster_agreement
from centroidal.operators.partitioned import (
    LARGE_TILE_CELLS,
    FittedTables,
    resume_partitioned_fit,
    assign_partitioned,
    first_points,
    fit_partitioned,
)
from centroidal.operators.points import filter_valid_points, with_features
from centroidal.operators.relational import broadcast_if_small
from centroidal.operators.resumable import resume_fit
from centroidal.operators.seeding import SEED
from centroidal.operators.tiles import PointTiles
from centroidal.operators.tracked import TrackedFit
from centroidal.operators.tree import find_leaves, fit_tree
from centroidal.plans.inputs import (
    read_centroid_set,
    read_training_points,
    load_initial_centroids,
    read_valid_points,
)
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import materialize, output_folder
from centroidal.sources.store import (
    filter_accepted,
    output_table,
    write_with_quarantine,
)
from centroidal.sources.tables import (
    VECTOR_DIMENSIONS,
    VECTOR_TASK_BYTES,
    read_table,
    repartition_if_needed,
)

_LINEITEM_FEATURES = ("quantity", "extendedprice", "discount", "tax")


def _fit(
    spark: SparkSession,
    data_dir: str,
    k: int | None,
    max_passes: int,
    variant: Variant = VARIANTS["baseline"],
) -> KMeansModel:
    return kmeans(
        read_training_points(spark, data_dir),
        VECTOR_DIMENSIONS,
        k,
        variant.limited_to(max_passes),
    )


def _refine_partitioned(
    spark: SparkSession, data_dir: str, start: DataFrame, rules: Rules
) -> FittedTables:
    with PointTiles(read_valid_points(spark, data_dir), LARGE_TILE_CELLS) as tiles:
        return fit_partitioned(tiles, start, rules)


def kmeans_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit deterministic k-means on `points`, save the centroids and return their coordinates."""
    model = _fit(spark, data_dir, k, max_passes)
    model.save(output_table(spark, output_dir, "centroids"))
    return model.coordinates(spark)


def kmeans_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit k-means on `points` and write each row's final assignment to a table partitioned by cluster.

    Rows with invalid features are kept in the result but left unassigned.
    """
    assigned = _fit(spark, data_dir, k, max_passes).assign(
        read_table(spark, data_dir, "points")
    )
    rebalanced = assigned.hint("rebalance", "cluster_id")
    return output_table(spark, output_dir, "assignments").replace(
        rebalanced, partition_by=["cluster_id"]
    )


def kmeans_history(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return per-pass convergence metrics: changed assignments, empty clusters, cost and maximum shift."""
    return _fit(
        spark, data_dir, k, max_passes, Variant(rules=Rules(trace=True))
    ).convergence(spark)


def kmeans_float32(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit float32 k-means on `points` until assignments are stable and no centroid shift exceeds 1e-6."""
    clusters = _fit(spark, data_dir, k, max_passes, VARIANTS["float32"]).clusters(spark)
    return clusters.withColumn("centroid", col("centroid").cast("array<float>"))


def kmeans_large_k(
    spark: SparkSession, data_dir: str, k: int = 128, max_passes: int = 10
) -> DataFrame:
    """Fit many clusters with a caller-specified k and pass limit, regardless of the number of labels."""
    if k and not fits_memory(k * VECTOR_DIMENSIONS):
        return kmeans_partitioned(spark, data_dir, k=k, max_passes=max_passes).drop(
            "iterations"
        )
    return _fit(spark, data_dir, k, max_passes).coordinates(spark).drop("iterations")


def init_plusplus(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = SEED
) -> DataFrame:
    """Select k initial centroids from `points` using k-means++ and return each with its cluster size and cost."""
    initial_model = _fit(spark, data_dir, k, 0, Variant("plusplus", seed=seed))
    return initial_model.clusters(spark, point_id=initial_model.start_ids).select(
        "cluster_id", "point_id", "centroid", "n_points", "cost"
    )


def kmeans_plusplus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a model on `points`, using k-means++ initialization and the rules of `kmeans_relocate_empty`."""
    model = _fit(
        spark, data_dir, k, max_passes, replace(VARIANTS["plusplus"], seed=seed)
    )
    model.save(output_table(spark, output_dir, "plusplus_model"))
    return model.clusters(spark)


def _fit_with_relocation(
    spark: SparkSession,
    data_dir: str,
    set_name: str | None,
    k: int | None,
    max_passes: int,
    seed: int = SEED,
) -> FittedTables:
    """Fit with empty-cluster relocation from a stored centroid set of any size, or from k-means++ if none is given."""
    start = k
    if set_name is not None:
        centroid_set = read_centroid_set(spark, data_dir, set_name)
        if (start := Centroids.collect(centroid_set, VECTOR_DIMENSIONS)) is None:
            return _refine_partitioned(
                spark, data_dir, centroid_set, RELOCATING.limited_to(max_passes)
            )
    with PointBlocks(read_training_points(spark, data_dir)) as blocks:
        model = fit_with_relocation(blocks, start, max_passes, seed)
    return FittedTables(model.clusters(spark), model.relocated_points(spark))


def kmeans_relocate_empty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "candidate",
    plusplus: bool = False,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a model on `points`, relocating empty clusters to the farthest points.

    Centroids are initialized from a stored set of any size, or with k-means++ if `plusplus` is set. The fit stops when
    assignments are stable or the sum of squared centroid shifts is at most 1e-4 times the points' mean variance.
    """
    clusters, relocations = _fit_with_relocation(
        spark, data_dir, None if plusplus else set_name, k, max_passes, seed
    )
    counts = relocations.groupBy("cluster_id").agg(
        count("*").cast("int").alias("n_relocations")
    )
    model = clusters.join(counts, "cluster_id", "left").fillna({"n_relocations": 0})
    model = model.withColumn("dimensions", size("centroid"))
    coords = explode_vector(
        output_table(spark, output_dir, "relocated_model").replace(model),
        "centroid",
        "coord",
    )
    return coords.select(
        "cluster_id", "dim", "coord", "n_points", "n_relocations", "iterations"
    )


def kmeans_takeovers(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "candidate",
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the points that `kmeans_relocate_empty` relocates empty clusters to, with each cluster's final size.

    The farthest points are often bad records. A `final_size` of 1 means the cluster holds only a single outlier.
    """
    clusters, relocations = _fit_with_relocation(
        spark, data_dir, set_name, None, max_passes
    )
    sizes = clusters.select("cluster_id", col("n_points").alias("final_size"))
    return relocations.join(sizes, "cluster_id").select(
        *relocations.columns, "final_size"
    )


def _select_initial_points(
    tiles: PointTiles, k: int | None, seed: int | None = None
) -> np.ndarray:
    """Return the first k points by id, or k random points if a seed is given."""
    ordered = tiles.points.orderBy(
        "point_id" if seed is None else xxhash64("point_id", lit(seed))
    )
    if not fits_memory((k := choose_k(tiles, k)) * tiles.dimensions):
        raise ModelTooLargeError
    return to_matrix(ordered.select("features").limit(k).toArrow()["features"])


def _write_tracked_fit(
    spark: SparkSession, fit: TrackedFit, output_dir: str | None, name: str
) -> DataFrame:
    """Write the tables `<name>_centroids`, `<name>_passes` and `<name>_assignments`, and return the assignments."""
    folder = output_folder(spark, output_dir)
    centroids = Centroids.numbered(fit.centroids).to_arrow()
    output_table(spark, folder, f"{name}_centroids").write_small(
        centroids, replace=True
    )
    output_table(spark, folder, f"{name}_passes").replace(fit.passes())
    return output_table(spark, folder, f"{name}_assignments").replace(fit.assignments())


def kmeans_tracked_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    initial_cluster: int = 0,
    seed: int | None = None,
) -> DataFrame:
    """Fit k-means on `points`, tracking each point's cluster, reassignments and skipped distance computations.

    Points start in `initial_cluster`, or unassigned if it is -1. Passing a `seed` selects random initialization. The
    fit stops when a pass reassigns no points and shifts no coordinate by more than 1e-6. Final centroids are written to
    `tracked_centroids`, and each pass's reassignment count and fraction of skipped distances to `tracked_passes`.
    """
    with PointTiles(read_valid_points(spark, data_dir)) as tiles:
        with TrackedFit(
            tiles, _select_initial_points(tiles, k, seed), initial_cluster, max_passes
        ) as fit:
            fit.converge()
            return _write_tracked_fit(spark, fit, output_dir, "tracked")


def kmeans_tracked_float32(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    seed: int | None = None,
) -> DataFrame:
    """Run a tracked float32 fit on `points` and return each pass's reassignments and fraction of skipped distances.

    Centroids are initialized to the first k points and points start unassigned, as in `kmeans_float32`. With a `seed`,
    initialization is random and points start in cluster 0, as in the random-start benchmark. Centroids, pass metrics
    and per-point assignments with reassignment stats are written to three tables prefixed with `tracked_float32`.
    """
    with PointTiles(read_valid_points(spark, data_dir)) as tiles:
        start = _select_initial_points(tiles, k, seed)
        initial_cluster = NO_CLUSTER if seed is None else 0
        with TrackedFit(
            tiles, start, initial_cluster, max_passes, precision="float32"
        ) as fit:
            fit.converge()
            _write_tracked_fit(spark, fit, output_dir, "tracked_float32")
            return fit.passes()


def kmeans_cluster_flows(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Count the transitions between each pair of clusters in every pass of a fit on `points`.

    The source cluster is null in the first pass. Two clusters that still exchange points in the final passes are
    splitting a single natural cluster, which keeps the fit from converging.
    """
    with PointTiles(read_valid_points(spark, data_dir)) as tiles:
        with TrackedFit(
            tiles, _select_initial_points(tiles, k), NO_CLUSTER, max_passes
        ) as fit:
            transitions = fit.flows()
            while not fit.finished:
                fit.make_pass()
                transitions = transitions.union(materialize(fit.flows()))
    return transitions


def _partitioned_fit_config(
    tiles: PointTiles,
    data_dir: str,
    set_name: str,
    k: int | None,
    max_passes: int,
    relocate: bool,
) -> tuple[DataFrame, Rules]:
    start = (
        first_points(tiles.points, choose_k(tiles, k))
        if k
        else read_centroid_set(tiles.spark, data_dir, set_name)
    )
    return start, (RELOCATING if relocate else DOUBLE_PRECISION).limited_to(max_passes)


def kmeans_partitioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "codebook",
    k: int | None = None,
    max_passes: int = 5,
    with_assignments: bool = False,
    relocate: bool = False,
) -> DataFrame:
    """Train a codebook on `points`, keeping the centroids in a DataFrame so they can exceed one machine's memory.

    Centroids are initialized from a stored set, or from the first `k` points if `k` is given. With `relocate`, unused
    entries are relocated using the rules of `kmeans_relocate_empty`. The model is written to `partitioned_model` and,
    if `with_assignments` is set, the assignments to `partitioned_assignments`. Given an `output_dir`, each pass is
    checkpointed under `partitioned_passes`, so a restart or a run with a higher pass limit skips completed passes.
    """
    folder = output_folder(spark, output_dir)
    with PointTiles(read_valid_points(spark, data_dir), LARGE_TILE_CELLS) as tiles:
        start, rules = _partitioned_fit_config(
            tiles, data_dir, set_name, k, max_passes, relocate
        )
        fitted = fit_partitioned(
            tiles,
            start,
            rules,
            save_in=f"{folder}/partitioned_passes" if output_dir else None,
        )
        model = output_table(spark, folder, "partitioned_model").replace(
            fitted.clusters
        )
        if with_assignments:
            output_table(spark, folder, "partitioned_assignments").replace(
                assign_partitioned(tiles, model)
            )
    return explode_vector(model, "centroid", "coord").select(
        "cluster_id", "dim", "coord", "n_points", "iterations"
    )


def kmeans_partitioned_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "codebook",
    k: int | None = None,
    max_passes: int = 3,
    relocate: bool = False,
) -> DataFrame:
    """Train a large codebook incrementally and report how many centroids moved in each pass, and how far.

    Checkpoints are shared with `kmeans_partitioned`. Increase `max_passes` while further passes are worth their
    cost, then run that job with the same `output_dir` to finalize the model.
    """
    with PointTiles(read_valid_points(spark, data_dir), LARGE_TILE_CELLS) as tiles:
        start, rules = _partitioned_fit_config(
            tiles, data_dir, set_name, k, max_passes, relocate
        )
        return resume_partitioned_fit(
            tiles,
            start,
            rules,
            f"{output_folder(spark, output_dir)}/partitioned_passes",
        )


def kmeans_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    branching: int = 8,
    depth: int = 3,
    min_points: int = 32,
    max_passes: int = 10,
    start: str = "first",
) -> DataFrame:
    """Fit hierarchical k-means on `points`, for cluster counts too large for flat k-means.

    The tree has up to `branching ** depth` leaves; nodes with fewer than `min_points` points are not split. `start`
    sets each split's initialization: first, random or plusplus. Nodes are saved to `cluster_tree`, partitioned by level.
    """
    variant = Variant(start).limited_to(max_passes)
    nodes = fit_tree(
        read_valid_points(spark, data_dir), branching, depth, min_points, variant
    )
    return output_table(spark, output_dir, "cluster_tree").replace(
        nodes, partition_by=["level"]
    )


def tree_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid, deduplicated `point_feed` events with a k-means tree, returning each leaf and squared distance.

    Uses the tree that `kmeans_tree` saved in `output_dir`, running that job first if none exists.
    """
    folder = output_folder(spark, output_dir)
    tree_table = output_table(spark, folder, "cluster_tree")
    tree = (
        tree_table.read()
        if tree_table.last_commit()
        else kmeans_tree(spark, data_dir, folder)
    )
    events = deduplicate_events(
        filter_valid_points(
            read_table(spark, data_dir, "point_feed"), VECTOR_DIMENSIONS
        )
    )
    return find_leaves(events, tree, ["event_id", "point_id"])


def kmeans_mllib(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Fit Spark MLlib's k-means on `points` as a benchmark for the other implementations."""
    points = read_valid_points(spark, data_dir)
    centroids, iterations = fit_mllib_centroids(points, k, max_passes, seed, partitions)
    return _evaluate_centroids(points, centroids).withColumn(
        "iterations", lit(iterations)
    )


def _evaluate_centroids(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each centroid with its cluster size and cost, computed in a single scan without caching."""
    clusters = centroids.to_frame(points.sparkSession)
    return with_cluster_stats(assign_nearest(points, centroids, []), clusters).drop(
        "radius"
    )


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "candidate",
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Refine a stored centroid set of any size on `points` and save the result as the set `<set_name>_refined`."""
    centroid_set = read_centroid_set(spark, data_dir, set_name)
    rules = DOUBLE_PRECISION.limited_to(max_passes)
    if (start := Centroids.collect(centroid_set, VECTOR_DIMENSIONS)) is None:
        clusters = _refine_partitioned(spark, data_dir, centroid_set, rules).clusters
    else:
        with PointBlocks(read_training_points(spark, data_dir)) as blocks:
            clusters = refine(blocks, start, rules).clusters(spark)
    refined = clusters.select(
        lit(f"{set_name}_refined").alias("set_name"), "cluster_id", "centroid"
    )
    output_table(spark, output_dir, "refined_centroid_set").replace(refined)
    return explode_vector(clusters, "centroid", "coord").select(
        "cluster_id", "dim", "coord", "n_points", "iterations"
    )


def kmeans_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Stop a fit after `stop_after` passes, resume it from its checkpoint and return the centroids of every pass.

    Rerunning with the same `output_dir` resumes an unfinished fit and leaves a finished one unchanged.
    """
    state_table = output_table(spark, output_dir, "fit_state")
    with PointBlocks(read_training_points(spark, data_dir)) as blocks:
        resume_fit(blocks, state_table, pass_budget=stop_after)
        checkpoints = resume_fit(blocks, state_table)
    return explode_vector(checkpoints, "centroid", "coord").select(
        "iteration", "cluster_id", "dim", "coord", "attempt"
    )


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, min_k: int = 2, max_k: int = 12
) -> DataFrame:
    """Fit a model for each k in a range using shared scans, to help choose the number of clusters."""
    with PointBlocks(read_training_points(spark, data_dir)) as blocks:
        configs = [
            (k, VARIANTS["baseline"])
            for k in range(min_k, min(max_k, blocks.n_points) + 1)
        ]
        models = fit_models(blocks, configs)
    rows = [
        (
            model.k,
            model.iterations,
            model.cost,
            int(model.sizes.min()),
            int(model.sizes.max()),
        )
        for model in models
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, iterations int, cost double, smallest bigint, largest bigint",
    )


def kmeans_random_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
    restarts: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit several randomly initialized models on `points` using shared scans and save the lowest-cost model."""
    seeds = range(seed, seed + restarts)
    with PointBlocks(read_training_points(spark, data_dir)) as blocks:
        configs = [
            (choose_k(blocks, k), Variant("random", seed=restart_seed))
            for restart_seed in seeds
        ]
        models = fit_models(blocks, configs)
    best_model = min(models, key=lambda model: model.cost)
    best_model.save(output_table(spark, output_dir, "best_model"))
    rows = [
        (
            restart_seed,
            model.start_ids.tolist(),
            model.iterations,
            model.cost,
            model is best_model,
        )
        for restart_seed, model in zip(seeds, models)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "seed int, start_ids array<bigint>, iterations int, cost double, is_best boolean",
    )


def kmeans_minibatch(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "serving",
    batches: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Refine a stored centroid set with one epoch of random mini-batches and evaluate it on all points."""
    start = load_initial_centroids(spark, data_dir, set_name)
    return (
        minibatch_fit(read_training_points(spark, data_dir), start, batches, seed)
        .clusters(spark)
        .drop("iterations")
    )


def kmeans_sample_fit(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "serving",
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Refine a stored centroid set on a uniform sample of `points` and evaluate it on all points."""
    points = read_valid_points(spark, data_dir)
    centroids, n_sampled = sample_fit(
        points, load_initial_centroids(spark, data_dir, set_name), fraction, seed=seed
    )
    return _evaluate_centroids(points, centroids).withColumn(
        "n_sampled", lit(n_sampled).cast("bigint")
    )


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Cluster the raw vectors in `embeddings` and return each vector's cluster and that cluster's size."""
    points = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("point_id"), col("embedding").alias("features"), "label"
    )
    model = kmeans(
        repartition_if_needed(points, VECTOR_TASK_BYTES), VECTOR_DIMENSIONS, k
    )
    sizes = model.clusters(spark).select(
        "cluster_id", col("n_points").alias("cluster_size"), "iterations"
    )
    return (
        model.assign(filter_valid_points(points, VECTOR_DIMENSIONS))
        .join(broadcast_if_small(sizes, row_bytes=32, rows=model.k), "cluster_id")
        .select(
            col("point_id").alias("vec_id"), "cluster_id", "cluster_size", "iterations"
        )
    )


def kmeans_lineitem(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Cluster `lineitem`, which has neither labels nor a unique key, on four unscaled features.

    Centroids are initialized to the first k rows sorted by order key, line number and features. Prices are too
    large for an absolute tolerance, so the fit stops when no assignment changes.
    """
    lineitems = with_features(
        read_table(spark, data_dir, "lineitem"),
        [f"l_{name}" for name in _LINEITEM_FEATURES],
    )
    points = filter_valid_points(lineitems, len(_LINEITEM_FEATURES))
    with PointBlocks(
        repartition_if_needed(points.select("features"), VECTOR_TASK_BYTES)
    ) as blocks:
        ordered = points.orderBy(
            "l_orderkey", col("l_linenumber").asc_nulls_last(), "features"
        )
        initial_points = ordered.select("features").limit(choose_k(blocks, k)).toArrow()
        model = refine(
            blocks,
            Centroids.numbered(to_matrix(initial_points["features"])),
            UNTIL_ASSIGNMENTS_STABLE,
        )
    feature_cols = (
        col("centroid")[index].alias(name)
        for index, name in enumerate(_LINEITEM_FEATURES)
    )
    return model.clusters(spark).select("cluster_id", "n_points", *feature_cols)


def fit_save_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """Fit a model on `points`, save and reload it, then use it to score every event in `point_feed`.

    Events whose features are incompatible with the model are quarantined in the `scored_events` table.
    """
    folder = output_folder(spark, output_dir)
    _fit(spark, data_dir, k, MAX_PASSES).save(output_table(spark, folder, "model"))
    model = KMeansModel.load(output_table(spark, folder, "model"))
    scored = score_events(read_table(spark, data_dir, "point_feed"), model.centroids)
    written = write_with_quarantine(
        output_table(spark, folder, "scored_events"), scored
    )
    return filter_accepted(written).drop("rejected_features")


def variant_agreement(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = SEED
) -> DataFrame:
    """Compare the clusters of the single-precision, random-start and k-means++ variants with the baseline.

    Each variant's clusters are matched one-to-one with the baseline's to maximize agreement. Returns one row
    per variant and baseline cluster, with the number of its points that the variant assigns to other clusters.
    """
    with PointBlocks(read_training_points(spark, data_dir)) as blocks:
        configs = [
            (choose_k(blocks, k), replace(variant, seed=seed))
            for variant in VARIANTS.values()
        ]
        centroids_by_variant = {
            name: model.centroids
            for name, model in zip(VARIANTS, fit_models(blocks, configs))
        }
        return compute_cluster_agreement(
            blocks, centroids_by_variant.pop("baseline"), centroids_by_variant
        )
