"""DuckDB reference queries for the deterministic jobs in `fitting`, with the iterations unrolled."""

from centroidal.plans.inputs_sql import centroid_set, inferred_k, is_valid_vector


def _assignment_sql(centroids: str, members: str = "members") -> str:
    return f"""
        SELECT model, id, any_value(v) AS v, arg_min(cluster_id, (d, cluster_id)) AS cluster_id,
               min(d) ** 2 AS sq_distance
        FROM (SELECT model, id, v, cluster_id, list_distance(v, c) AS d FROM {members} JOIN {centroids} USING (model))
        GROUP BY model, id"""


def _lloyd_pass_sql(number: int) -> str:
    return f"""
    assigned_{number} AS MATERIALIZED ({_assignment_sql(f"centroids_{number - 1}")}),
    centroids_{number} AS MATERIALIZED (
        SELECT model, cluster_id, coalesce(mean, old.c) AS c, mean IS NULL AS is_empty,
               list_max(list_transform(old.c, lambda x, i: abs(coalesce(mean[i], x) - x))) AS shift
        FROM centroids_{number - 1} AS old LEFT JOIN (
            SELECT model, cluster_id, list(x ORDER BY dim) AS mean
            FROM (SELECT model, cluster_id, dim, avg(x) AS x
                  FROM (SELECT model, cluster_id, generate_subscripts(v, 1) AS dim, unnest(v) AS x
                        FROM assigned_{number})
                  GROUP BY ALL)
            GROUP BY ALL
        ) USING (model, cluster_id)),"""


def first_points(k: str = inferred_k()) -> str:
    """Build SQL selecting each model's first `k` points as initial centroids, skipping models with fewer points."""
    return f"""
        SELECT model, row_number() OVER (PARTITION BY model ORDER BY id) - 1 AS cluster_id, v AS c
        FROM members JOIN (SELECT model, {k} AS k FROM members GROUP BY model HAVING k <= count(*)) USING (model)
        QUALIFY cluster_id < k"""


def lloyd(members: str, start: str = first_points(), passes: int = 20) -> str:
    """Build a `WITH` clause that fits one k-means model per `model` value in `members(model, id, v, label)`.

    Defines the CTEs `final` (assignments), `clusters`, `coordinates` and `trail` (centroids per iteration).
    Iterations after convergence are no-ops, so all of them run and only the reported count stops at convergence.
    """
    iterations = range(1, passes + 1)
    history_sql = " UNION ALL ".join(
        f"SELECT {number} AS iteration, * FROM centroids_{number}"
        for number in iterations
    )
    return f"""
    WITH members AS MATERIALIZED ({members}), centroids_0 AS MATERIALIZED ({start}),
    {"".join(map(_lloyd_pass_sql, iterations))}
    trail AS ({history_sql}),
    stops AS (
        SELECT model, coalesce(min(iteration) FILTER (shift <= 1e-12), {passes}) AS iterations
        FROM (SELECT model, iteration, max(shift) AS shift FROM trail GROUP BY ALL) GROUP BY ALL),
    final AS MATERIALIZED ({_assignment_sql(f"centroids_{passes}")}),
    clusters AS (
        SELECT model, cluster_id, c, iterations, count(id) AS n_points, coalesce(sum(sq_distance), 0) AS cost
        FROM centroids_{passes} JOIN stops USING (model) LEFT JOIN final USING (model, cluster_id) GROUP BY ALL),
    coordinates AS (
        SELECT model, cluster_id, generate_subscripts(c, 1)::INT AS dim, unnest(c) AS coord, n_points, iterations
        FROM clusters)"""


def _members_sql(table: str, key: str, vector_col: str) -> str:
    return f"""SELECT DISTINCT 0 AS model, {key} AS id, {vector_col}::DOUBLE[] AS v, label FROM {table}
        WHERE {is_valid_vector(vector_col)}"""


_POINTS = _members_sql("points", "point_id", "features")

KMEANS_CENTROIDS = f"{lloyd(_POINTS)} SELECT * EXCLUDE (model) FROM coordinates"

KMEANS_ASSIGNMENTS = f"""{lloyd(_POINTS)}
SELECT point_id, cluster_id, sq_distance FROM points LEFT JOIN final ON id = point_id"""

_ALL_ASSIGNMENTS = " UNION ALL ".join(
    f"SELECT {number} AS iteration, id, cluster_id, sq_distance FROM assigned_{number}"
    for number in range(1, 21)
)

KMEANS_HISTORY = f"""{lloyd(_POINTS)}, changes AS (
    SELECT iteration, count(*) FILTER (cluster_id IS DISTINCT FROM earlier) AS n_changed, sum(sq_distance) AS cost
    FROM (SELECT *, lag(cluster_id) OVER (PARTITION BY id ORDER BY iteration) AS earlier FROM ({_ALL_ASSIGNMENTS}))
    GROUP BY ALL)
SELECT iteration, n_changed, (count(*) FILTER (is_empty))::INT AS n_empty, cost,
       CASE WHEN max(shift) > 1e-12 THEN max(shift) ELSE 0 END AS max_shift, max(shift) > 1e-12 AS moved
FROM trail JOIN changes USING (iteration) JOIN stops USING (model)
WHERE iteration <= iterations GROUP BY iteration, n_changed, cost"""

KMEANS_LARGE_K = f"""{lloyd(_POINTS, first_points("128"), passes=10)}
SELECT * EXCLUDE (model, iterations) FROM coordinates"""

_CANDIDATES = (
    f"SELECT 0 AS model, cluster_id, centroid AS c FROM {centroid_set('candidate')}"
)

KMEANS_WARM_START = (
    f"{lloyd(_POINTS, _CANDIDATES)} SELECT * EXCLUDE (model) FROM coordinates"
)

_CODEBOOK = (
    f"SELECT 0 AS model, cluster_id, centroid AS c FROM {centroid_set('codebook')}"
)

KMEANS_PARTITIONED = (
    f"{lloyd(_POINTS, _CODEBOOK, passes=5)} SELECT * EXCLUDE (model) FROM coordinates"
)

KMEANS_PARTITIONED_HISTORY = f"""{lloyd(_POINTS, _CODEBOOK, passes=3)}
SELECT iteration, count(*) FILTER (shift > 1e-12) AS n_moved, count(*) FILTER (is_empty) AS n_empty,
       max(shift) AS max_shift, avg(shift) AS mean_shift
FROM trail JOIN stops USING (model) WHERE iteration <= iterations GROUP BY iteration"""


def _relocation_pass_sql(number: int) -> str:
    return f"""
    assigned_{number} AS MATERIALIZED ({_assignment_sql(f"centroids_{number - 1}")}),
    takeovers_{number} AS MATERIALIZED (
        SELECT id, taker, cluster_id AS loser, sq_distance AS far
        FROM (SELECT *, row_number() OVER (ORDER BY sq_distance DESC, id) AS place FROM assigned_{number})
        JOIN (SELECT cluster_id AS taker, row_number() OVER (ORDER BY cluster_id) AS place
              FROM centroids_{number - 1} ANTI JOIN assigned_{number} USING (cluster_id)) USING (place)),
    centroids_{number} AS MATERIALIZED (
        SELECT model, cluster_id, coalesce(mean, old.c) AS c,
               old.n_relocations + (cluster_id IN (SELECT taker FROM takeovers_{number}))::INT AS n_relocations,
               list_distance(coalesce(mean, old.c), old.c) ** 2 AS sq_move,
               NOT EXISTS (FROM assigned_{number} ANTI JOIN assigned_{number - 1} USING (id, cluster_id)) AS repeats
        FROM centroids_{number - 1} AS old LEFT JOIN (
            SELECT cluster_id, list(x ORDER BY dim) AS mean
            FROM (SELECT cluster_id, dim, avg(x) AS x
                  FROM (SELECT coalesce(taker, cluster_id) AS cluster_id, generate_subscripts(v, 1) AS dim,
                               unnest(v) AS x
                        FROM assigned_{number} LEFT JOIN takeovers_{number} USING (id))
                  GROUP BY ALL)
            GROUP BY ALL
        ) USING (cluster_id)),"""


_RELOCATING_TRAIL = " UNION ALL ".join(
    f"SELECT {n} AS iterations, * FROM centroids_{n}" for n in range(1, 21)
)

_RELOCATING_FIT = f"""
WITH members AS MATERIALIZED ({_POINTS}),
centroids_0 AS MATERIALIZED (SELECT *, 0 AS n_relocations FROM ({_CANDIDATES})),
assigned_0 AS (SELECT id, NULL::BIGINT AS cluster_id FROM members),
{"".join(map(_relocation_pass_sql, range(1, 21)))}
trail AS MATERIALIZED ({_RELOCATING_TRAIL}),
variances AS (
    SELECT var_pop(x) AS variance FROM (SELECT generate_subscripts(v, 1) AS dim, unnest(v) AS x FROM members)
    GROUP BY dim),
stops AS (
    SELECT iterations FROM trail GROUP BY iterations
    HAVING bool_or(repeats) OR sum(sq_move) <= 1e-4 * (SELECT avg(variance) FROM variances) OR iterations = 20),
last AS MATERIALIZED (FROM trail WHERE iterations = (SELECT min(iterations) FROM stops)),
sizes AS (SELECT cluster_id, count(*) AS n FROM ({_assignment_sql("last")}) GROUP BY cluster_id)"""

KMEANS_RELOCATE_EMPTY = f"""{_RELOCATING_FIT}
SELECT cluster_id, generate_subscripts(c, 1)::INT AS dim, unnest(c) AS coord, coalesce(n, 0) AS n_points,
       n_relocations, iterations
FROM last LEFT JOIN sizes USING (cluster_id)"""

_ALL_TAKEOVERS = " UNION ALL ".join(
    f"SELECT {n} AS iteration, * FROM takeovers_{n}" for n in range(1, 21)
)

KMEANS_TAKEOVERS = f"""{_RELOCATING_FIT}
SELECT iteration, taker AS cluster_id, id AS point_id, loser AS from_cluster_id, far AS sq_distance,
       coalesce(n, 0) AS final_size
FROM ({_ALL_TAKEOVERS}) LEFT JOIN sizes ON sizes.cluster_id = taker
WHERE iteration <= (SELECT min(iterations) FROM stops)"""

# Covers only the `kmeans_tracked_assignments` columns that do not depend on which distance computations are pruned.
POINT_SWITCHES = f"""{lloyd(_POINTS)}, switches AS MATERIALIZED (
    SELECT *, cluster_id <> lag(cluster_id, 1, 0) OVER (PARTITION BY id ORDER BY iteration) AS switched
    FROM ({_ALL_ASSIGNMENTS})),
calm AS (
    SELECT iteration FROM trail GROUP BY iteration HAVING max(shift) <= 1e-6
    EXCEPT SELECT iteration FROM switches WHERE switched)
SELECT id AS point_id, arg_max(cluster_id, iteration) AS cluster_id, (count(*) FILTER (switched))::INT AS n_switches,
       max(iteration) FILTER (switched) AS last_switch, max(iteration) AS iterations
FROM switches WHERE iteration <= (SELECT coalesce(min(iteration), 20) FROM calm) GROUP BY id"""

KMEANS_CLUSTER_FLOWS = f"""{lloyd(_POINTS)}
SELECT iteration, earlier AS from_cluster_id, cluster_id AS to_cluster_id, count(*) AS n_points
FROM (SELECT *, lag(cluster_id) OVER (PARTITION BY id ORDER BY iteration) AS earlier FROM ({_ALL_ASSIGNMENTS}))
WHERE cluster_id IS DISTINCT FROM earlier GROUP BY ALL"""

KMEANS_RESUME = f"""{lloyd(_POINTS)}
SELECT iteration, cluster_id, generate_subscripts(c, 1)::INT AS dim, unnest(c) AS coord,
       CASE WHEN iteration <= 3 THEN 1 ELSE 2 END AS attempt
FROM trail JOIN stops USING (model) WHERE iteration <= iterations"""

_POINTS_PER_K = f"SELECT unnest(range(2, 13)) AS model, id, v FROM ({_POINTS})"

KMEANS_K_SWEEP = f"""{lloyd(_POINTS_PER_K, first_points("model"))}
SELECT model::INT AS k, iterations, sum(cost) AS cost, min(n_points) AS smallest, max(n_points) AS largest
FROM clusters GROUP BY ALL"""

KMEANS_EMBEDDINGS = f"""{lloyd(_members_sql("embeddings", "vec_id", "embedding"))}
SELECT id AS vec_id, cluster_id, n_points AS cluster_size, iterations
FROM final JOIN clusters USING (model, cluster_id)"""

_LINE_ITEMS = f"""
    SELECT 0 AS model, row_number() OVER (ORDER BY l_orderkey, l_linenumber NULLS LAST, v) AS id, v
    FROM (SELECT *, [l_quantity, l_extendedprice, l_discount, l_tax] AS v FROM lineitem) WHERE {is_valid_vector("v", 4)}"""

KMEANS_LINEITEM = f"""{lloyd(_LINE_ITEMS, first_points("5"))}
SELECT cluster_id, n_points, c[1] AS quantity, c[2] AS extendedprice, c[3] AS discount, c[4] AS tax FROM clusters"""

FIT_SAVE_SCORE = f"""{lloyd(_POINTS)}, events AS MATERIALIZED ({_members_sql("point_feed", "event_id", "features")})
SELECT DISTINCT event_id, point_id, cluster_id, sq_distance
FROM ({_assignment_sql("clusters", "events")}) JOIN point_feed ON id = event_id"""


def _tree_level_sql(level: int) -> str:
    non_leaf_points_sql = f"""SELECT node_id AS model, id, v FROM placed_{level - 1}
        WHERE node_id IN (SELECT node_id FROM nodes_{level - 1} WHERE NOT is_leaf)"""
    return f"""
    placed_{level} AS MATERIALIZED (
        {lloyd(non_leaf_points_sql if level > 1 else _POINTS, first_points("8"), passes=10)}
        SELECT 8 * model + cluster_id + 1 AS node_id, model::BIGINT AS parent_id, c, id, v, sq_distance
        FROM final JOIN centroids_10 USING (model, cluster_id)),
    nodes_{level} AS MATERIALIZED (
        SELECT {level} AS level, node_id, parent_id, c AS centroid, count(*) AS n_points, sum(sq_distance) AS cost,
               {level} = 3 OR count(*) < 32 OR sum(sq_distance) = 0 AS is_leaf
        FROM placed_{level} GROUP BY node_id, parent_id, c),"""


_TREE = f"""WITH {"".join(map(_tree_level_sql, (1, 2, 3)))}
tree AS MATERIALIZED (FROM nodes_1 UNION ALL FROM nodes_2 UNION ALL FROM nodes_3)"""

KMEANS_TREE = f"{_TREE} FROM tree"


def _tree_descent_sql(level: int) -> str:
    return f""",
    reached_{level} AS MATERIALIZED (
        SELECT event_id, point_id, v, tree.node_id, tree.is_leaf, list_distance(v, centroid) ** 2 AS sq_distance
        FROM reached_{level - 1} AS above JOIN tree ON parent_id = above.node_id
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY list_distance(v, centroid), tree.node_id) = 1)"""


TREE_SCORE_FEED = f"""{_TREE},
reached_0 AS (
    SELECT DISTINCT event_id, point_id, features::DOUBLE[] AS v, 0 AS node_id FROM point_feed
    WHERE {is_valid_vector("features")}){"".join(map(_tree_descent_sql, (1, 2, 3)))}
SELECT event_id, point_id, node_id, sq_distance
FROM (FROM reached_1 UNION ALL FROM reached_2 UNION ALL FROM reached_3) WHERE is_leaf"""
