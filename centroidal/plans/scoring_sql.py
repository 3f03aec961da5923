"""DuckDB reference queries for the exact jobs in `scoring`, using brute-force search."""

from centroidal.plans.inputs_sql import (
    LATEST_EVENTS,
    nearest_assignments,
    centroid_set,
    ranked_centroids,
    is_valid_vector,
)

_SERVED = nearest_assignments("points", "point_id", "serving")

ASSIGN_NEAREST = f"""
SELECT point_id, min(r.cluster_id) FILTER (place = 1) AS cluster_id, min(r.sq_distance) AS sq_distance,
       min(r.cluster_id) FILTER (place = 2) AS second_cluster_id,
       min(r.sq_distance) FILTER (place = 2) AS second_sq_distance
FROM {ranked_centroids("points", "point_id", "candidate")} AS r GROUP BY point_id"""

ASSIGN_CODEBOOK = f"""
SELECT point_id, arg_min(cluster_id, (d, cluster_id)) AS cluster_id, min(d) AS distance
FROM (SELECT point_id, cluster_id, list_distance(v, centroid) AS d
      FROM (SELECT point_id, features::DOUBLE[] AS v FROM points
            WHERE {is_valid_vector("features")}), {centroid_set("codebook")})
GROUP BY point_id"""

CENTROID_DISTANCES = f"""
SELECT point_id, cluster_id, sq_distance, sqrt(sq_distance) AS distance, place = 1 AS is_nearest
FROM {ranked_centroids("points", "point_id", "serving")}"""

CENTROID_UPDATE_STEP = f"""
WITH stored AS (
    SELECT cluster_id, generate_subscripts(centroid, 1)::INT AS dim, unnest(centroid) AS coord
    FROM {centroid_set("candidate")}
), members AS (
    SELECT cluster_id, generate_subscripts(features, 1)::INT AS dim, unnest(features)::DOUBLE AS value
    FROM {nearest_assignments("points", "point_id", "candidate")}
)
SELECT *, max(shift) OVER (PARTITION BY cluster_id) > 1e-12 AS moved
FROM (
    SELECT cluster_id, dim, count(value) AS n_points, coalesce(sum(value), 0) AS coord_sum,
           coalesce(avg(value), coord) AS new_coord, abs(new_coord - coord) AS shift
    FROM stored LEFT JOIN members USING (cluster_id, dim) GROUP BY cluster_id, dim, coord)"""

ASSIGNMENT_CHANGES = f"""
SELECT old.cluster_id AS old_cluster_id, new.cluster_id AS new_cluster_id, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY old.cluster_id) AS share, old.cluster_id <> new.cluster_id AS changed
FROM {_SERVED} AS old JOIN {nearest_assignments("points", "point_id", "candidate")} AS new USING (point_id)
GROUP BY old.cluster_id, new.cluster_id"""

CLUSTER_SIZES = f"""
WITH sets AS (SELECT * FROM centroid_sets WHERE {is_valid_vector("centroid")}), members AS (
    SELECT set_name, point_id, arg_min(cluster_id, (d, cluster_id)) AS cluster_id, min(d) AS distance
    FROM (SELECT set_name, point_id, cluster_id, list_distance(v, centroid) AS d
          FROM (SELECT point_id, features::DOUBLE[] AS v FROM points WHERE {is_valid_vector("features")}), sets)
    GROUP BY set_name, point_id
)
SELECT set_name, cluster_id, count(point_id) AS n_points, coalesce(sum(distance ** 2), 0) AS cost,
       max(distance) AS radius
FROM sets LEFT JOIN members USING (set_name, cluster_id) GROUP BY ALL"""

CLUSTER_LABEL_TABLE = f"""
SELECT *, n_points / sum(n_points) OVER (PARTITION BY cluster_id) AS share,
       label IS NOT NULL
           AND row_number() OVER (PARTITION BY cluster_id ORDER BY label IS NULL, n_points DESC, label) = 1
               AS is_majority
FROM (SELECT cluster_id, label, count(*) AS n_points FROM {_SERVED} GROUP BY ALL)"""

CLUSTER_SILHOUETTE = f"""
WITH members AS MATERIALIZED (SELECT point_id, cluster_id, features::DOUBLE[] AS v FROM {_SERVED}), to_clusters AS (
    SELECT p.point_id, p.cluster_id, q.cluster_id AS other_id, avg(list_distance(p.v, q.v) ** 2) AS mean
    FROM members AS p JOIN members AS q ON p.point_id <> q.point_id GROUP BY ALL
), per_point AS (
    SELECT point_id, min(mean) FILTER (other_id = cluster_id) AS a, min(mean) FILTER (other_id <> cluster_id) AS b
    FROM to_clusters GROUP BY ALL
)
SELECT cluster_id, count(*) AS n_points,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM members LEFT JOIN per_point USING (point_id) GROUP BY ALL"""

CLUSTER_EXTREMES = f"""
SELECT cluster_id, side,
       row_number() OVER (PARTITION BY cluster_id, side ORDER BY sign * sq_distance, point_id)::INT AS place,
       point_id, sq_distance
FROM {_SERVED}, (VALUES ('nearest', 1), ('farthest', -1)) AS sides(side, sign)
QUALIFY place <= 10"""

SOURCE_CLUSTER_MIX = f"""
SELECT *, n_points / sum(n_points) OVER (PARTITION BY source) AS share,
       share / (sum(n_points) OVER (PARTITION BY cluster_id) / sum(n_points) OVER ()) AS lift
FROM (SELECT source, cluster_id, count(*) AS n_points, avg(sq_distance) AS mean_sq_distance FROM {_SERVED}
      GROUP BY ALL)"""

ASSIGNMENTS_UPSERT = f"""
SELECT point_id, old.cluster_id AS old_cluster_id, new.cluster_id AS new_cluster_id,
       CASE WHEN old.cluster_id IS NULL THEN 'added' WHEN old.cluster_id <> new.cluster_id THEN 'moved'
            ELSE 'stayed' END AS outcome
FROM {nearest_assignments(LATEST_EVENTS, "point_id", "serving")} AS new LEFT JOIN {_SERVED} AS old USING (point_id)"""
