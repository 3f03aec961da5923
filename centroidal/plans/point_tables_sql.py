"""DuckDB reference queries for the jobs in `point_tables`."""

from centroidal.plans.inputs_sql import (
    DATASET_POINTS,
    DATASET_ROWS,
    LATEST_EVENTS,
    inferred_k,
    tier,
    is_valid_vector,
)

POINTS_FROM_COLUMNS = f"SELECT * FROM {DATASET_POINTS}"

POINT_QUALITY_BY_SOURCE = f"""
SELECT source,
       CASE WHEN features IS NULL THEN 'missing' WHEN len(features) <> 64 THEN 'wrong_length'
            WHEN list_count(features) < 64 THEN 'null_value' WHEN NOT {is_valid_vector("features")} THEN 'not_finite'
            ELSE 'ok' END AS verdict,
       count(*) AS n_points, min(point_id) AS first_point_id
FROM points GROUP BY ALL"""

DATASET_PROFILE = f"""
SELECT *, k <= n_points AS can_fit, {tier("dataset_name")} AS tier, printf('%,d x 8', n_points) AS shape
FROM (
    SELECT dataset_name, count(*) FILTER (ok) AS n_points, count(*) FILTER (NOT ok) AS n_rejected,
           count(DISTINCT features) FILTER (ok) AS n_distinct, {inferred_k("CASE WHEN ok THEN label END")} AS k
    FROM (SELECT *, {is_valid_vector("features", 8)} AS ok FROM {DATASET_ROWS}) GROUP BY ALL)"""

LABEL_FEATURE_PROFILE = f"""
SELECT label, dim::INT AS dim, count(*) AS n_points, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT label, generate_subscripts(features, 1) AS dim, unnest(features)::DOUBLE AS value
    FROM points WHERE {is_valid_vector("features")})
GROUP BY ALL"""

POINTS_UPSERT = f"""
SELECT point_id, source, features, label,
       CASE WHEN point_id IN (SELECT point_id FROM points) THEN 'updated' ELSE 'inserted' END AS outcome
FROM {LATEST_EVENTS}
UNION ALL
SELECT point_id, source, features, label, 'kept' FROM points ANTI JOIN {LATEST_EVENTS} USING (point_id)"""
