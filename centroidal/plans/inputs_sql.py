"""DuckDB SQL fragments shared by the reference queries."""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_valid_vector(vector: str, dimensions: int = 64) -> str:
    return f"(len({vector}) = {dimensions} AND len(list_filter({vector}, lambda x: isfinite(x))) = {dimensions})"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13))"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_decimal(text: str, precision: str = "DOUBLE") -> str:
    number = f"try_cast({trimmed(text)} AS {precision})"
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{DECIMAL}') THEN {finite_or_null(number)} END"


def tier(name: str) -> str:
    return f"""CASE WHEN contains({name}, 'tier1') THEN 'Tier 1 (Small)'
        WHEN contains({name}, 'tier2') THEN 'Tier 2 (Medium)'
        WHEN contains({name}, 'tier3') THEN 'Tier 3 (Large)' ELSE 'N/A' END"""


def inferred_k(label: str = "label") -> str:
    return f"coalesce(nullif(count(DISTINCT {label}), 0), 5)::INT"


def centroid_set(set_name: str) -> str:
    return f"(SELECT cluster_id, centroid FROM centroid_sets WHERE set_name = '{set_name}' AND {is_valid_vector('centroid')})"


def ranked_centroids(relation: str, key: str, set_name: str) -> str:
    """Build a subquery that cross joins valid rows with a centroid set, with the distance rank in `place`."""
    return f"""(
        SELECT *, list_distance(features::DOUBLE[], centroid) ** 2 AS sq_distance,
               row_number() OVER (PARTITION BY {key} ORDER BY sq_distance, cluster_id) AS place
        FROM (SELECT DISTINCT * FROM {relation} WHERE {is_valid_vector("features")}), {centroid_set(set_name)})"""


def nearest_assignments(relation: str, key: str, set_name: str) -> str:
    """Build a subquery that assigns each valid row to its nearest centroid in the named set."""
    return f"(SELECT * EXCLUDE (place) FROM {ranked_centroids(relation, key, set_name)} WHERE place = 1)"


LATEST_EVENTS = f"""(
    SELECT * FROM point_feed WHERE {is_valid_vector("features")}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1)"""

DATASET_ROWS = """(SELECT point_id, dataset_name, [x1, x2, x3, x4, x5, x6, x7, x8]::DOUBLE[] AS features, label
    FROM flat_points)"""

DATASET_POINTS = (
    f"(SELECT * FROM {DATASET_ROWS} WHERE {is_valid_vector('features', 8)})"
)

DISTINCT_RUNS = "(SELECT DISTINCT * FROM runs)"

TIMED_RUNS = (
    "(SELECT DISTINCT * FROM runs WHERE isfinite(wall_seconds) AND wall_seconds > 0)"
)

SPEEDUP = """CASE WHEN algorithm_version <> 'Serial Baseline' AND baseline_seconds > 0
    AND isfinite(wall_seconds) AND wall_seconds > 0 THEN baseline_seconds / wall_seconds END"""

RUNS_WITH_SPEEDUP = f"""(
    SELECT *, {SPEEDUP} AS speedup
    FROM {DISTINCT_RUNS} LEFT JOIN (
        SELECT host, dataset_file_name, last(wall_seconds ORDER BY started_at, run_id) AS baseline_seconds
        FROM runs WHERE algorithm_version = 'Serial Baseline' AND isfinite(wall_seconds) GROUP BY ALL
    ) USING (host, dataset_file_name))"""
