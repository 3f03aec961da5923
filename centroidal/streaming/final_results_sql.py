"""DuckDB queries for the expected results of the streaming jobs once all input has been processed."""

from centroidal.plans.inputs_sql import (
    LATEST_EVENTS,
    RUNS_WITH_SPEEDUP,
    nearest_assignments,
    centroid_set,
    inferred_k,
    parse_decimal,
)
from centroidal.plans.power_sql import (
    IPC_SUMMARY,
    LOG_LINES,
    POWER_SAMPLES,
    THERMAL_SUMMARY,
    mean_power,
)
from centroidal.plans.results_sql import TIMED_RECORDS


def _window_start(time_col: str, seconds: int) -> str:
    return (
        f"make_timestamp(epoch_us({time_col}) // {seconds * 10**6} * {seconds * 10**6})"
    )


STREAM_POINT_FILE_INGEST = f"""
WITH parsed AS (
    SELECT file_name, line_no <> 1 AND line <> '' AS is_data,
           list_transform(string_split(line, ','), lambda f: {parse_decimal("f")}) AS numbers
    FROM point_lines
)
SELECT file_name, count(*) FILTER (is_point) AS n_points, count(*) FILTER (is_data AND NOT is_point) AS n_rejected,
       (min(len(numbers) - 1) FILTER (is_point))::INT AS min_dimensions,
       (max(len(numbers) - 1) FILTER (is_point))::INT AS max_dimensions,
       {inferred_k("CASE WHEN is_point THEN trunc(numbers[-1]) END")} AS k
FROM (SELECT *, is_data AND len(numbers) >= 2 AND list_count(numbers) = len(numbers) AS is_point FROM parsed)
GROUP BY ALL"""

STREAM_ASSIGN = f"""SELECT event_id, point_id, cluster_id, sq_distance
    FROM {nearest_assignments('point_feed', 'event_id', 'serving')}"""

STREAM_CLUSTER_MEANS = f"""
SELECT cluster_id, dim, count(value) AS n_points, coalesce(avg(value), stored) AS coord
FROM (SELECT cluster_id, generate_subscripts(centroid, 1)::INT AS dim, unnest(centroid) AS stored
      FROM {centroid_set("serving")})
LEFT JOIN (
    SELECT cluster_id, generate_subscripts(features, 1)::INT AS dim, unnest(features)::DOUBLE AS value
    FROM {nearest_assignments(LATEST_EVENTS, "point_id", "serving")}
) USING (cluster_id, dim)
GROUP BY cluster_id, dim, stored"""

STREAM_CLUSTER_DRIFT = f"""
SELECT window_start, cluster_id, min(n) AS n_events, sum(squares) AS mean_sq_distance, sqrt(sum(mean ** 2)) AS drift
FROM (
    SELECT window_start, cluster_id, dim, count(*) AS n, avg(difference) AS mean, avg(difference ** 2) AS squares
    FROM (SELECT {_window_start("event_time", 6 * 3600)} AS window_start, cluster_id,
                 generate_subscripts(features, 1) AS dim, unnest(features)::DOUBLE - unnest(centroid) AS difference
          FROM {nearest_assignments("point_feed", "event_id", "serving")} WHERE event_time IS NOT NULL)
    GROUP BY ALL)
GROUP BY ALL"""

STREAM_POWER_SUMMARY = f"""
SELECT * FROM (SELECT run_id, count(*) AS n_lines FROM {LOG_LINES} GROUP BY ALL)
LEFT JOIN {mean_power(POWER_SAMPLES)} USING (run_id)"""

STREAM_LOG_READINGS = f"""
SELECT run_id, n_lines, n_missing, cpu_w, gpu_w, package_w, ipc, thermals, max_celsius
FROM (SELECT run_id, count(*) AS n_lines, max(line_no) - min(line_no) + 1 - count(*) AS n_missing
      FROM {LOG_LINES} GROUP BY run_id)
LEFT JOIN {mean_power(POWER_SAMPLES)} USING (run_id)
JOIN ({IPC_SUMMARY}) USING (run_id)
JOIN ({THERMAL_SUMMARY}) USING (run_id)"""

STREAM_POWER_WINDOWS = f"""
SELECT run_id, {_window_start("logged_at", 10)} AS window_start, kind,
       count(*) AS n_samples, avg(watts) AS mean_w, max(watts) AS max_w
FROM ({POWER_SAMPLES}) WHERE logged_at IS NOT NULL GROUP BY ALL"""

STREAM_SPEEDUP = f"""
SELECT run_id, baseline_seconds, speedup FROM {RUNS_WITH_SPEEDUP} WHERE algorithm_version <> 'Serial Baseline'"""

STREAM_RESULT_LEADERBOARD = f"""
SELECT dataset_file_name, algorithm_version, count(*) AS n_records, min(seconds) AS best_seconds,
       first(host ORDER BY seconds, host) AS best_host
FROM {TIMED_RECORDS} GROUP BY ALL"""
