"""DuckDB reference queries for the jobs in `performance` that produce exact results."""

from centroidal.plans.inputs_sql import (
    DISTINCT_RUNS,
    RUNS_WITH_SPEEDUP,
    TIMED_RUNS,
    finite_or_null,
    tier,
)

RUN_METRICS = f"""
SELECT run_id, {tier("dataset_file_name")} AS tier, printf('%,d x %d', n_points, dimensions) AS shape,
       CASE WHEN n_points IS NOT NULL AND isfinite(wall_seconds)
            THEN CASE WHEN wall_seconds > 0 THEN n_points / wall_seconds ELSE 0 END END AS throughput,
       CASE WHEN isfinite(user_seconds) AND isfinite(system_seconds) AND isfinite(wall_seconds)
            THEN CASE WHEN wall_seconds > 0 THEN (user_seconds + system_seconds) / wall_seconds * 100 ELSE 0 END
       END AS cpu_percent,
       regexp_replace(dataset_file_name, '[^A-Za-z0-9_.-]', '_', 'g') AS log_name
FROM {DISTINCT_RUNS}"""

SPEEDUP_REPORT = f"""
SELECT dataset_file_name, algorithm_version, threads, count(*) AS n_runs, avg(wall_seconds) AS mean_seconds,
       count(speedup) AS n_speedups, avg(speedup) AS mean_speedup, max(speedup) AS best_speedup,
       avg(n_points / wall_seconds) AS mean_throughput
FROM {RUNS_WITH_SPEEDUP} WHERE isfinite(wall_seconds) AND wall_seconds > 0 GROUP BY ALL"""

THREAD_SCALING = f"""
SELECT host, algorithm_version, dataset_file_name,
       min(wall_seconds) FILTER (threads = 1) AS seconds_1, min(wall_seconds) FILTER (threads = 2) AS seconds_2,
       min(wall_seconds) FILTER (threads = 4) AS seconds_4, min(wall_seconds) FILTER (threads = 8) AS seconds_8,
       first(threads ORDER BY wall_seconds, threads) AS best_threads,
       seconds_1 / min(wall_seconds) AS speedup, speedup / best_threads AS efficiency
FROM {TIMED_RUNS} WHERE threads IN (1, 2, 4, 8)
GROUP BY host, algorithm_version, dataset_file_name HAVING count(DISTINCT threads) >= 2"""

SERIAL_FRACTION_FIT = f"""
SELECT *, CASE WHEN serial_seconds + parallel_seconds > 0
               THEN serial_seconds / (serial_seconds + parallel_seconds) END AS serial_fraction
FROM (
    SELECT host, algorithm_version, dataset_file_name, count(*) AS n_runs,
           regr_intercept(wall_seconds, 1 / threads) AS serial_seconds,
           regr_slope(wall_seconds, 1 / threads) AS parallel_seconds
    FROM {TIMED_RUNS} WHERE threads > 0 GROUP BY ALL HAVING count(DISTINCT threads) >= 3)"""

IMPLEMENTATION_COMPARISON = f"""
SELECT *, rank() OVER (PARTITION BY host, dataset_file_name ORDER BY wall_seconds)::INT AS place,
       wall_seconds / min(wall_seconds) OVER (PARTITION BY host, dataset_file_name) AS times_slower
FROM (
    SELECT host, dataset_file_name, algorithm_version, run_id, threads, iterations, wall_seconds FROM {TIMED_RUNS}
    QUALIFY row_number() OVER (PARTITION BY host, dataset_file_name, algorithm_version
        ORDER BY wall_seconds, run_id) = 1)"""

TIER_RESOURCE_SUMMARY = f"""
SELECT algorithm_version, {tier("dataset_file_name")} AS tier, count(*) AS n_runs,
       count(*) FILTER (iterations >= 20) AS n_at_cap, avg(iterations) AS mean_iterations,
       max({finite_or_null("memory_mb")}) AS max_memory_mb,
       avg({finite_or_null("(user_seconds + system_seconds) / wall_seconds * 100")}) AS mean_cpu_percent
FROM {TIMED_RUNS} GROUP BY ALL"""

ITERATION_AGREEMENT = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_file_name, clusters, iterations) AS n FROM {DISTINCT_RUNS}
    WHERE algorithm_version IN ('Serial Baseline', 'Naive Parallelism') AND iterations IS NOT NULL
        AND clusters IS NOT NULL
)
SELECT dataset_file_name, clusters, count(*) AS n_runs, min(iterations) AS min_iterations,
       max(iterations) AS max_iterations, usual AS usual_iterations,
       count(*) FILTER (iterations <> usual) AS n_deviating,
       min(run_id) FILTER (iterations <> usual) AS first_deviating_run_id
FROM (SELECT *, first(iterations) OVER (PARTITION BY dataset_file_name, clusters ORDER BY n DESC, iterations) AS usual
      FROM counted)
GROUP BY ALL"""

RUN_TIME_CHANGES = f"""
SELECT run_id, lag(run_id) OVER series AS previous_run_id,
       wall_seconds / lag(wall_seconds) OVER series AS ratio_to_previous,
       wall_seconds / min(wall_seconds) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ratio_to_best
FROM {TIMED_RUNS}
WINDOW series AS (PARTITION BY host, algorithm_version, dataset_file_name, threads ORDER BY started_at, run_id)
QUALIFY previous_run_id IS NOT NULL"""
