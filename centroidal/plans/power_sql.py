"""DuckDB reference queries for the jobs in `power`."""

from centroidal.plans.inputs_sql import (
    DISTINCT_RUNS,
    TIMED_RUNS,
    finite_or_null,
    parse_decimal,
)

LOG_LINES = "(SELECT DISTINCT * FROM power_lines)"

_LOGS = "(SELECT DISTINCT run_id FROM power_lines)"


def _power_matches(package_prefix: str) -> str:
    """Build a subquery with one row per power regex match: its kind, position in the line, numeric value and unit."""
    prefixes = {"cpu": "CPU Power:", "gpu": "GPU Power:", "package": package_prefix}
    patterns = {
        kind: rf"'(?i){prefix}\s*([0-9.]+)\s*(mW|W)'"
        for kind, prefix in prefixes.items()
    }
    matches_sql = " UNION ALL ".join(
        f"""SELECT run_id, line_no, logged_at, '{kind}' AS kind, regexp_extract_all(line, {pattern}, 1) AS amounts,
                   regexp_extract_all(line, {pattern}, 2) AS units FROM {LOG_LINES}"""
        for kind, pattern in patterns.items()
    )
    return f"""(
        SELECT run_id, line_no, logged_at, kind, generate_subscripts(amounts, 1) AS match_no,
               try_cast(unnest(amounts) AS DOUBLE) AS amount, unnest(units) AS unit FROM ({matches_sql}))"""


def mean_power(samples: str) -> str:
    return f"""(
        SELECT run_id, avg(watts) FILTER (kind = 'cpu') AS cpu_w, avg(watts) FILTER (kind = 'gpu') AS gpu_w,
               coalesce(avg(watts) FILTER (kind = 'package'), cpu_w + coalesce(gpu_w, 0)) AS package_w
        FROM ({samples}) GROUP BY run_id)"""


POWER_SAMPLES = f"""
SELECT run_id, line_no, kind,
       row_number() OVER (PARTITION BY run_id, line_no, kind ORDER BY match_no)::INT AS sample_no,
       logged_at, CASE WHEN lower(unit) = 'mw' THEN amount / 1000 ELSE amount END AS watts
FROM {_power_matches("(?:Combined|Package).*Power.*:")} WHERE isfinite(amount)"""

POWER_LOG_SUMMARY = f"""
SELECT run_id, cpu_w, gpu_w, package_w, package_w * {finite_or_null("wall_seconds")} AS energy_j,
       CASE WHEN package_w IS NULL THEN 'Available via powermetrics (requires sudo)'
            ELSE 'Captured via powermetrics' END AS power_status
FROM {DISTINCT_RUNS} LEFT JOIN {mean_power(POWER_SAMPLES)} USING (run_id)"""

_FIRST_SAMPLES = f"""
SELECT run_id, kind, CASE WHEN unit IN ('mW', 'mw') THEN amount / 1000 ELSE amount END AS watts
FROM {_power_matches("(?:Package|Combined).*Power:")} WHERE match_no = 1 AND isfinite(amount)"""

POWER_SUMMARY_FIRST_MATCH = f"""
SELECT *, coalesce(cpu_w, gpu_w, package_w) IS NOT NULL AS captured
FROM {_LOGS} LEFT JOIN {mean_power(_FIRST_SAMPLES)} USING (run_id)"""


def _process_rows(names: str) -> str:
    return rf"""(
        SELECT run_id, words[1] AS process, {parse_decimal("words[-4]")} AS instructions,
               {parse_decimal("words[-3]")} AS cycles
        FROM (SELECT run_id, regexp_extract_all(line, '[^\s\v]+') AS words FROM {LOG_LINES})
        WHERE len(words) >= 6 AND regexp_matches(process, '{names}') AND instructions IS NOT NULL AND cycles > 0)"""


_STATED_IPC = r"""(
    regexp_extract_all(line, '(?i)([0-9]+(?:\.[0-9]+)?)\s*(?:insn|instructions)\s+per\s+cycle', 1)
    || regexp_extract_all(line, '(?i)IPC\s*[:=]\s*([0-9]+(?:\.[0-9]+)?)', 1)
    || regexp_extract_all(line, '(?i)instructions/cycle\s*[:=]\s*([0-9]+(?:\.[0-9]+)?)', 1))"""


def _mean_ipc(reported_ipc_expr: str) -> str:
    return f"""
    WITH samples AS (
        SELECT run_id, true AS stated, unnest({reported_ipc_expr})::DOUBLE AS value FROM {LOG_LINES}
        UNION ALL
        SELECT run_id, false, instructions / cycles
        FROM {_process_rows("serial_kmeans|naive_parallel_kmeans|python|Python")}
    )
    SELECT run_id, count(*) FILTER (stated) AS n_stated, count(*) FILTER (NOT stated) AS n_process, avg(value) AS ipc
    FROM {_LOGS} LEFT JOIN samples USING (run_id) GROUP BY ALL"""


IPC_SUMMARY = _mean_ipc(_STATED_IPC)

IPC_SUMMARY_FIRST_MATCH = _mean_ipc(f"{_STATED_IPC}[:1]")

PROCESS_IPC = f"""
SELECT process, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs, avg(instructions / cycles) AS mean_ipc,
       sum(instructions) / sum(cycles) AS weighted_ipc
FROM {_process_rows("serial_kmeans|naive_parallel_kmeans|optimized_parallel_kmeans|python|Python")} GROUP BY ALL"""

THERMAL_SUMMARY = rf"""
SELECT run_id, count(amount) AS n_readings,
       coalesce(last(amount ORDER BY line_no) FILTER (amount IS NOT NULL) || ' C', 'N/A') AS thermals,
       max({finite_or_null("try_cast(amount AS DOUBLE)")}) AS max_celsius
FROM (SELECT *, nullif(regexp_extract(line, '(?i)(?:CPU|GPU).*temperature:\s*([0-9.]+)\s*C', 1), '') AS amount
      FROM {LOG_LINES})
GROUP BY ALL"""

_METERED = "isfinite(power.package_w) AND power.package_w >= 0"

ENERGY_EFFICIENCY = f"""
SELECT algorithm_version, threads, count(*) AS n_runs, sum(watts * wall_seconds) AS energy_j,
       energy_j / sum(wall_seconds) AS mean_w, 1e6 * energy_j / sum(n_points) AS joules_per_million_points
FROM (SELECT *, coalesce(package_w, CASE WHEN {_METERED} THEN power.package_w END) AS watts
      FROM {TIMED_RUNS} LEFT JOIN {mean_power(POWER_SAMPLES)} USING (run_id))
WHERE n_points > 0 AND watts IS NOT NULL GROUP BY algorithm_version, threads"""

POWER_LOG_COVERAGE = f"""
SELECT run_id, coalesce(lines, 0) AS n_lines, coalesce(repeats, 0) AS n_repeats,
       CASE WHEN host IS NULL THEN 'orphan_log' WHEN lines > 0 THEN 'logged' WHEN {_METERED} THEN 'metered'
            ELSE 'none' END AS coverage
FROM {DISTINCT_RUNS} FULL JOIN (
    SELECT run_id, count(DISTINCT line_no) AS lines, count(*) - lines AS repeats FROM power_lines GROUP BY run_id
) USING (run_id)"""
