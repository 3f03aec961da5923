"""DuckDB reference queries for the jobs in `results`."""

from centroidal.plans.inputs_sql import (
    DECIMAL,
    DISTINCT_RUNS,
    RUNS_WITH_SPEEDUP,
    SPEEDUP,
    TIMED_RUNS,
    finite_or_null,
    tier,
    trimmed,
    parse_decimal,
)


def split_lines(table: str) -> str:
    """Build a subquery that parses each row's `line` into a list of CSV fields, `f`.

    After splitting on quotes, odd-numbered segments are unquoted; an empty interior one marks an escaped quote.
    """
    return rf"""(
    SELECT * EXCLUDE (pieces), string_split(array_to_string(list_transform(pieces, lambda piece, i:
        CASE WHEN i % 2 = 0 THEN piece WHEN piece = '' AND i > 1 AND i < len(pieces) THEN '"'
             ELSE replace(piece, ',', chr(31)) END), ''), chr(31)) AS f
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), '"') AS pieces FROM {table}))"""


SPLIT_LINES = split_lines("result_lines")

RESULT_FIELDS = (
    f"(SELECT * EXCLUDE (line) FROM {SPLIT_LINES} WHERE f[1] <> 'Algorithm_Version')"
)

TIMED_RECORDS = f"""(
    SELECT host, f[1] AS algorithm_version, f[2] AS dataset_file_name, {parse_decimal("f[8]")} AS seconds
    FROM {RESULT_FIELDS} WHERE len(f) = 20 AND seconds > 0)"""

BASELINE_TIMES = f"""
SELECT host, f[2] AS dataset_file_name, count(*) AS n_lines, first(seconds ORDER BY line_no) AS first_seconds,
       last(seconds ORDER BY line_no) FILTER (seconds IS NOT NULL) AS last_seconds,
       first_seconds IS DISTINCT FROM last_seconds AS differs
FROM (SELECT *, {parse_decimal("f[8]")} AS seconds FROM {RESULT_FIELDS})
WHERE file_name = 'Serial_Baseline_Results.csv' AND len(f) >= 8 GROUP BY host, f[2]"""

SPEEDUP_FROM_BASELINE_FILE = f"""
SELECT run_id, last_seconds AS baseline_seconds, {SPEEDUP} AS speedup
FROM {DISTINCT_RUNS} LEFT JOIN ({BASELINE_TIMES}) USING (host, dataset_file_name)
WHERE algorithm_version <> 'Serial Baseline'"""

_LEADING_TIME = f"try_cast(regexp_extract({trimmed('f[8]')}, '^{DECIMAL}') AS DOUBLE)"

SPEEDUP_FROM_FIRST_BASELINE = f"""
WITH records AS (
    SELECT * FROM {SPLIT_LINES} WHERE file_name = 'Serial_Baseline_Results.csv'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY host) AND len(f) >= 8)
SELECT run_id, line_no AS baseline_line_no, f[2] = dataset_file_name AS same_dataset,
       {finite_or_null(_LEADING_TIME)} AS baseline_seconds, {SPEEDUP} AS speedup
FROM {DISTINCT_RUNS} runs LEFT JOIN records ON runs.host = records.host AND contains(line, dataset_file_name)
WHERE algorithm_version IN ('Naive Parallelism', 'Optimized Parallelism')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no) = 1"""

RESULTS_COMPLETENESS = f"""
WITH records AS (
    SELECT host, f[1] AS version, f[2] AS dataset, {trimmed("f[7]")} AS stated, {parse_decimal("f[8]")} AS seconds
    FROM {RESULT_FIELDS} WHERE len(f) = 20),
runs(version, counts) AS (VALUES
    ('Serial Baseline', [0]), ('Naive Parallelism', [1, 2, 4, 8]), ('Optimized Parallelism', [1, 2, 4, 8]),
    ('Scikit-Learn K-Means', [0]), ('PyTorch K-Means', [0])),
planned AS (
    SELECT host, dataset, version, unnest(counts) AS threads,
           EXISTS (FROM records r WHERE r.host = seen.host AND r.version = runs.version) AS has_version
    FROM (SELECT DISTINCT host, dataset FROM records) seen, runs)
SELECT p.host, p.dataset AS dataset_file_name, p.version AS algorithm_version, threads, count(r.host) AS n_records,
       CASE WHEN NOT has_version THEN 'no_version' WHEN n_records = 0 THEN 'no_record'
            WHEN max(seconds) > 0 THEN 'done' ELSE 'no_time' END AS state
FROM planned p LEFT JOIN records r
    ON p.host = r.host AND p.dataset = r.dataset AND p.version = r.version AND (threads = 0 OR stated = threads::TEXT)
GROUP BY p.host, p.dataset, p.version, threads, has_version"""


def _parse_double_field(position: int) -> str:
    return parse_decimal(f"f[{position}]")


def _parse_integer_field(position: int, kind: str = "INT") -> str:
    field_expr = trimmed(f"f[{position}]")
    return f"CASE WHEN regexp_full_match({field_expr}, '[+-]?[0-9]+') THEN try_cast({field_expr} AS {kind}) END"


TYPED_FIELDS = f"""
       f[1] AS algorithm_version, f[2] AS dataset_file_name, f[3] AS tier, f[4] AS shape,
       {_parse_integer_field(5, "BIGINT")} AS n_points, {_parse_integer_field(6)} AS clusters, {_parse_integer_field(7)} AS threads,
       {_parse_double_field(8)} AS seconds, {_parse_double_field(9)} AS speedup, {_parse_double_field(10)} AS throughput, {_parse_integer_field(11)} AS iterations,
       {_parse_double_field(12)} AS memory_mb, f[13] AS power_status, {_parse_double_field(14)} AS cpu_w, {_parse_double_field(15)} AS package_w,
       {_parse_double_field(16)} AS energy_j, {_parse_double_field(17)} AS cpu_percent, {_parse_double_field(18)} AS ipc,
       f[19] AS hardware_info, f[20] AS status"""

RESULTS_CSV_LOAD = f"SELECT host, file_name, line_no, {TYPED_FIELDS} FROM {RESULT_FIELDS} WHERE len(f) = 20"

RESULTS_AUDIT = f"""
WITH records AS (
    SELECT *, {_parse_double_field(8)} AS seconds, {_parse_double_field(5)} / seconds AS throughput, {_parse_double_field(15)} * seconds AS energy
    FROM {RESULT_FIELDS} WHERE len(f) = 20)
SELECT host, file_name, line_no, 'tier' AS rule FROM records WHERE f[3] <> {tier("f[2]")}
UNION ALL
SELECT host, file_name, line_no, 'throughput' FROM records
WHERE seconds > 0 AND abs({_parse_double_field(10)} - throughput) > 0.001 + 0.01 * abs(throughput)
UNION ALL
SELECT host, file_name, line_no, 'energy' FROM records WHERE abs({_parse_double_field(16)} - energy) > 0.001 + 0.01 * abs(energy)"""

RESULTS_HISTORY = f"""
SELECT algorithm_version, dataset_file_name, count(*) FILTER (archived) AS n_archived,
       count(*) FILTER (NOT archived) AS n_current, count(DISTINCT host) AS n_hosts,
       min(seconds) AS best_seconds, avg(seconds) AS mean_seconds
FROM (SELECT *, true AS archived FROM {TIMED_RECORDS}
      UNION ALL SELECT host, algorithm_version, dataset_file_name, wall_seconds, false FROM {TIMED_RUNS})
GROUP BY ALL"""

RESULTS_SWEEP_REPLACE = f"""
SELECT run_id, host, algorithm_version, sweep_id,
       row_number() OVER (PARTITION BY host, algorithm_version, sweep_id ORDER BY started_at, run_id) AS row_no,
       dataset_file_name, threads, wall_seconds
FROM {DISTINCT_RUNS}
QUALIFY sweep_id = first(sweep_id) OVER (PARTITION BY host, algorithm_version ORDER BY started_at DESC, run_id DESC)"""


def _format_decimal(number: str, places: int) -> str:
    return f"printf('%.{places}f', {finite_or_null(number)})"


def _meter_reading(field: str) -> str:
    return f"CASE WHEN isfinite(power.{field}) AND power.{field} >= 0 THEN power.{field} END"


def _rate(numerator: str) -> str:
    return f"""CASE WHEN isfinite({numerator}) AND isfinite(wall_seconds)
        THEN CASE WHEN wall_seconds > 0 THEN {numerator} / wall_seconds ELSE 0 END END"""


_RECORD_TEXTS = f"""(
    SELECT run_id, algorithm_version, dataset_file_name, {tier("dataset_file_name")} AS tier,
           printf('%,d x %d', n_points, dimensions) AS shape, n_points, clusters, threads, iterations,
           {_format_decimal("wall_seconds", 6)} AS seconds, {_format_decimal("r.speedup", 4)} AS speedup,
           {_rate("n_points::DOUBLE")} AS throughput, {_format_decimal("memory_mb", 2)} AS memory,
           CASE WHEN {_meter_reading("package_w")} IS NULL THEN 'Available via powermetrics (requires sudo)'
                ELSE 'Captured via powermetrics' END AS power_status,
           {_format_decimal(_meter_reading("cpu_w"), 4)} AS cpu, {_format_decimal(_meter_reading("gpu_w"), 4)} AS gpu,
           {_format_decimal(_meter_reading("package_w"), 4)} AS package,
           {_format_decimal(_meter_reading("package_w") + " * wall_seconds", 4)} AS energy,
           {_format_decimal(_rate("(user_seconds + system_seconds)") + " * 100", 2)} AS utilization,
           {_format_decimal(_meter_reading("ipc"), 4)} AS ipc, power.thermals AS thermals, hardware_info, status
    FROM {RUNS_WITH_SPEEDUP} AS r)"""

RESULTS_CSV_EXPORT = rf"""
SELECT run_id, array_to_string(list_transform(
    [algorithm_version, dataset_file_name, tier, shape, n_points::TEXT, clusters::TEXT, threads::TEXT, seconds, speedup,
     {_format_decimal("throughput", 2)}, iterations::TEXT, memory, power_status, cpu, package, energy, utilization, ipc,
     hardware_info, status],
    lambda f: CASE WHEN regexp_matches(f, '[,"\n\r]') THEN '"' || replace(f, '"', '""') || '"'
        ELSE coalesce(f, 'N/A') END
), ',') AS line
FROM {_RECORD_TEXTS}"""


def _format_report_line(label: str, value: str, unit: str = "") -> str:
    return f"rpad('{label}', 23, ' ') || ': ' || coalesce({value}::TEXT || '{unit}', 'N/A')"


TEXT_REPORT_EXPORT = f"""
SELECT run_id, concat_ws(chr(10), repeat('=', 64), 'K-MEANS PERFORMANCE ANALYSIS', repeat('=', 28), '',
    {_format_report_line("Algorithm Version", "algorithm_version")}, {_format_report_line("Dataset File Name", "dataset_file_name")},
    {_format_report_line("Dataset Tier", "tier")}, {_format_report_line("Dataset Dimensions", "shape")},
    {_format_report_line("Number of Points", "printf('%,d', n_points)")}, {_format_report_line("Number of Clusters", "clusters")},
    {_format_report_line("Threads Used", "threads")}, '', repeat('-', 19) || ' PERFORMANCE METRICS ' || repeat('-', 24),
    {_format_report_line("Execution Time", "seconds", " seconds")}, {_format_report_line("Speedup", "speedup", "x")},
    {_format_report_line("Throughput", "printf('%,d', trunc(throughput)::BIGINT)", " points/sec")},
    {_format_report_line("Convergence Iterations", "iterations")}, {_format_report_line("Memory Usage", "memory", " MB")},
    {_format_report_line("Power Metrics", "power_status")}, {_format_report_line("CPU Power", "cpu", " W")}, {_format_report_line("GPU Power", "gpu", " W")},
    {_format_report_line("Package Power", "package", " W")}, {_format_report_line("Package Energy", "energy", " J")},
    {_format_report_line("CPU Utilization", "utilization", " %")}, {_format_report_line("Instructions/Cycle", "ipc", " IPC")},
    {_format_report_line("Thermals", "thermals")}, '', repeat('-', 19) || ' HARDWARE INFORMATION ' || repeat('-', 22),
    {_format_report_line("Performed On", "hardware_info")}, '', {_format_report_line("# Status", "status")}, '', repeat('=', 64)) AS report
FROM {_RECORD_TEXTS}"""


def _report_value(label: str) -> str:
    return f"nullif(first(value ORDER BY line_no) FILTER (label = '{label}'), 'N/A')"


def _parse_numeric_prefix(label: str, kind: str) -> str:
    pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if kind == "DOUBLE"
        else "[0-9]+"
    )
    return f"try_cast(regexp_extract(replace({_report_value(label)}, ',', ''), '^{pattern}') AS {kind})"


REPORT_TEXT_LOAD = f"""
WITH lines AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no, {trimmed("unnest(parts)")} AS line
    FROM (SELECT file_path, string_split(content, chr(10)) AS parts FROM report_files)
), labelled AS (
    SELECT file_path, line_no,
           (count(*) FILTER (line = 'K-MEANS PERFORMANCE ANALYSIS') OVER (PARTITION BY file_path ORDER BY line_no))::INT
               AS block_no,
           CASE WHEN contains(line, ':') THEN {trimmed("split_part(line, ':', 1)")} END AS label,
           {trimmed("substr(line, strpos(line, ':') + 1)")} AS value
    FROM lines
)
SELECT file_path, block_no, {_report_value("Algorithm Version")} AS algorithm_version,
       {_report_value("Dataset File Name")} AS dataset_file_name, {_parse_numeric_prefix("Number of Points", "BIGINT")} AS n_points,
       {_parse_numeric_prefix("Threads Used", "INT")} AS threads, {_parse_numeric_prefix("Execution Time", "DOUBLE")} AS seconds,
       {_parse_numeric_prefix("Speedup", "DOUBLE")} AS speedup, {_parse_numeric_prefix("GPU Power", "DOUBLE")} AS gpu_w,
       {_report_value("Thermals")} AS thermals, count(*) FILTER (label = '# Status') > 0 AS complete
FROM labelled WHERE block_no > 0 GROUP BY file_path, block_no"""
