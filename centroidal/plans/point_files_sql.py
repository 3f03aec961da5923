"""DuckDB reference queries for the jobs in `point_files`."""

from centroidal.plans.inputs_sql import (
    DECIMAL,
    finite_or_null,
    inferred_k,
    trimmed,
    parse_decimal,
)


def _parse_prefix(text: str, pattern: str, kind: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[ \t]*({pattern})', 1) AS {kind})"


_LABEL = _parse_prefix("fields[d + 1]", "[+-]?[0-9]+", "INT")

_DATA_LINES = """
WITH headers AS (
    SELECT file_name, min(line_no) AS header_no, (len(string_split(arg_min(line, line_no), ',')) - 1)::INT AS d
    FROM point_lines GROUP BY ALL
), data_lines AS (
    SELECT file_name, line_no, d, string_split(line, ',') AS fields
    FROM point_lines JOIN headers USING (file_name) WHERE line_no > header_no AND line <> '' AND d > 0
)"""

_STRICT_LINES = f"""{_DATA_LINES}, strict_lines AS (
    SELECT file_name, line_no,
           list_transform(fields[:d], lambda f: {finite_or_null(_parse_prefix("f", DECIMAL, "DOUBLE"))}) AS features,
           {_LABEL} AS label, d, coalesce(fields[d + 1], '') = '' AS unlabelled
    FROM data_lines
), tested AS (SELECT *, list_count(features) = d AND (unlabelled OR label IS NOT NULL) AS good FROM strict_lines)"""

POINT_CSV_STRICT_LOAD = (
    f"{_STRICT_LINES} SELECT file_name, line_no, features, label FROM tested WHERE good"
)

POINT_FILE_VALIDATION = f"""{_STRICT_LINES}
SELECT *, CASE WHEN dimensions = 0 THEN 'no_features' WHEN n_bad > 0 THEN 'bad_rows' WHEN n_good = 0 THEN 'no_points'
               WHEN n_good < k THEN 'too_few_points' ELSE 'ok' END AS verdict
FROM (
    SELECT file_name, headers.d AS dimensions, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
           min(line_no) FILTER (NOT good) AS first_bad_line, {inferred_k("CASE WHEN good THEN label END")} AS k
    FROM headers LEFT JOIN tested USING (file_name) GROUP BY ALL)"""

POINT_CSV_LENIENT_LOAD = rf"""{_DATA_LINES}, cells AS (
    SELECT file_name, line_no, i, coalesce(fields[i], '') AS f, {_LABEL} AS label
    FROM (SELECT *, unnest(range(1, d + 1)) AS i FROM data_lines)
), parsed AS (
    SELECT *, {finite_or_null(_parse_prefix("f", DECIMAL, "FLOAT"))} AS number,
           f <> '' AND (number IS NULL OR NOT regexp_full_match(f, '[ \t]*{DECIMAL}')) AS stops
    FROM cells
), kept AS (
    SELECT *, CASE WHEN NOT coalesce(bool_or(stops) OVER earlier, false) THEN number END AS value FROM parsed
    WINDOW earlier AS (PARTITION BY file_name, line_no ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_name, line_no, list(coalesce(value, 0) ORDER BY i) AS features,
       CASE WHEN bool_or(stops) THEN 0 ELSE coalesce(min(kept.label), 0) END AS label,
       (count(*) - count(value))::INT AS n_filled
FROM kept GROUP BY file_name, line_no"""

POINT_CSV_FRAME_LOAD = f"""{_DATA_LINES}, parsed AS (
    SELECT file_name, line_no, d, {parse_decimal("fields[-1]")} AS last_number,
           list_transform(fields[:d], lambda f:
               CASE WHEN lower({trimmed("f")}) IN ('', 'nan') THEN 'nan'::FLOAT ELSE {parse_decimal("f", "FLOAT")} END
           ) AS features
    FROM data_lines WHERE len(fields) = d + 1
)
SELECT file_name, line_no, features, trunc(last_number)::INT AS label,
       len(list_filter(features, lambda x: isnan(x)))::INT AS n_missing
FROM parsed WHERE list_count(features) = d AND last_number BETWEEN -2147483648 AND 2147483647"""

POINT_CSV_EXPORT = """
SELECT dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY point_id) AS row_no,
       CASE WHEN NOT isnan(COLUMNS('^x[1-8]$')) THEN COLUMNS('^x[1-8]$') END, label
FROM flat_points"""
