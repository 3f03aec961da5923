"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from collections import defaultdict

import numpy as np

from tests.support import read_table_rows

DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def all_sq_distances(points, centroids, precision=np.float64) -> np.ndarray:
    points = np.asarray(points, dtype=precision)
    return np.stack(
        [((points - centroid) ** 2).cumsum(axis=1)[:, -1] for centroid in centroids],
        axis=1,
    )


def sizes_and_costs(points, centroids) -> tuple[list[int], list[float]]:
    distances = all_sq_distances(points, centroids)
    labels = distances.argmin(axis=1)
    masks = [labels == cluster for cluster in range(len(centroids))]
    return [int(mask.sum()) for mask in masks], [
        float(distances.min(axis=1)[mask].sum()) for mask in masks
    ]


def cost(points, centroids) -> float:
    return float(all_sq_distances(points, centroids).min(axis=1).sum())


def lloyd(
    points, initial_centroids, max_passes: int = 20, precision=np.float64
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the number of passes."""
    points = np.asarray(points, dtype=float)
    centroids = np.array(initial_centroids, dtype=precision)
    for iteration in range(1, max_passes + 1):
        labels = all_sq_distances(points, centroids, precision).argmin(axis=1)
        prev_centroids = centroids.copy()
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.abs(centroids - prev_centroids).max() <= 1e-12:
            return centroids, iteration
    return centroids, max_passes


def relocating_lloyd(
    points, initial_centroids, max_passes: int = 20
) -> tuple[np.ndarray, list[int], int]:
    """Return the final centroids, per-cluster relocation counts and number of passes. Points must be sorted by id."""
    points = np.asarray(points, dtype=float)
    centroids = np.array(initial_centroids, dtype=float)
    relocations = [0] * len(centroids)
    prev_assigned = None
    for iteration in range(1, max_passes + 1):
        distances = all_sq_distances(points, centroids)
        assigned = distances.argmin(axis=1)
        prev_centroids = centroids.copy()
        labels = assigned.copy()
        farthest = iter(np.argsort(-distances.min(axis=1), kind="stable"))
        for cluster in sorted(set(range(len(centroids))) - set(assigned)):
            labels[next(farthest)] = cluster
            relocations[cluster] += 1
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if (
            np.array_equal(assigned, prev_assigned)
            or ((centroids - prev_centroids) ** 2).sum()
            <= 1e-4 * points.var(axis=0).mean()
        ):
            break
        prev_assigned = assigned
    return centroids, relocations, iteration


def label_history(
    points,
    initial_centroids,
    initial_cluster: int,
    max_passes: int = 20,
    precision=np.float64,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label history (the initial labels, then one row per pass) and the final centroids."""
    points = np.asarray(points, dtype=float)
    centroids = np.array(initial_centroids, dtype=precision)
    history = [np.full(len(points), initial_cluster)]
    for _ in range(max_passes):
        history.append(all_sq_distances(points, centroids, precision).argmin(axis=1))
        prev_centroids = centroids.copy()
        for cluster in set(history[-1]):
            centroids[cluster] = points[history[-1] == cluster].mean(axis=0)
        if (
            np.array_equal(history[-1], history[-2])
            and np.abs(centroids - prev_centroids).max() <= 1e-6
        ):
            break
    return np.array(history), centroids


def label_mean_cost(points, labels) -> float:
    points, labels = np.asarray(points, dtype=float), np.asarray(labels)
    return cost(
        points, [points[labels == label].mean(axis=0) for label in set(labels) - {None}]
    )


def is_valid_vector(vector, dimensions: int = 64) -> bool:
    return (
        vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def stored_points(data_dir) -> tuple[list[int], np.ndarray, list]:
    """Return the ids, vectors and labels of the valid points, sorted by id."""
    rows = sorted(
        (
            row
            for row in read_table_rows(data_dir, "points")
            if is_valid_vector(row["features"])
        ),
        key=lambda row: row["point_id"],
    )
    ids, vectors, labels = (
        [row[name] for row in rows] for name in ("point_id", "features", "label")
    )
    return ids, np.array(vectors), labels


def read_centroid_set(data_dir, name: str) -> np.ndarray:
    rows = sorted(
        (row["cluster_id"], row["centroid"])
        for row in read_table_rows(data_dir, "centroid_sets")
        if row["set_name"] == name
    )
    return np.array([centroid for _, centroid in rows])


def _match_prefix(pattern: str, text: str) -> re.Match | None:
    return re.match(rf"[ \t]*({pattern})", text)


def _parse_leading_label(text: str) -> int | None:
    match = _match_prefix("[+-]?[0-9]+", text)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def parse_strict_line(
    line: str, dimensions: int
) -> tuple[list[float], int | None] | None:
    fields = line.split(",") + [""] * dimensions
    matches = [_match_prefix(DECIMAL, field) for field in fields[:dimensions]]
    label = _parse_leading_label(fields[dimensions])
    has_features = all(match and math.isfinite(float(match[1])) for match in matches)
    if has_features and (label is not None or not fields[dimensions]):
        return [float(match[1]) for match in matches], label
    return None


def parse_lenient_line(line: str, dimensions: int) -> tuple[list[float], int]:
    fields = line.split(",") + [""] * dimensions
    features = [0.0] * dimensions
    for position, field in enumerate(fields[:dimensions]):
        match = _match_prefix(DECIMAL, field)
        is_parseable = match and abs(float(match[1])) <= float(np.finfo(np.float32).max)
        if is_parseable:
            features[position] = float(np.float32(match[1]))
        if field and not (is_parseable and match.end() == len(field)):
            return features, 0
    return features, _parse_leading_label(fields[dimensions]) or 0


def parse_clean_line(line: str, dimensions: int) -> tuple[list[float], int] | None:
    fields = [field.strip(" \t\r") for field in line.split(",")]
    is_numeric = all(
        re.fullmatch(DECIMAL, field) and math.isfinite(float(field)) for field in fields
    )
    if is_numeric and len(fields) == dimensions + 1:
        return [float(field) for field in fields[:-1]], int(float(fields[-1]))
    return None


def parse_point_files(
    data_dir, parse_line
) -> dict[str, tuple[list[int], np.ndarray, list, int] | None]:
    """Map each file name to its line numbers, points, labels and k, or to None if it cannot be fitted."""
    lines_by_file = defaultdict(list)
    for row in read_table_rows(data_dir, "point_lines"):
        lines_by_file[row["file_name"]].append((row["line_no"], row["line"]))
    files = dict.fromkeys(lines_by_file)
    for name, numbered_lines in lines_by_file.items():
        (_, header), *data_lines = sorted(numbered_lines)
        dimensions = header.count(",")
        parsed = {
            line_no: parse_line(line, dimensions)
            for line_no, line in data_lines
            if line and dimensions
        }
        if parsed and all(parsed.values()):
            labels = [label for _, label in parsed.values()]
            k = len(set(labels) - {None}) or 5
            if k <= len(parsed):
                files[name] = (
                    list(parsed),
                    np.array([features for features, _ in parsed.values()]),
                    labels,
                    k,
                )
    return files


def quantiles_match(row, values) -> bool:
    """Check that `p50`, `p90` and `p99` occur in `values` within the allowed rank error."""
    values = np.sort(values)
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        ranks = np.flatnonzero(np.isclose(values, row[name], rtol=1e-12)) + 1
        if not (
            np.abs(ranks - quantile * len(values)) <= 0.005 * len(values) + 1
        ).any():
            return False
    return True
