"""Compare clusterings of the same points whose cluster ids are unrelated.

Two clusterings can have up to k^2 overlapping cluster pairs, so the overlap counts stay in a DataFrame. Only the
largest few per cluster are collected and matched. A scan using the matching's dual variables (prices) then finds any
other pairs that could improve it. These are collected too, until none remain and the matching is provably optimal.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from centroidal.functions.geometry import sq_distances
from centroidal.operators.assign import assign_per_set
from centroidal.operators.blocks import PointBlocks
from centroidal.operators.centroids import Centroids
from centroidal.operators.relational import top_n_per_group
from centroidal.sources.paths import Scratch

# Number of overlapping pairs collected per cluster in each round.
PAIRS_PER_CLUSTER = 8


class Matching(NamedTuple):
    """The column matched to each row, with the dual variables (prices).

    A pair's weight is at most the sum of its row and column prices, with equality for matched pairs.
    """

    columns: list[int]
    row_prices: list[int]
    column_prices: list[int]


def max_weight_matching(weights: Sequence[Mapping[int, int]]) -> Matching:
    """Find a maximum-weight matching in a sparse square matrix whose rows map columns to non-zero weights.

    Uses the Hungarian algorithm, adding one row at a time along the shortest augmenting path. Each row has a
    dummy column of weight 0. Rows that end up matched to their dummy are assigned the unused real columns.
    """
    size = len(weights)
    row_prices = [0] * size
    column_prices = [0] * (2 * size)
    row_to_column = [None] * size
    column_to_row = [None] * (2 * size)
    for new_row in range(size):
        frontier = []
        visited = {}
        row = new_row
        path_cost = 0
        while row is not None:
            for column, weight in (*weights[row].items(), (size + row, 0)):
                heappush(
                    frontier,
                    (
                        path_cost + row_prices[row] + column_prices[column] - weight,
                        column,
                        row,
                    ),
                )
            while frontier[0][1] in visited:
                heappop(frontier)
            path_cost, column, predecessor = heappop(frontier)
            visited[column], row = (path_cost, predecessor), column_to_row[column]
        row_prices[new_row] -= path_cost
        for visited_column, (distance, _) in visited.items():
            if column_to_row[visited_column] is not None:
                column_prices[visited_column] += path_cost - distance
                row_prices[column_to_row[visited_column]] -= path_cost - distance
        while column is not None:
            row = column_to_row[column] = visited[column][1]
            row_to_column[row], column = column, row_to_column[row]
    unused = (column for column in range(size) if column_to_row[column] is None)
    return Matching(
        [col if col < size else next(unused) for col in row_to_column],
        row_prices,
        column_prices[:size],
    )


def match_table(
    pairs_df: DataFrame, size: int, per_row: int = PAIRS_PER_CLUSTER
) -> tuple[list[int], list[int]]:
    """Run `max_weight_matching` on a materialized DataFrame of `row`, `column` and `weight`.

    Returns each row's matched column and the weight of that pair.
    """
    weights = [{} for _ in range(size)]
    candidates_df = pairs_df.withColumn("slack", -F.col("weight"))
    while new_pairs := top_n_per_group(
        candidates_df, ["row"], ["slack", "column"], per_row, "place"
    ).toArrow():
        for row, column, weight in zip(
            *(new_pairs[name].to_pylist() for name in ("row", "column", "weight"))
        ):
            weights[row][column] = weight
        matching = max_weight_matching(weights)
        priced_df = pairs_df
        for axis, prices in (
            ("row", matching.row_prices),
            ("column", matching.column_prices),
        ):
            price_table = pa.table({axis: np.arange(size), f"{axis}_price": prices})
            priced_df = priced_df.join(
                pairs_df.sparkSession.createDataFrame(price_table), axis
            )
        candidates_df = priced_df.withColumn(
            "slack", expr("row_price + column_price - weight")
        ).filter("slack < 0")
    columns = max_weight_matching(weights).columns
    return columns, [
        row_weights.get(column, 0) for row_weights, column in zip(weights, columns)
    ]


def _count_cluster_overlaps(
    points: DataFrame, base: Centroids, variants: Sequence[Centroids]
) -> DataFrame:
    """Count the points shared by each cluster pair, as a block-diagonal matrix with one block per variant."""
    ids = F.col("cluster_ids")
    offset = F.col("nth").cast("bigint") * len(base)
    return (
        assign_per_set(
            points,
            [Centroids.numbered(centroids.vectors) for centroids in (base, *variants)],
        )
        .select(
            ids[0].alias("own"),
            posexplode(F.slice(ids, 2, len(variants))).alias("nth", "other"),
        )
        .groupBy(
            (offset + F.col("own")).alias("row"),
            (offset + F.col("other")).alias("column"),
        )
        .agg(count("*").alias("weight"))
    )


def _marginal_totals(pairs_df: DataFrame, axis: str, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    weight_sums = pairs_df.groupBy(axis).sum("weight").toArrow()
    totals[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy()
    return totals


def compute_cluster_agreement(
    blocks: PointBlocks, base: Centroids, variants: Mapping[str, Centroids]
) -> DataFrame:
    """Match each variant's clusters one-to-one with those of `base` and count the points assigned differently.

    Returns one row per `variant` and base cluster. `n_differing` is how many of its `n_points` fall outside the
    matched cluster, and `agreement` is the fraction of all points that the variant assigns to the matched cluster.
    """
    k, size = len(base), len(base) * len(variants)
    with Scratch() as scratch:
        pairs_df = scratch.write(
            _count_cluster_overlaps(blocks.rows(), base, list(variants.values()))
        )
        matches, overlaps = map(np.array, match_table(pairs_df, size))
        sizes = _marginal_totals(pairs_df, "row", size)
        matched_sizes = _marginal_totals(pairs_df, "column", size)[matches]
    tables = []
    for offset, (name, centroids) in zip(range(0, size, k), variants.items()):
        rows = slice(offset, offset + k)
        columns = {
            "variant": [name] * k,
            "cluster_id": base.ids,
            "matched_cluster_id": centroids.ids[matches[rows] - offset],
            "n_points": sizes[rows],
            "n_matched_points": matched_sizes[rows],
            "n_differing": sizes[rows] - overlaps[rows],
            "centroid_distance": np.sqrt(
                sq_distances(base.vectors, centroids.vectors[matches[rows] - offset])
            ),
            "agreement": np.full(k, overlaps[rows].sum() / sizes[rows].sum()),
        }
        tables.append(pa.table(columns))
    return blocks.spark.createDataFrame(pa.concat_tables(tables))
