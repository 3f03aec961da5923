"""Regression model that predicts runtime from a run's workload, version and host.

Runtime is approximately a product of powers of the workload features, so the model is linear in log space.
Offsets are added per version and thread count, per host, and per host and version.
They are stored as DataFrames, so the number of hosts is unbounded; unseen keys get an offset of 0.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    posexplode,
    rint,
    zeroifnull,
)

from centroidal.operators.relational import lookup_join
from centroidal.sources.paths import materialize

WORKLOAD_FEATURES = ("n_points", "dimensions", "clusters", "iterations", "threads")

_OFFSET_KEYS = (
    ("algorithm_version", "threads"),
    ("host",),
    ("host", "algorithm_version"),
)
# Shrink each offset toward 0 by adding this many pseudo-observations with zero residual.
_PRIOR_RUNS = 2
# Clip residuals to this magnitude to limit the influence of outliers.
_MAX_RESIDUAL = 2.0
_RIDGE = 1e-3
_MAX_LOG_DOUBLE = 700.0


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point. Unlike a floating-point sum, this keeps the model independent of row order."""
    return (
        F.sum(rint(value * 1e9).cast("bigint").cast("decimal(20, 0)")).cast("double")
        / 1e9
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _regression_terms() -> list[Column]:
    return [lit(1.0), *(log(name) for name in WORKLOAD_FEATURES)]


@dataclass(frozen=True)
class RuntimeModel:
    coefficients: tuple[float, ...]
    offsets: tuple[tuple[tuple[str, ...], DataFrame], ...] = ()

    @classmethod
    def fit(cls, runs: DataFrame) -> "RuntimeModel":
        """Fit the model to `runs`. `wall_seconds` and all workload features must be positive."""
        columns = [*_regression_terms(), log("wall_seconds")]
        n_terms = len(columns) - 1
        terms = runs.select(array(*columns).alias("terms"))
        moments = (
            terms.select(
                "terms", posexplode(F.slice("terms", 1, n_terms)).alias("row", "term")
            )
            .groupBy("row")
            .agg(
                *(
                    _fixed_point_sum(col("term") * col("terms")[index])
                    for index in range(len(columns))
                )
            )
        )
        equations = np.zeros((n_terms, len(columns)))
        for row_index, *sums in moments.collect():
            equations[row_index] = sums
        solution = np.linalg.lstsq(
            equations[:, :n_terms] + _RIDGE * np.eye(n_terms), equations[:, n_terms]
        )[0]
        model = cls(tuple(solution.tolist()))
        residual = _clip(log("wall_seconds") - col("log_seconds"), _MAX_RESIDUAL)
        offset = (_fixed_point_sum(residual) / (count("*") + _PRIOR_RUNS)).alias(
            "offset"
        )
        for keys in _OFFSET_KEYS:
            offset_table = materialize(
                model._with_log_seconds(runs).groupBy(*keys).agg(offset)
            )
            model = cls(model.coefficients, (*model.offsets, (keys, offset_table)))
        return model

    def _with_log_seconds(self, runs: DataFrame) -> DataFrame:
        df = runs.withColumn(
            "log_seconds",
            sum(
                weight * term
                for weight, term in zip(self.coefficients, _regression_terms())
            ),
        )
        for keys, offset_table in self.offsets:
            df = lookup_join(df, offset_table, keys)
            df = df.withColumn(
                "log_seconds", col("log_seconds") + zeroifnull("offset")
            ).drop("offset")
        return df

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is always finite and positive."""
        clipped = _clip(col("log_seconds"), _MAX_LOG_DOUBLE)
        return (
            self._with_log_seconds(runs)
            .withColumn("predicted_seconds", exp(clipped))
            .drop("log_seconds")
        )
