"""The passes of a partitioned fit, kept in an output folder so that they outlive the application that made them.

A pass over a large model takes hours. It writes the next model anyway, so saving it costs no further write.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count_if, lit, xxhash64

from centroidal.operators.kmeans import RELOCATION_SCHEMA
from centroidal.operators.lloyd import Rules
from centroidal.sources.store import Table


def compute_checksum(rows: DataFrame, key: str, value: str) -> int | None:
    """A hash of rows with a unique key that depends on neither their order nor their partitions; None without rows."""
    return rows.agg(bit_xor(xxhash64(key, value))).first()[0]


class PassCheckpoints:
    """The models and takeovers of one fit, numbered by pass from 1.

    They lie in a subfolder that is named by a hash of the points, the start and all rules but the limit on passes.
    A fit thus finds its passes again on a cluster of any size, and never takes up those of changed input.
    """

    def __init__(self, folder: str, points: DataFrame, start: DataFrame, rules: Rules):
        inputs = compute_checksum(points, "point_id", "features"), compute_checksum(
            start, "cluster_id", "centroid"
        )
        name = hashlib.sha256(
            repr((*inputs, rules.limited_to(0))).encode()
        ).hexdigest()[:16]
        self._models = Table(points.sparkSession, f"{folder}/{name}/models")
        self._takeovers = Table(points.sparkSession, f"{folder}/{name}/takeovers")
        self._rules = rules

    def count(self, at_most: int) -> int:
        """How many passes are saved completely."""
        return len(self._models.commits(before=at_most + 1))

    def add(self, iteration: int, model: DataFrame, takeovers: DataFrame) -> DataFrame:
        """Save a pass and return its model as written.

        The model comes last and completes the pass. A pass that is made again finds the same takeovers, so those
        of a stopped attempt stay.
        """
        if self._rules.relocate_empty and not self._takeovers.has_commit(iteration):
            self._takeovers.write(takeovers, replace=False, number=iteration)
        return self._models.write(
            model.withColumn("iteration", lit(iteration)),
            replace=False,
            number=iteration,
        )

    def model(self, iteration: int) -> DataFrame:
        """The model after a saved pass."""
        return self._models.read_commits(
            self._models.commits(before=iteration + 1)[-1:]
        ).drop("commit")

    def takeovers(self, iteration: int) -> DataFrame:
        """The takeovers of the passes up to this one."""
        return self._takeovers.read(RELOCATION_SCHEMA, before=iteration + 1)

    def history(self, iteration: int) -> DataFrame:
        """Per pass up to this one: the clusters that moved beyond the tolerance or were empty, and their shifts.

        A centroid's shift is the largest move of one of its coordinates. No centroid is read.
        """
        models = self._models.read(
            "iteration int, shift double, members bigint", before=iteration + 1
        )
        return models.groupBy("iteration").agg(
            count_if(col("shift") > self._rules.tolerance).alias("n_moved"),
            count_if(col("members") == 0).alias("n_empty"),
            F.max("shift").alias("max_shift"),
            avg("shift").alias("mean_shift"),
        )
