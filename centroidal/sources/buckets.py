"""Plain Parquet tables partitioned by a hash bucket of the key, for incremental loads.

A load lists, reads and writes only the buckets that contain its keys. Tables are append-only, and each row
carries its version ordering, so readers select the latest version per key with a regular aggregation.
An interrupted load therefore leaves the table valid, and a retry appends the remaining rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from centroidal.operators.relational import sparse_join
from centroidal.session import create_local_dataframe
from centroidal.sources.paths import SharedPath, materialize

MIN_BUCKETS, MAX_BUCKETS = 16, 4096

_BUCKET_BYTES = 1 << 30


def bucket_count(input_bytes: int) -> int:
    """Choose a bucket count based on the size of the initial load."""
    return min(max(MIN_BUCKETS, input_bytes // _BUCKET_BYTES), MAX_BUCKETS)


class BucketedTable:
    """A table stored as `<path>/buckets=<count>/bucket=<number>`. The initial load fixes the bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        count: int = MIN_BUCKETS,
    ):
        self._spark, self._key = spark, key
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        layout_dirs = [
            name
            for name in SharedPath(spark, path).names()
            if name.startswith("buckets=")
        ]
        self._count = (
            int(layout_dirs[0].removeprefix("buckets=")) if layout_dirs else count
        )
        self._path = f"{path}/buckets={self._count}"

    def is_filled(self) -> bool:
        """Return whether at least one load has completed."""
        return SharedPath(self._spark, self._path).has("_SUCCESS")

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per bucket unless Spark splits a large partition."""
        bucketed = df.select(
            *self._schema.names, pmod(xxhash64(*self._key), self._count).alias("bucket")
        )
        bucketed.hint("rebalance", "bucket").write.parquet(
            self._path, mode="append", partitionBy="bucket"
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read all row versions from the given buckets, or from every bucket by default."""
        bucket_dirs = {
            f"bucket={bucket_id}"
            for bucket_id in (range(self._count) if buckets is None else buckets)
        }
        paths = [
            f"{self._path}/{name}"
            for name in SharedPath(self._spark, self._path).names()
            if name in bucket_dirs
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def matching(self, incoming: DataFrame) -> DataFrame:
        """Return stored rows whose key hash occurs in `incoming`. Other rows are filtered out map-side."""
        if not SharedPath(self._spark, self._path).exists():
            return self.read()
        key_hash = xxhash64(*self._key).alias("_hash")
        incoming_hashes = materialize(incoming.select(key_hash).distinct())
        hashes_per_bucket = dict(
            incoming_hashes.groupBy(pmod("_hash", self._count)).count().collect()
        )
        stored = self.read(list(hashes_per_bucket)).select("*", key_hash)
        return sparse_join(
            stored,
            incoming_hashes,
            "_hash",
            32 * sum(hashes_per_bucket.values()),
            "left_semi",
        ).drop("_hash")
