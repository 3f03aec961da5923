"""Cached tiles are sent to Python workers in Arrow batches that do not grow with partition size."""

import pyarrow as pa
from pyspark.sql.functions import array_repeat, col

from centroidal.operators.tiles import PointTiles

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_tiles_use_one_arrow_batch_each_and_preserve_session_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("centroidal.operators.tiles.core_count", lambda _: 2)
    features = array_repeat(col("id").cast("double"), 1024).alias("features")
    points = spark.range(2000).select(col("id").alias("point_id"), features)
    limit = spark.conf.get(BATCH_LIMIT)
    with PointTiles(points) as tiles:
        sizes = tiles.rows.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        assert [row.n for row in sizes.collect()] == [1] * 8
    assert spark.conf.get(BATCH_LIMIT) == limit
