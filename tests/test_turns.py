"""Low parallelism limits the number of concurrent tasks, and each task still scans at most one partition."""

import time

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col

from centroidal.operators import blocks
from centroidal.operators.blocks import PointBlocks, BlockRequest


@pytest.fixture
def points(spark, monkeypatch):
    """Return points in four partitions, each at the maximum partition size."""
    monkeypatch.setattr(blocks, "PARTITION_CELLS", 10)
    features = array(col("id").cast("float")).alias("features")
    return spark.range(40, numPartitions=4).select(
        col("id").alias("point_id"), features
    )


def test_two_tasks_at_a_time_scan_one_partition_each(points):
    def record_scan(block, _):
        return (
            [
                (
                    TaskContext.get().taskAttemptId(),
                    TaskContext.get().stageId(),
                    len(block.ids),
                    time.time(),
                )
            ],
        )

    with PointBlocks(points) as cached:
        cached.use_tasks(2)
        ((scans,),) = cached.aggregate(
            [BlockRequest(None, None)],
            record_scan,
            lambda left, right: (left[0] + right[0],),
            100,
        )
    task_ids, stage_ids, sizes, times = zip(*scans)
    assert len(set(task_ids)) == 4 and sizes == (10, 10, 10, 10)
    assert stage_ids[0] == stage_ids[1] != stage_ids[2] == stage_ids[3] and max(
        times[:2]
    ) < min(times[2:])
