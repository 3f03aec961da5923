"""Output tables commit atomically and retain all data files."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from centroidal.operators import relational
from centroidal.session import temporary_settings
from centroidal.sources.buckets import BucketedTable
from centroidal.sources.paths import Scratch, SharedPath, shared_root
from centroidal.sources.store import Table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert ids(table.read("id bigint")) == []
    table.replace(spark.range(2))
    assert ids(table.append(spark.range(5, 6))) == [5]
    snapshot = table.read()
    table.replace(spark.range(8, 9))
    assert (ids(snapshot), ids(table.read()), ids(table.read(before=1))) == (
        [0, 1, 5],
        [8],
        [0, 1],
    )
    assert (len(table.folders()), len(table.superseded_folders())) == (1, 2)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            spark.range(9).filter(
                assert_true(col("id") < 8, "stopped by the test").isNull()
            )
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(3))) == ids(table.read()) == [0, 1, 2]


def test_partitioned_commits_may_be_empty(spark, tmp_path):
    table = Table(spark, tmp_path)
    for size in (0, 3, 0):
        table.append(
            spark.range(size).select((col("id") % 2).alias("half"), "id"),
            partition_by=["half"],
        )
        assert table.read().columns == ["half", "id"]
    assert ids(table.read().filter("half = 0")) == [0, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(configured) == "hdfs:///work"


def test_key_lookup_prunes_buckets_without_shuffling_stored_rows(
    spark, tmp_path, monkeypatch, capsys
):
    schema = "id bigint, version int"
    BucketedTable(spark, str(tmp_path), schema, ["id"], 20).append(
        spark.range(200_000).withColumn("version", lit(1))
    )
    table = BucketedTable(spark, str(tmp_path), schema, ["id"], 7)
    table.append(spark.range(199_999, 200_000).withColumn("version", lit(2)))
    matched = table.matching(spark.range(5, 200_000, 199_994))
    assert sorted(matched.collect()) == [(5, 1), (199_999, 1), (199_999, 2)]
    assert sum("/buckets=20/bucket=" in file for file in matched.inputFiles()) == 3
    matched.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    assert ids(table.matching(spark.range(-700, 700, 7))) == list(range(0, 700, 7))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch() as scratch:
        file = SharedPath(spark, scratch.write(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_overlapping_temporary_settings_are_restored(spark):
    conf_key = "spark.sql.cbo.joinReorder.dp.threshold"
    first, second = (temporary_settings(spark, {conf_key: "7"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None
