"""Query plans stay parallel under data skew and read only the data they need."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when, xxhash64

from centroidal.catalog import JOBS
from centroidal.operators.relational import (
    top_n_per_group,
    lookup_join,
    range_partition_rows,
    split_tail,
    with_row_numbers,
)
from centroidal.session import core_count, temporary_settings
from centroidal.sources.tables import repartition_if_needed
from tests.support import assert_matches_sql, assert_same_rows

LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.fixture
def large_cluster(spark):
    with temporary_settings(spark, LARGE_CLUSTER_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 > 0, col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def capture_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_lookup_join_uses_skew_join_for_hot_key(large_cluster, skewed, capsys):
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in capture_plan(joined, capsys)
    assert joined.filter("key is null and count = 10000").count() == 10_000


def test_row_numbering_splits_skewed_group_across_partitions(large_cluster, skewed):
    partition_sizes = (
        range_partition_rows(skewed, ["key"], ["value"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 3_000
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(with_row_numbers(skewed, ["key"], ["value"], "n"), expected)
    assert_same_rows(
        top_n_per_group(skewed, ["key"], ["value"], 1500, "n"),
        expected.filter("n <= 1500"),
    )


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    spark.range(100_000, numPartitions=1).write.parquet(str(tmp_path / "one file"))
    spark.range(100_000, numPartitions=core_count(spark)).write.parquet(
        str(tmp_path / "many")
    )
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one file", "many")
    )
    assert repartition_if_needed(single_file_df, task_bytes=1024).select(
        spark_partition_id()
    ).distinct().count() == core_count(spark)
    assert repartition_if_needed(single_file_df, task_bytes=1 << 30) is single_file_df
    assert repartition_if_needed(multi_file_df, task_bytes=1024) is multi_file_df


@pytest.mark.parametrize("parts", [1, 5, 7, 40_000])
def test_split_tail_splits_at_exact_boundary(large_cluster, skewed, parts):
    values = sorted(row.value for row in skewed.collect())
    head, tail = (
        sorted(row.value for row in df.collect())
        for df in split_tail(skewed, ["value"], parts)
    )
    assert (head + tail, len(tail)) == (values, len(values) // parts)


@pytest.mark.parametrize("name", ["cluster_extremes", "init_first_k", "init_random_k"])
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_data, capsys, name):
    limits = [
        line
        for line in capture_plan(JOBS[name](spark, odd_data), capsys).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limits)


@pytest.mark.parametrize(
    "name", ["assign_codebook", "assign_codebook_approx", "centroid_distances"]
)
def test_row_wise_jobs_neither_shuffle_nor_join(spark, medium_data, capsys, name):
    plan = capture_plan(JOBS[name](spark, medium_data), capsys)
    assert "Exchange" not in plan and "Join" not in plan
    assert "source" not in plan and "label" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "run_time_changes",
        "speedup_report",
        "kmeans_label_recovery",
    ],
)
def test_results_match_sql_without_auto_broadcast_and_with_split_groups(
    spark, large_cluster, odd_data, name
):
    assert_matches_sql(spark, name, odd_data)
