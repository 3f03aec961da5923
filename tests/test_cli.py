"""Tests for importing raw files and running jobs with job-specific arguments from the CLI."""

import pytest

from centroidal.cli import COMMANDS, build_parser, main
from centroidal.sources.store import Table


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_job_with_options(spark, small_data, tmp_path):
    main(
        [
            "--save",
            f"{tmp_path}/result",
            "kmeans_centroids",
            small_data,
            "--k",
            "3",
            "--max-passes",
            "2",
        ],
        spark,
    )
    saved = spark.read.parquet(f"{tmp_path}/result").collect()
    assert {(row.cluster_id, row.iterations) for row in saved} == {
        (0, 2),
        (1, 2),
        (2, 2),
    }


def test_import_replaces_changed_logs_and_reports_missing_or_ambiguous_run_ids(
    spark, tmp_path
):
    (log_dir := tmp_path / "logs").mkdir()
    for name in ("run_1.log", "run_2.log", "tier1.log", "a_3.log", "b_3.log"):
        (log_dir / name).write_text(f"old\n{name}\n")
    COMMANDS["import_files"](spark, str(tmp_path), "power_lines", [str(log_dir)])
    (log_dir / "run_1.log").write_text("new\n")
    lines_df = COMMANDS["import_files"](
        spark, str(tmp_path), "power_lines", [str(log_dir)]
    )
    assert sorted(lines_df.drop("logged_at").collect()) == [
        (1, 1, "new"),
        (2, 1, "old"),
        (2, 2, "run_2.log"),
    ]
    unmatched_files = (
        Table(spark, tmp_path / "unplaced_files" / "power_lines").read().collect()
    )
    reasons = {row.path.rpartition("/")[2]: row.reason for row in unmatched_files}
    assert reasons == {
        "tier1.log": "no_run_id",
        "a_3.log": "ambiguous",
        "b_3.log": "ambiguous",
    }


def test_order_standard_tiers_is_idempotent(spark, tmp_path):
    for _ in range(2):
        orders_df = COMMANDS["order_standard_tiers"](spark, str(tmp_path))
    assert sorted(row.n_points for row in orders_df.collect()) == [
        10_000,
        100_000,
        2_000_000,
    ]
