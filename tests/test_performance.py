"""Check run time estimates against exact values and on runs held out from training."""

import math
from collections import defaultdict

import numpy as np

from centroidal.operators.runtime_model import WORKLOAD_FEATURES
from centroidal.plans import performance
from tests import brute_force
from tests.support import SQL, collect_rows, run_sql, read_table_rows, write_table


def timed_runs(data_dir) -> list[dict]:
    runs = {
        row["run_id"]: row
        for row in read_table_rows(data_dir, "runs")
        if 0 < (row["wall_seconds"] or 0) < math.inf
    }
    return sorted(runs.values(), key=lambda row: (row["started_at"], row["run_id"]))


def training_and_test_runs(data_dir) -> tuple[list[dict], list[dict]]:
    runs = [
        row
        for row in timed_runs(data_dir)
        if all((row[name] or 0) > 0 for name in WORKLOAD_FEATURES)
    ]
    split_index = len(runs) - len(runs) // 5
    return runs[:split_index], runs[split_index:]


def test_run_time_percentiles(spark, any_data):
    tiers = {
        row["run_id"]: row["tier"]
        for row in collect_rows(run_sql(SQL["run_metrics"], any_data))
    }
    durations = defaultdict(list)
    for run in timed_runs(any_data):
        durations[
            run["algorithm_version"], tiers[run["run_id"]], run["threads"]
        ].append(run["wall_seconds"])
    rows = {
        tuple(row[:3]): row
        for row in performance.run_time_percentiles(spark, any_data).collect()
    }
    assert rows.keys() == durations.keys()
    assert all(
        row.n_runs == len(durations[key])
        and brute_force.quantiles_match(row, durations[key])
        for key, row in rows.items()
    )


def test_runtime_model_scores_exactly_the_latest_20_percent_of_runs(spark, any_data):
    predictions = performance.runtime_model(spark, any_data).collect()
    assert sorted(row.run_id for row in predictions) == sorted(
        row["run_id"] for row in training_and_test_runs(any_data)[1]
    )
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)


def test_runtime_model_beats_baseline_without_target_leakage(
    spark, medium_data, tmp_path
):
    train_runs, test_runs = training_and_test_runs(medium_data)
    predictions = {
        row.run_id: row.predicted_seconds
        for row in performance.runtime_model(spark, medium_data).collect()
    }
    mean_log_seconds = np.mean([math.log(row["wall_seconds"]) for row in train_runs])
    error = np.median(
        [
            abs(math.log(predictions[row["run_id"]] / row["wall_seconds"]))
            for row in test_runs
        ]
    )
    assert (
        error
        <= np.median(
            [abs(mean_log_seconds - math.log(row["wall_seconds"])) for row in test_runs]
        )
        / 4
    )

    unseen_category_run, *other_runs = [
        row | {"wall_seconds": 123.0} for row in test_runs
    ]
    write_table(tmp_path, "runs", train_runs[::2] + other_runs)
    write_table(
        tmp_path,
        "runs",
        train_runs[1::2]
        + [unseen_category_run | {"host": "new", "algorithm_version": "new"}],
        part=1,
    )
    new_predictions = {
        row.run_id: row.predicted_seconds
        for row in performance.runtime_model(spark, str(tmp_path)).collect()
    }
    assert 0 < new_predictions.pop(unseen_category_run["run_id"]) < math.inf
    assert new_predictions == {
        row["run_id"]: predictions[row["run_id"]] for row in other_runs
    }
