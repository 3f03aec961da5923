import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from centroidal.llm.boosted_trees import BoostingParams, fit_forest
from centroidal.llm.quality import filter_by_quality, quality_score, train_classifier
from centroidal.llm.queries import quality_scores
from centroidal.llm.text_statistics import STATISTICS, compute_text_statistics
from centroidal.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents_frame,
    sorted_rows,
    make_prose,
    with_clashing_values,
)

LABELS = "doc_id bigint, label int"

# Synthetic training data: even ids are prose and odd ids are spam.
EXAMPLES = [
    (i, "BUY!!! NOW$$$ " * (20 + i) if i % 2 else make_prose(i, 3 + i % 9))
    for i in range(100, 180)
]
EXAMPLE_LABELS = [(i, 1 - i % 2) for i, _ in EXAMPLES]


def test_text_statistics_match_known_values():
    rows = compute_text_statistics(pa.array(["", "Go go GO 12 |", "x"]))
    assert not rows[0].any()
    expected = {
        "upper_share": 3 / 13,
        "symbol_share": 1 / 13,
        "n_words": 5,
        "mean_word_bytes": 9 / 5,
        "letter_end_share": 3 / 5,
        "stutter_share": 2 / 5,
        "top_word_share": 3 / 5,
        "distinct_pair_share": 3 / 5,
        "distinct_triple_share": 3 / 5,
    }
    assert {
        name: rows[1][STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    assert np.array_equal(
        compute_text_statistics(texts),
        [compute_text_statistics(texts[i : i + 1])[0] for i in range(len(texts))],
    )


def test_forest_matches_exact_greedy_boosting():
    rng = np.random.default_rng(1)
    params = BoostingParams(trees=5, depth=3)
    features = rng.integers(0, 8, (300, 3)).astype(np.float32)
    labels = (features[:, 0] * features[:, 1] + rng.normal(0, 6, 300) > 12).astype(
        float
    )
    margins = np.full(300, np.log((labels.sum() + 0.25) / (300.25 - labels.sum())))

    def score_node(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2)

    def grow_tree(mask: np.ndarray, depth: int) -> None:
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in range(8)
        ]
        splits = [
            split
            for split in splits
            if depth and min(map(sum, split)) >= params.min_leaf_rows
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) - score_node(mask) <= params.min_gain:
            margins[mask] -= (
                params.learning_rate
                * gradient[mask].sum()
                / (hessian[mask].sum() + params.l2)
            )
            return
        for child_mask in best_split:
            grow_tree(child_mask, depth - 1)

    for _ in range(params.trees):
        predicted = 1 / (1 + np.exp(-margins))
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        grow_tree(np.ones(300, bool), params.depth)
    assert fit_forest(features, labels, params).predict(features) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.2)).astype(float)
    forest = fit_forest(
        features[:3000], labels[:3000], BoostingParams(trees=30, depth=3)
    )
    assert np.mean((forest.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.96

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.bias + sum(traverse_tree(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert forest.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_training_is_unaffected_by_dirty_labels_and_partitioning(spark):
    expected_forest = train_classifier(
        documents_frame(spark, EXAMPLES, 1),
        create_local_dataframe(spark, EXAMPLE_LABELS, LABELS),
        max_rows=50,
    )
    dirty_labels = [
        *EXAMPLE_LABELS * 2,
        (100, None),
        (None, 1),
        *((i, 0) for i in range(900, 990)),
    ]
    dirty_docs = documents_frame(spark, EXAMPLES * 2 + EDGE_CASE_ROWS, 5)
    actual_forest = train_classifier(
        dirty_docs, create_local_dataframe(spark, dirty_labels, LABELS), max_rows=50
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(expected_forest, actual_forest)
    )


def test_filter_keeps_prose_preserves_columns_and_scores_edge_cases(spark):
    forest = train_classifier(
        documents_frame(spark, EXAMPLES),
        create_local_dataframe(spark, EXAMPLE_LABELS, LABELS),
    )
    prose_rows = EDGE_CASE_ROWS[6:11] + EDGE_CASE_ROWS[12:]
    assert sorted_rows(
        filter_by_quality(
            documents_frame(spark, [*prose_rows, (50, "WIN!!! BIG### " * 9)]), forest
        )
    ) == with_clashing_values(prose_rows)
    scores = dict(
        documents_frame(spark, EDGE_CASE_ROWS)
        .select("text", quality_score(forest))
        .collect()
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert filter_by_quality(documents_frame(spark, []), forest).count() == 0


def test_filter_keeps_all_rows_when_training_set_is_empty(spark):
    forest = train_classifier(
        documents_frame(spark, []),
        create_local_dataframe(spark, EXAMPLE_LABELS, LABELS),
    )
    assert filter_by_quality(
        documents_frame(spark, EDGE_CASE_ROWS), forest
    ).count() == len(EDGE_CASE_ROWS)


def test_held_out_recall_meets_thresholds_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores = quality_scores(spark, medium_data)
    assert scores.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    labelled_scores = scores.filter("held_out").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    recalls = labelled_scores.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert dict(recalls.collect())[1] > 0.93 and dict(recalls.collect())[0] > 0.6

    labels = pq.read_table(f"{medium_data}/labels.parquet")
    held_out_ids = [row.doc_id for row in labelled_scores.collect()]
    pq.write_table(
        labels.filter(~pc.field("doc_id").isin(held_out_ids)),
        tmp_path / "labels.parquet",
    )
    texts = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert sorted_rows(quality_scores(spark, str(tmp_path))) == sorted_rows(scores)


def test_non_binary_labels_are_ignored(spark):
    docs = documents_frame(spark, EXAMPLES)
    invalid_labels = [(doc_id, [7, -1][doc_id % 2]) for doc_id, _ in EXAMPLES]
    expected_forest, actual_forest = (
        train_classifier(
            docs, create_local_dataframe(spark, EXAMPLE_LABELS + extra_labels, LABELS)
        )
        for extra_labels in ([], invalid_labels)
    )
    statistics = compute_text_statistics(pa.array([text for _, text in EXAMPLES]))
    assert np.array_equal(
        actual_forest.predict(statistics), expected_forest.predict(statistics)
    )
