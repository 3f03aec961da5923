"""Classify document quality with boosted trees trained on text statistics from labelled documents.

Scores depend only on the text. The model is a few kilobytes and is serialised in the task closure, so
scoring and filtering take one scan without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from centroidal.llm.batches import list_array, map_texts
from centroidal.llm.boosted_trees import BoostingParams, Forest, fit_forest
from centroidal.llm.corpus import sanitized_text
from centroidal.llm.text_statistics import STATISTICS, compute_text_statistics
from centroidal.operators.relational import broadcast_if_small
from centroidal.sources.paths import Scratch

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.7


def _compute_feature_vectors(texts: pa.Array) -> pa.Array:
    return list_array(
        np.arange(len(texts) + 1) * len(STATISTICS),
        compute_text_statistics(texts).ravel(),
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most `max_rows` documents sampled by hash, using `labels` (`doc_id` and a 0 or 1 `label`).

    Labels that are neither 0 nor 1, have a null id or match no document are ignored. Multiple labels for a
    document are averaged, and duplicate documents count once. If no training examples remain, the model
    gives every text a score of 1.
    """
    sample_order = (xxhash64("doc_id"), "doc_id")
    label = col("label").try_cast("double")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, row_bytes=24, rows=max_rows), "doc_id"
    )
    features = map_texts(_compute_feature_vectors, sanitized_text(), "array<float>")
    with Scratch() as scratch:
        feature_rows = scratch.write(
            labelled_docs.select("doc_id", "label", features.alias("values"))
        )
        examples = (
            feature_rows.distinct()
            .orderBy(*sample_order, "values")
            .limit(max_rows)
            .toArrow()
        )
    feature_matrix = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(feature_matrix, examples["label"].to_numpy(), params)


def quality_score(forest: Forest) -> Column:
    """Return the predicted probability of label 1 for the `text` column. Null text is scored as empty text."""
    return map_texts(
        lambda texts: pa.array(forest.predict(compute_text_statistics(texts))),
        sanitized_text(),
        "double",
    )


def filter_by_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a quality score of at least `threshold`. Rows with identical text are all kept or all dropped."""
    return docs.filter(quality_score(forest) >= threshold)
