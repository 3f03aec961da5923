"""Column expressions on feature vectors. All of them support whole-stage code generation."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    when,
)

DEFAULT_CLUSTER_COUNT = 5


def _has_nan(vector: Column) -> Column:
    """Check whether any element is NaN; null if none is but an element is null (SQL three-valued logic)."""
    return array_contains(vector, lit(math.nan).cast("float"))


def all_finite(vector: Column) -> Column:
    """Check that a non-empty vector has no null, NaN or infinite elements. Never returns null."""
    is_finite = (
        ~_has_nan(vector)
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )
    return coalesce(is_finite, lit(False))


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly `dimensions` elements, all finite. Never returns null."""
    return (size(vector) == dimensions) & all_finite(vector)


def invalid_vector_reason(vector: Column, dimensions: int) -> Column:
    """Return the first reason the vector fails validation for clustering, or null if it is valid."""
    has_null = size(array_intersect(vector, array(lit(None).cast("float")))) > 0
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != dimensions, "wrong_length")
        .when(~all_finite(vector), when(has_null, "null_value").otherwise("not_finite"))
    )


def resolve_cluster_count(n_labels: Column, requested_k: int | None = None) -> Column:
    """Return `requested_k` if positive, falling back to the distinct label count and then to the default."""
    if requested_k is not None and requested_k > 0:
        return lit(requested_k)
    return when(n_labels > 0, n_labels).otherwise(DEFAULT_CLUSTER_COUNT).cast("int")
