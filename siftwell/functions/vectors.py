"""Validation checks for embedding columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
)


def is_finite_vector(vector: Column, dims: int) -> Column:
    """Check whether a vector has exactly ``dims`` elements, all of them finite."""
    # array_contains returns null if there is no NaN but an element is null, so one check rejects both.
    is_well_formed = (size(vector) == dims) & ~array_contains(
        vector, lit(float("nan")).cast("float")
    )
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(is_well_formed & is_bounded, lit(False))


def is_finite_nonzero_vector(vector: Column, dims: int) -> Column:
    """Check whether a vector is finite and has at least one nonzero element."""
    return is_finite_vector(vector, dims) & (
        (array_min(vector) != 0) | (array_max(vector) != 0)
    )
