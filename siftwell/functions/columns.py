"""Helpers for quoting column names and treating NaN as missing."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType, NumericType


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def collection_literal(value: object, data_type: str) -> Column:
    """Build a large array or map from a single literal. ``lit`` would create one expression per entry."""
    return from_json(lit(json.dumps(value)), data_type)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise ValueError(f"The table lacks the column(s) {', '.join(missing)}")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(number, lit(None))


def missing_as_null(df: DataFrame, name: str) -> Column:
    """Return the named column, replacing NaN with null if it is floating-point."""
    return nan_to_null(named(name)) if is_floating(df, name) else named(name)


def is_floating(df: DataFrame, name: str) -> bool:
    """Check whether a column is floating-point and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)


def is_numeric(df: DataFrame, name: str) -> bool:
    """Check whether a column has a numeric type. Booleans are not numeric."""
    return isinstance(df.schema[name].dataType, NumericType)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))
