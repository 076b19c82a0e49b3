"""Normalization of a column with repeated values into a dimension table with surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from siftwell.operators.joins import lookup_join
from siftwell.operators.ordering import with_position


def build_dimension(
    df: DataFrame, column: str, key_col: str, name_col: str
) -> DataFrame:
    """Return the distinct values of ``column`` as ``name_col``, with ``key_col`` numbered from 1 in sorted order.

    Strings sort by code point, with nulls last.
    """
    distinct_df = df.select(col(column).alias(name_col)).distinct()
    return with_position(distinct_df, [asc_nulls_last(name_col)], key_col).select(
        key_col, name_col
    )


def replace_with_key(
    df: DataFrame, column: str, dimension: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Replace ``column`` with the ``key_col`` of each dimension row matching on ``name_col``; drop unmatched rows."""
    lookup_df = dimension.select(col(name_col).alias(column), key_col).dropna(
        subset=column
    )
    return lookup_join(df, lookup_df, [column]).drop(column)
