"""Reshape wide tables to long format, so that one grouped scan covers any number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siftwell.functions.columns import missing_as_null, named
from siftwell.runtime import literal_table


def unpivot_non_missing(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to ``(*keep, column_name, value)`` rows, dropping null and NaN values."""
    # Spark requires at least one column to unpivot, so fall back to a null placeholder.
    value_exprs = {name: missing_as_null(df, name) for name in columns} or {
        "_nothing": lit(None)
    }
    wide_df = df.select(
        *map(named, keep),
        *(expr.cast(data_type).alias(name) for name, expr in value_exprs.items()),
    )
    return wide_df.unpivot([*map(named, keep)], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def add_empty_column_stats(
    columns: Sequence[str], stats_df: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Add a row to ``stats_df`` for each column with no values, with 0 for ``counts`` and null for other stats."""
    names_df = literal_table(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(counts))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
