"""Per-group box plot statistics and outlier detection using interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, greatest, least, when

from siftwell.operators.joins import lookup_join
from siftwell.operators.missing import drop_missing
from siftwell.operators.quantiles import (
    QUARTILES,
    approximate_quartiles,
    quantile_table,
)
from siftwell.operators.reshape import add_empty_column_stats, unpivot_non_missing

IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ("n", "q1", "q3", "lower_fence", "upper_fence", "outliers")


def box_stats(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    exact: bool = True,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute ``n``, quartiles, fences, whiskers and the ``outliers`` count for each group that has values.

    Outliers lie strictly outside the fences. Each whisker ends at the most extreme value within its
    fence, but never inside the box. If ``exact`` is False, the quartiles are approximate; the other
    columns are still exact with respect to the reported quartiles.
    """
    values_df = drop_missing(rows, [value_col]).select(
        *by, col(value_col).cast("double").alias("_value")
    )
    value = col("_value")
    if exact:
        quartiles_df = quantile_table(values_df, "_value", by)
    else:
        quartiles_df = values_df.groupBy(*by).agg(*approximate_quartiles(value))

    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences_df = quartiles_df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    return (
        lookup_join(values_df, fences_df, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            *(
                first(name).alias(name)
                for name in (*QUARTILES, "lower_fence", "upper_fence")
            ),
            least(F.min(when(is_inlier, value)), first("q1")).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), first("q3")).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def count_outliers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact IQR fences and the outlier count for each of ``columns``, including those with no values."""
    stats_df = box_stats(unpivot_non_missing(rows, columns), "value", ["column_name"])
    return add_empty_column_stats(
        columns,
        stats_df.select("column_name", *FENCE_COLUMNS),
        counts=["n", "outliers"],
    )
