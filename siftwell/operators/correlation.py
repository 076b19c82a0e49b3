"""Pearson correlations over pairwise complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from siftwell.functions.columns import missing_as_null
from siftwell.functions.numbers import has_multiple_values
from siftwell.operators.ordering import top_k


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_a, col_b, n, r)`` for every ordered pair of columns; ``r`` is null if either is constant.

    The upper triangle is computed in a single scan and then mirrored.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values_df = rows.select(
        array(*(missing_as_null(rows, name).cast("double") for name in columns)).alias(
            "numbers"
        )
    )
    # A null row does not affect the statistics, but gives every pair a result when the input is empty.
    values_df = values_df.union(rows.sparkSession.sql("SELECT NULL"))
    stack_args = ", ".join(f"{a}, {b}, numbers[{a}], numbers[{b}]" for a, b in pairs)

    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped_r = when((col("a") == col("b")) | (F.abs(r) > 1), signum(r)).otherwise(r)
    upper_triangle = (
        values_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (a, b, x, y)")
        .groupBy("a", "b")
        .agg(
            count(x).alias("n"),
            when(has_multiple_values(x) & has_multiple_values(y), clamped_r).alias("r"),
        )
    )
    names = lit(list(columns))
    mirrored_pairs = (
        struct(get(names, a).alias("col_a"), get(names, b).alias("col_b"))
        for a, b in ("ab", "ba")
    )
    return upper_triangle.select(
        inline(array_distinct(array(*mirrored_pairs))), "n", "r"
    )


def strongest_correlations(
    matrix: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` pairs by absolute ``r``, preserving its sign. Ties are broken by ``columns`` order."""
    pos_a, pos_b = (
        array_position(lit(list(columns)), col(name)) for name in ("col_a", "col_b")
    )
    valid_pairs = matrix.filter(pos_a < pos_b).dropna(subset="r")
    return top_k(valid_pairs, [F.abs("r").desc(), pos_a, pos_b], k).select(
        "rnk", "col_a", "col_b", "r"
    )
