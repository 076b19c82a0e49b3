"""Reconcile tables as multisets of rows, and feed runs as ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
)

from siftwell.functions.columns import named
from siftwell.operators.joins import join_groups, lookup_join
from siftwell.operators.ordering import with_position
from siftwell.runtime import materialize


def _count_overlap(
    records_df: DataFrame, by: Sequence[str], only_left_col: str, only_right_col: str
) -> DataFrame:
    """Count matched and unmatched records per group. Each input row has a ``record`` and an ``is_left`` flag."""

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0))

    counts_df = records_df.groupBy(*by, "record").agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    matched_count = least("left", "right")
    totals_df = counts_df.groupBy(*by).agg(
        sum_or_zero(matched_count).alias("in_both"),
        sum_or_zero(col("left") - matched_count).alias(only_left_col),
        sum_or_zero(col("right") - matched_count).alias(only_right_col),
    )
    return totals_df.withColumn(
        "same_rows", col(only_left_col) + col(only_right_col) == 0
    )


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one summary row: ``in_both``, ``only_left``, ``only_right``, ``same_rows``, ``same_types``, ``matches``.

    Duplicates are counted and equality is null-safe. To also compare order, add a rank column to both tables.
    If column names or types differ, values are compared as strings.
    """
    same_types = left.dtypes == right.dtypes

    def to_records(df: DataFrame, is_left: bool) -> DataFrame:
        columns = [named(name) for name in df.columns]
        record = (
            struct(*columns)
            if same_types
            else array(*(column.cast("string") for column in columns))
        )
        return df.select(record.alias("record"), lit(is_left).alias("is_left"))

    totals_df = _count_overlap(
        to_records(left, True).union(to_records(right, False)),
        [],
        "only_left",
        "only_right",
    )
    return totals_df.withColumns(
        {"same_types": lit(same_types), "matches": col("same_rows") & same_types}
    )


def compare_runs(
    df: DataFrame,
    run_col: str,
    by: Sequence[str],
    fields: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Compare each pair of consecutive runs, per group.

    Records are compared on ``fields``. Each output row has ``earlier_run``, ``later_run``,
    the group keys, ``in_both``, ``only_earlier``, ``only_later``, ``same_rows`` and ``same_order``,
    which is true if both runs have the same sequence of records when sorted by ``order_col``.
    """
    records_df = df.select(
        col(run_col).alias("run"), *by, struct(*fields).alias("record"), order_col
    )
    pair_keys = ["earlier_run", "later_run", *by]

    paired_df = lookup_join(records_df, _build_run_pairs(records_df), ["run"])
    overlap_df = materialize(
        _count_overlap(paired_df, pair_keys, "only_earlier", "only_later")
    )
    if overlap_df.filter("same_rows").isEmpty():
        return overlap_df.withColumn("same_order", lit(False))

    # Order can only match when both runs have the same records, so sort only those groups.
    matched_df = overlap_df.filter("same_rows").select(
        *pair_keys, explode(array("earlier_run", "later_run")).alias("run")
    )
    numbered_df = with_position(
        lookup_join(records_df, matched_df, ["run", *by]),
        [order_col],
        "position",
        [*pair_keys, "run"],
    )
    same_order_df = (
        numbered_df.groupBy(*pair_keys, "position", "record")
        .count()
        .groupBy(*pair_keys)
        .agg(bool_and(col("count") == 2).alias("same_order"))
    )
    return join_groups(overlap_df, same_order_df, pair_keys, "left").fillna(
        {"same_order": False}
    )


def _build_run_pairs(records_df: DataFrame) -> DataFrame:
    """Map each run to the pairs of consecutive runs it belongs to. ``is_left`` marks the earlier run."""
    runs_df = with_position(records_df.select("run").distinct(), ["run"], "position")
    earlier_df = runs_df.select(
        col("run").alias("earlier_run"), (col("position") + 1).alias("position")
    )
    pairs_df = earlier_df.join(
        runs_df.withColumnRenamed("run", "later_run"), "position"
    ).drop("position")
    exploded_df = pairs_df.withColumn("run", explode(array("earlier_run", "later_run")))
    return exploded_df.withColumn("is_left", col("run") == col("earlier_run"))
