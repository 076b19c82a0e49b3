"""Ranks, row numbers and running totals that avoid moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from siftwell.functions.columns import missing_as_null
from siftwell.operators.joins import join_groups
from siftwell.runtime import broadcast_if_small, literal_table, materialize

Order = Sequence[Column | str]


def sort_order(df: DataFrame, **directions: Literal["asc", "desc"]) -> list[Column]:
    """Build one sort key per keyword argument, treating null and NaN as equal and sorting them last."""
    sort_functions = {"asc": asc_nulls_last, "desc": desc_nulls_last}
    return [
        sort_functions[direction](missing_as_null(df, name))
        for name, direction in directions.items()
    ]


def top_k(df: DataFrame, order: Order, k: int, rank_col: str = "rnk") -> DataFrame:
    """Return the first ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank_col: str = "rnk"
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Below ``windowGroupLimitThreshold``, Spark also applies the limit before the shuffle, so a skewed
    group costs at most ``n`` rows per task. For larger ``n``, rows are ranked with :class:`SortedSlices`.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = with_position(df, order, rank_col, by)
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest values in ``version_cols``."""
    newest_first = [desc(name) for name in version_cols]
    return top_n_per_group(df, keys, newest_first, 1, "_age").drop("_age")


def with_position(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, within each ``by`` group or globally if ``by`` is empty."""
    return SortedSlices.of(df, order, by).with_position(name).result()


@dataclass(frozen=True)
class SortedSlices:
    """A DataFrame sorted once into range partitions (slices) of similar size, regardless of group skew.

    Window functions are evaluated within each slice, then adjusted using the group's other slices.
    Only one summary row per slice and group is needed for that adjustment.
    """

    rows: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, order: Order, by: Sequence[str] = ()) -> SortedSlices:
        """Sort by ``by``, then ``order``, and materialize to keep the sampled partition boundaries stable."""
        sorted_df = (
            # Break ties by source partition id so that rows with equal keys can be split across slices.
            df.withColumn("_origin", spark_partition_id())
            .orderBy(*by, *order, "_origin")
            .drop("_origin")
            .withColumns(
                {
                    "_slice": spark_partition_id(),
                    "_serial": monotonically_increasing_id(),
                }
            )
        )
        return cls(materialize(sorted_df), tuple(by))

    def with_position(self, name: str) -> SortedSlices:
        """Add row numbers within each group. ``_serial`` is consecutive per slice, so rows are not re-sorted."""
        sizes_df = self._summaries(
            count("*").alias("_size"), F.min("_serial").alias("_first")
        )
        if self.by:
            offset = F.sum("_size").over(self._across()) - col("_size") - col("_first")
            offsets_df = broadcast_if_small(
                sizes_df.select(*self._keys, offset.alias("_shift"))
            )
        else:
            slices = sorted(sizes_df.collect())
            starts = accumulate((size for _, size, _ in slices), initial=0)
            offsets = [
                (slice_id, start - first_serial)
                for (slice_id, _, first_serial), start in zip(slices, starts)
            ]
            offsets_df = broadcast(
                literal_table(sizes_df.sparkSession, offsets, "_slice int, _shift long")
            )
        row_number = col("_serial") + col("_shift") + 1
        return replace(
            self,
            rows=join_groups(self.rows, offsets_df, self._keys)
            .withColumn(name, row_number)
            .drop("_shift"),
        )

    def with_running_totals(self, amounts: Mapping[str, Column]) -> SortedSlices:
        """Add each amount's running total, including the current row, and its group total as ``<name>_total``."""
        sums_df = self._summaries(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        group_window = self._across().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets_df = sums_df.select(
            *self._keys,
            *(
                (F.sum(name).over(self._across()) - col(name)).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
        running_totals = {
            name: col(f"_before_{name}") + F.sum(amount).over(self._within())
            for name, amount in amounts.items()
        }
        result_df = (
            self._join(offsets_df)
            .withColumns(running_totals)
            .drop(*(f"_before_{name}" for name in amounts))
        )
        return replace(self, rows=result_df)

    def with_neighbours(
        self, value: Column, lag_col: str, lead_col: str
    ) -> SortedSlices:
        """Add the lag and lead of ``value``, which must be non-null. Each is null past the group's boundary."""
        boundaries_df = self._summaries(
            min_by(value, "_serial").alias("_first"),
            max_by(value, "_serial").alias("_last"),
        )
        adjacent_df = boundaries_df.select(
            *self._keys,
            lag("_last").over(self._across()).alias(lag_col),
            lead("_first").over(self._across()).alias(lead_col),
        )
        neighbours = {
            lag_col: coalesce(lag(value).over(self._within()), lag_col),
            lead_col: coalesce(lead(value).over(self._within()), lead_col),
        }
        return replace(self, rows=self._join(adjacent_df).withColumns(neighbours))

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal ones."""
        return self.rows.drop("_slice", "_serial")

    @property
    def _keys(self) -> tuple[str, ...]:
        return (*self.by, "_slice")

    def _summaries(self, *aggregates: Column) -> DataFrame:
        return self.rows.groupBy(*self._keys).agg(*aggregates)

    def _join(self, summary_df: DataFrame) -> DataFrame:
        return join_groups(self.rows, broadcast_if_small(summary_df), self._keys)

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_serial")

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy("_slice")
