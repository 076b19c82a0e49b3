"""Exact order statistics and quantiles without sorting or collecting the values.

Spark's ``percentile`` and ``median`` hold all of a group's distinct values in one task. This module
instead builds a histogram of narrow value ranges. The counts identify the range containing a target
rank, and each further scan subdivides only that range until it holds a single value. Most columns
take two scans and none takes more than six, regardless of row count.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    signum,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from siftwell.functions.columns import missing_as_null
from siftwell.operators.joins import join_groups
from siftwell.operators.ordering import SortedSlices
from siftwell.runtime import literal_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

RANGES_PER_DOUBLING = 128
PARTS_PER_RANGE = 4096
MAX_COLLECTED_RANGES = 2_000_000

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

Group = tuple
Number = int | float


class TooManyGroupsError(ValueError):
    """Raised when the per-group histograms are too large to collect to the driver."""


class _Range(NamedTuple):
    low: Number
    high: Number
    size: int


class OrderStatistics:
    """Finds the values at given ranks of a numeric column, for a moderate number of groups.

    Null and NaN are ignored. Each group is keyed by the tuple of its ``by`` values. For
    pre-aggregated input, ``copies`` names the column of frequency weights.
    """

    def __init__(
        self,
        rows: DataFrame,
        value_col: str,
        by: Sequence[str] = (),
        copies: str | None = None,
    ):
        self._by = list(by)
        weight = col(copies) if copies else lit(1)
        values_df = rows.select(
            *by,
            missing_as_null(rows, value_col).alias("_value"),
            weight.alias("_copies"),
        )
        self._values = values_df.filter("_value IS NOT NULL")
        log_bucket = expr(f"rint(log2(abs(double(_value))) * {RANGES_PER_DOUBLING})")
        self._ranges = self._count_ranges(self._values, signum("_value"), log_bucket)
        self.counts = {
            group: sum(r.size for r in ranges) for group, ranges in self._ranges.items()
        }

    def at(
        self, ranks: Mapping[Group, Collection[int]]
    ) -> dict[Group, dict[int, Number]]:
        """Return the value at each requested rank of each group. Ranks are zero-based and ascending."""
        while True:
            values = {group: {} for group in ranks}
            ranges_to_split = set()
            for group, target_ranks in ranks.items():
                ranges = self._ranges[group]
                start_ranks = list(accumulate((r.size for r in ranges), initial=0))
                for rank in target_ranks:
                    index = bisect_right(start_ranks, rank) - 1
                    target_range = ranges[index]
                    if (
                        target_range.low == target_range.high
                        or rank == start_ranks[index]
                    ):
                        values[group][rank] = target_range.low
                    elif rank == start_ranks[index + 1] - 1:
                        values[group][rank] = target_range.high
                    else:
                        ranges_to_split.add((group, target_range))
            if not ranges_to_split:
                return values
            self._divide(ranges_to_split)

    def quantiles(self, probabilities: Collection[float]) -> dict[Group, list[float]]:
        """Return each group's quantiles, linearly interpolated at position ``p * (n - 1)``."""
        positions = {
            group: [p * (n - 1) for p in probabilities]
            for group, n in self.counts.items()
        }
        values = self.at(
            {
                group: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for group, ranks in positions.items()
            }
        )
        return {
            group: [_interpolate(values[group], rank) for rank in ranks]
            for group, ranks in positions.items()
        }

    def _divide(self, ranges_to_split: set[tuple[Group, _Range]]) -> None:
        *key_fields, value_field, _ = self._values.schema.fields
        bound_fields = [
            StructField(name, value_field.dataType) for name in ("_low", "_high")
        ]
        schema = StructType(
            [*key_fields, *bound_fields, StructField("_size", LongType())]
        )
        ranges_df = literal_table(
            self._values.sparkSession,
            [(*group, *r) for group, r in ranges_to_split],
            schema,
        )

        value = col("_value")
        low = col("_low")
        high = col("_high")
        # No range spans zero, so the sign provides a join key even without grouping columns.
        in_range_df = join_groups(
            self._values.withColumn("_sign", signum(value)),
            broadcast(ranges_df.withColumn("_sign", signum(low))),
            [*self._by, "_sign"],
        ).filter(value.between(low, high))
        subrange_id = floor((value - low) / (high - low) * PARTS_PER_RANGE)
        exact_value_key = when(col("_size") <= PARTS_PER_RANGE, value)

        for group, subranges in self._count_ranges(
            in_range_df, low, subrange_id, exact_value_key
        ).items():
            unchanged_ranges = [
                r for r in self._ranges[group] if (group, r) not in ranges_to_split
            ]
            self._ranges[group] = sorted(unchanged_ranges + subranges)

    def _count_ranges(
        self, values_df: DataFrame, *range_keys: Column
    ) -> dict[Group, list[_Range]]:
        range_counts = (
            values_df.groupBy(*self._by, *range_keys)
            .agg(
                F.min("_value").alias("_min"),
                F.max("_value").alias("_max"),
                F.sum("_copies").alias("_n"),
            )
            .select(*self._by, "_min", "_max", "_n")
            .take(MAX_COLLECTED_RANGES + 1)
        )
        if len(range_counts) > MAX_COLLECTED_RANGES:
            raise TooManyGroupsError(
                f"Too many groups of {self._by}; use quantile_table"
            )
        ranges_by_group = defaultdict(list)
        for *group, low, high, size in range_counts:
            ranges_by_group[tuple(group)].append(_Range(low, high, size))
        return {group: sorted(ranges) for group, ranges in ranges_by_group.items()}


def _interpolate(values: Mapping[int, Number], position: float) -> float:
    lower = float(values[math.floor(position)])
    upper = float(values[math.ceil(position)])
    weight = position % 1
    return lower if lower == upper else lower * (1 - weight) + upper * weight


def quantile_table(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles, with one row per group that has values and one column per entry of ``quantiles``.

    Supports any number of groups, falling back to a sort if there are too many for :class:`OrderStatistics`.
    """
    try:
        results = OrderStatistics(rows, value_col, by).quantiles(quantiles.values())
    except TooManyGroupsError:
        return _quantiles_by_sorting(rows, value_col, by, quantiles)
    schema = StructType(
        [
            *(rows.schema[key] for key in by),
            *(StructField(q, DoubleType()) for q in quantiles),
        ]
    )
    return literal_table(
        rows.sparkSession,
        [(*group, *values) for group, values in results.items()],
        schema,
    )


def _quantiles_by_sorting(
    rows: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    counts_df = (
        rows.groupBy(
            *by, missing_as_null(rows, value_col).cast("double").alias("_value")
        )
        .agg(count("*").alias("_copies"))
        .dropna(subset="_value")
    )
    cumulative = SortedSlices.of(counts_df, ["_value"], by).with_running_totals(
        {"_seen": col("_copies")}
    )

    def quantile(probability: float) -> Column:
        position = (col("_seen_total") - 1) * float(probability)
        lower = F.min(when(col("_seen") > floor(position), col("_value")))
        upper = F.min(when(col("_seen") > ceil(position), col("_value")))
        weight = F.max(position % 1)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return (
        cumulative.result()
        .groupBy(*by)
        .agg(*(quantile(p).alias(name) for name, p in quantiles.items()))
    )


def approximate_quartiles(value: Column) -> list[Column]:
    """Return aggregate expressions that estimate ``q1``, ``median`` and ``q3`` from one sketch in a single scan."""
    estimates = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
    return [estimates[position].alias(name) for position, name in enumerate(QUARTILES)]


def with_buckets(
    rows: DataFrame, bands: Mapping[str, tuple[Column, Collection[float]]]
) -> DataFrame:
    """Add a bucket index column per ``(value, cuts)`` pair: the number of distinct cut points below the value.

    Missing values are assigned to an extra bucket after the last one.
    """
    inputs = {
        f"_value_{name}": coalesce(value, lit(math.nan))
        for name, (value, _) in bands.items()
    }
    # Buckets include their lower edge, so place each edge just above its cut point. Bucketizer needs at least one.
    edges = [
        {math.nextafter(cut, math.inf) for cut in cuts} or {sys.float_info.max}
        for _, cuts in bands.values()
    ]
    splits = [sorted({-math.inf, *inner_edges, math.inf}) for inner_edges in edges]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(inputs),
        outputCols=list(bands),
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(rows.withColumns(inputs)).drop(*inputs)
    return bucketed_df.withColumns({name: col(name).cast("int") for name in bands})
