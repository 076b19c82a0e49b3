"""Aggregations for histograms, pair plots, kernel density estimates and standardization reports."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from siftwell.functions.columns import missing_as_null
from siftwell.functions.numbers import (
    DEFAULT_BINS,
    bin_lower_edge,
    bin_index,
    bin_range,
    round_half_even,
    has_multiple_values,
)
from siftwell.operators.joins import lookup_join
from siftwell.operators.reshape import add_empty_column_stats, unpivot_non_missing

DENSITY_POINTS = 200
# In bandwidths: how far the grid extends past the data, and the distance at which a kernel underflows to exactly 0.
DENSITY_MARGIN = 3
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-12


def _aggregate_per_column(long_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate long-format data by column name, with a broadcast hint since the schema bounds the row count."""
    return broadcast(long_df.groupBy("column_name").agg(*aggregates))


def histogram(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return ``(column_name, bin_no, bin_low, bin_high, n)`` for equal-width bins, including empty ones."""
    long_df = unpivot_non_missing(rows, columns)
    value = col("value")
    span = col("span")
    bin_no = col("bin_no")
    bin_ranges = _aggregate_per_column(long_df, bin_range(value).alias("span"))
    counts = (
        long_df.join(bin_ranges, "column_name")
        .groupBy("column_name", bin_index(value, span, bins).alias("bin_no"))
        .agg(count("*").alias("n"))
    )
    all_bins = bin_ranges.withColumn(
        "bin_no", explode(sequence(lit(0).cast("long"), lit(bins - 1)))
    )
    return all_bins.join(broadcast(counts), ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        bin_lower_edge(bin_no, span, bins).alias("bin_low"),
        bin_lower_edge(bin_no + 1, span, bins).alias("bin_high"),
        coalesce("n", lit(0)).alias("n"),
    )


def pair_density(
    rows: DataFrame, columns: Sequence[str], by: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return 2D histogram counts for each pair of ``columns`` and each non-null value of ``by``.

    All groups share the same bins, which cover the value range of the whole input.
    """
    values = {name: missing_as_null(rows, name).cast("double") for name in columns}
    bin_ranges = rows.agg(array(*map(bin_range, values.values()))).scalar()
    binned_df = rows.dropna(subset=by).select(
        by,
        array(
            *(
                bin_index(value, bin_ranges[i], bins)
                for i, value in enumerate(values.values())
            )
        ).alias("_bins"),
    )
    pairs = [
        struct(
            lit(x).alias("col_x"),
            lit(y).alias("col_y"),
            col("_bins")[i].alias("bin_x"),
            col("_bins")[j].alias("bin_y"),
        )
        for (i, x), (j, y) in combinations(enumerate(columns), 2)
    ]
    bin_pairs = binned_df.select(by, inline(array(*pairs))).dropna()
    return bin_pairs.groupBy("col_x", "col_y", by, "bin_x", "bin_y").agg(
        count("*").alias("n")
    )


def kernel_density(
    rows: DataFrame, columns: Sequence[str], by: str, points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE per column and non-null value of ``by``, scaled by the group's share of the values.

    Bandwidths follow Scott's rule, and constant groups are omitted. Duplicate values are aggregated
    first, and each distinct value contributes only to the grid points within its kernel cutoff.
    """
    group_cols = ["column_name", by]
    long_df = unpivot_non_missing(rows.dropna(subset=by), columns, keep=[by])
    value, bandwidth, start, step = map(col, ("value", "bandwidth", "start", "step"))

    group_stats = long_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (stddev_samp(value) * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    grids = (
        group_stats.join(
            _aggregate_per_column(group_stats, F.sum("n").alias("all_groups")),
            "column_name",
        )
        .filter(col("lowest") < col("highest"))
        .withColumn("start", col("lowest") - DENSITY_MARGIN * bandwidth)
        .withColumn(
            "step", (col("highest") + DENSITY_MARGIN * bandwidth - start) / (points - 1)
        )
    )

    # The minimum value is evaluated at every grid point, so that points in wide gaps still get a row.
    first_point = greatest(
        floor((value - KERNEL_CUTOFF * bandwidth - start) / step), lit(0)
    )
    last_point = when(
        value > col("lowest"), ceil((value + KERNEL_CUTOFF * bandwidth - start) / step)
    )
    point_indices = sequence(first_point, least(last_point, lit(points - 1)))
    x = start + col("point_no") * step
    offset = (x - value) / bandwidth
    kernel = exp(-0.5 * offset * offset) / (bandwidth * math.sqrt(2 * math.pi))
    density = F.sum(col("count") * kernel / col("all_groups"))
    return (
        lookup_join(long_df.groupBy(*group_cols, "value").count(), grids, group_cols)
        .withColumn("point_no", explode(point_indices))
        .groupBy(*group_cols, "point_no")
        .agg(
            first(x).alias("x"),
            when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def scaling_aggregates(value: Column) -> list[Column]:
    """Return the ``center`` and ``scale`` aggregates for z-scores: the mean and population standard deviation.

    A constant column is centered on its value with a scale of 1, so its z-scores are exactly 0.
    """
    return [
        when(has_multiple_values(value), avg(value))
        .otherwise(F.min(value))
        .alias("center"),
        when(has_multiple_values(value), stddev_pop(value))
        .otherwise(1.0)
        .alias("scale"),
    ]


def standardization_report(
    rows: DataFrame, columns: Sequence[str], digits: int = 4
) -> DataFrame:
    """Return each column's mean and sample standard deviation before and after standardization."""
    long_df = unpivot_non_missing(rows, columns)
    value = col("value")
    z_score = (value - col("center")) / col("scale")
    moments = {
        "mean_before": avg(value),
        "std_before": stddev_samp(value),
        "mean_after": avg(z_score),
        "std_after": stddev_samp(z_score),
    }
    # Adding zero turns a rounded -0.0 into 0.0.
    rounded = [
        (round_half_even(moment, digits) + 0.0).alias(name)
        for name, moment in moments.items()
    ]
    joined_df = long_df.join(
        _aggregate_per_column(long_df, *scaling_aggregates(value)), "column_name"
    )
    return add_empty_column_stats(
        columns,
        joined_df.groupBy("column_name").agg(count("*").alias("n"), *rounded),
        ["n"],
    )


def standardized_histogram(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return :func:`histogram` with the bin edges also as z-scores, since standardization changes only the axis."""
    scales = _aggregate_per_column(
        unpivot_non_missing(rows, columns), *scaling_aggregates(col("value"))
    )
    z_edges = {
        f"z_{edge}": (col(f"bin_{edge}") - col("center")) / col("scale")
        for edge in ("low", "high")
    }
    return (
        histogram(rows, columns, bins)
        .join(scales, "column_name")
        .withColumns(z_edges)
        .drop("center", "scale")
    )
