"""Detect, drop and impute missing values. Both null and NaN count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnan,
    lit,
    struct,
)

from siftwell.functions.columns import (
    all_of,
    is_floating,
    is_numeric,
    missing_as_null,
    named,
)
from siftwell.functions.numbers import round_half_even
from siftwell.operators.ordering import top_k
from siftwell.operators.quantiles import OrderStatistics
from siftwell.operators.reshape import unpivot_non_missing
from siftwell.runtime import literal_table

# Default thresholds on a column's missing percentage. Columns between the two are imputed.
DROP_ROWS_BELOW_PCT = 5
DROP_COLUMN_ABOVE_PCT = 30


def nans_as_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return rows.select(
        *(missing_as_null(rows, name).alias(name) for name in rows.columns)
    )


def has_values(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that none of ``columns`` is missing. The null checks support predicate pushdown."""
    not_nan = (~isnan(named(name)) for name in columns if is_floating(rows, name))
    return all_of([*(named(name).isNotNull() for name in columns), *not_nan])


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return rows.filter(has_values(rows, columns))


def compute_medians(
    rows: DataFrame, columns: Sequence[str], copies: str | None = None
) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no values. All columns share the same scans.

    ``copies`` optionally names a column of frequency weights. By default each row counts once.
    """
    long_df = unpivot_non_missing(rows, columns, keep=[copies] if copies else [])
    medians = OrderStatistics(long_df, "value", ["column_name"], copies).quantiles(
        [0.5]
    )
    return {name: medians.get((name,), [None])[0] for name in columns}


def most_frequent_values(long_df: DataFrame) -> DataFrame:
    """Return ``n``, ``n_unique``, ``top_value`` (smallest on ties) and ``top_freq`` per unpivoted column."""
    return (
        long_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("n_unique"),
            F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
            F.max("count").alias("top_freq"),
        )
    )


def compute_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string (smallest on ties), or None if it has no values."""
    modes_df = most_frequent_values(unpivot_non_missing(rows, columns, "string"))
    modes = dict(modes_df.select("column_name", "top_value").collect())
    return {name: modes.get(name) for name in columns}


def fill_missing(rows: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill missing values per column. Numeric columns are cast to double to allow fractional medians."""

    def fill_column(name: str) -> Column:
        data_type = "double" if is_numeric(rows, name) else rows.schema[name].dataType
        return coalesce(
            missing_as_null(rows, name), lit(fill_values[name]).cast(data_type)
        )

    return rows.withColumns({name: fill_column(name) for name in fill_values})


def impute_median(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in each of ``columns`` with its exact median."""
    return fill_missing(rows, compute_medians(rows, columns))


def missing_counts(rows: DataFrame) -> DataFrame:
    """Compute ``(column_name, column_pos, data_type, missing_count, total_rows)`` in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).cast("long").alias("column_pos"),
            lit(data_type).alias("data_type"),
            count_if(missing_as_null(rows, name).isNull()).alias("missing_count"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    totals_df = rows.agg(
        array(*column_stats).alias("columns"), count("*").alias("total_rows")
    )
    return totals_df.select(inline("columns"), "total_rows")


def missing_report(rows: DataFrame) -> DataFrame:
    """Rank incomplete columns by descending missing percentage, with their counts and the overall total."""
    affected_df = missing_counts(rows).filter(col("missing_count") > 0)
    missing_pct = round_half_even(col("missing_count") / col("total_rows") * 100, 2)
    sort_keys = [desc("missing_pct"), "column_pos"]
    ranked_df = top_k(
        affected_df.withColumn("missing_pct", missing_pct), sort_keys, len(rows.columns)
    )
    total_missing = expr("sum(missing_count) OVER ()").alias("total_missing")
    return ranked_df.select(
        "column_name", "rnk", "missing_count", "missing_pct", total_missing
    )


@dataclass(frozen=True)
class MissingPolicyResult:
    """Result of :func:`apply_missing_policy`: the cleaned data and one decision row per column."""

    cleaned: DataFrame
    decisions: DataFrame


def apply_missing_policy(
    rows: DataFrame,
    exempt: Sequence[str] = (),
    drop_rows_below: float = DROP_ROWS_BELOW_PCT,
    drop_column_above: float = DROP_COLUMN_ABOVE_PCT,
) -> MissingPolicyResult:
    """Drop rows, impute or drop the column, based on each column's missing percentage in the input.

    Fill values are computed after dropping rows: the median for numeric columns, otherwise the mode.
    """

    def choose_action(missing_count: int, total_rows: int) -> str:
        if missing_count == 0:
            return "keep"
        if missing_count * 100 < drop_rows_below * total_rows:
            return "drop_rows"
        return (
            "drop_column"
            if missing_count * 100 > drop_column_above * total_rows
            else "impute"
        )

    column_stats = missing_counts(rows.drop(*exempt)).collect()
    missing = {row.column_name: row.missing_count for row in column_stats}
    decisions = {
        row.column_name: choose_action(row.missing_count, row.total_rows)
        for row in column_stats
    }

    def get_columns_for(action: str) -> list[str]:
        return [name for name, decision in decisions.items() if decision == action]

    filtered_df = drop_missing(rows, get_columns_for("drop_rows")).drop(
        *get_columns_for("drop_column")
    )
    medians = compute_medians(
        filtered_df,
        [name for name in get_columns_for("impute") if is_numeric(rows, name)],
    )
    modes = compute_modes(
        filtered_df, [name for name in get_columns_for("impute") if name not in medians]
    )
    fill_values = medians | modes
    fill_columns = [name for name, value in fill_values.items() if value is not None]
    row_count, *null_counts = filtered_df.agg(
        count("*"),
        *(count_if(missing_as_null(filtered_df, c).isNull()) for c in fill_columns),
    ).first()
    fill_counts = dict(zip(fill_columns, null_counts))

    report_df = literal_table(
        rows.sparkSession,
        [
            (
                name,
                missing[name],
                decision,
                row_count,
                medians.get(name),
                modes.get(name),
                fill_counts.get(name, 0),
            )
            for name, decision in decisions.items()
        ],
        "column_name string, missing_count long, decision string, rows_kept long, "
        "fill_number double, fill_text string, cells_filled long",
    )
    return MissingPolicyResult(fill_missing(filtered_df, fill_values), report_df)
