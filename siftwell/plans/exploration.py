"""Exploratory analysis of passenger data: snapshot, profile, clean and compute chart data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, lit, when

from siftwell.operators import correlation, distributions, missing, outliers, summaries
from siftwell.operators.ordering import top_k
from siftwell.operators.reshape import unpivot_non_missing, union_all
from siftwell.sources.csv_files import write_csv
from siftwell.sources.tables import write_reports, write_table

MEASURE_COLUMNS = ("age", "fare")
PLOT_COLUMNS = ("age", "fare", "pclass")
CORRELATION_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")


def first_rows(passengers: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` passengers in input order."""
    return top_k(missing.nans_as_nulls(passengers), ["row_id"], n, "row_pos")


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Drop the few rows missing ``embarked`` and the mostly null ``deck`` column, then median-impute ``age``.

    For exploration only: the median includes test rows, so modelling on the result would cause data leakage.
    """
    filtered_df = missing.drop_missing(passengers, ["embarked"]).drop("deck")
    return missing.impute_median(missing.nans_as_nulls(filtered_df), ["age"])


def survival_rates(cleaned: DataFrame) -> DataFrame:
    """Compute survival rates by sex, by class and by both."""
    return summaries.group_rates(
        cleaned, "survived", "sex", "pclass"
    ).withColumnRenamed("positives", "survivors")


def boxes_by_outcome(cleaned: DataFrame) -> DataFrame:
    """Compute box plot statistics of age and fare for the ``all``, ``died`` and ``survived`` groups."""
    outcome = when(col("survived") == 0, "died").when(col("survived") == 1, "survived")
    exploded_df = cleaned.withColumn(
        "outcome", explode(array(lit("all"), outcome))
    ).dropna(subset="outcome")
    long_df = unpivot_non_missing(exploded_df, MEASURE_COLUMNS, keep=["outcome"])
    return outliers.box_stats(long_df, "value", ["column_name", "outcome"]).drop(
        "lower_fence", "upper_fence"
    )


def _nullify_invalid_labels(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn(
        "survived", when(col("survived").isin(0, 1), col("survived"))
    )


def pairs_by_outcome(cleaned: DataFrame) -> DataFrame:
    """Compute bin counts per outcome for the scatter panels of a pair plot."""
    return distributions.pair_density(
        _nullify_invalid_labels(cleaned), PLOT_COLUMNS, "survived"
    )


def densities_by_outcome(cleaned: DataFrame) -> DataFrame:
    """Compute a kernel density estimate per column and outcome for the diagonal of a pair plot."""
    return distributions.kernel_density(
        _nullify_invalid_labels(cleaned), PLOT_COLUMNS, "survived"
    )


@dataclass(frozen=True)
class ExplorationResult:
    """Stored reports keyed by name, and the key findings as ``(measure, subject, amount)`` rows."""

    reports: dict[str, DataFrame]
    findings: DataFrame


def explore_passengers(passengers: DataFrame, folder: str) -> ExplorationResult:
    """Run the full analysis, overwriting ``snapshot``, ``reports`` and ``findings`` in ``folder``."""
    write_csv(passengers, f"{folder}/snapshot")
    # Not cached: cleaning is a cheap filter and fill, and column pruning limits what each report reads.
    cleaned = clean_passengers(passengers)
    builders = {
        "description": partial(summaries.describe, passengers.drop("row_id")),
        "boxes": partial(boxes_by_outcome, cleaned),
        "outliers": partial(outliers.count_outliers, cleaned, MEASURE_COLUMNS),
        "densities": partial(densities_by_outcome, cleaned),
        "fare_centres": partial(summaries.central_tendency, cleaned, "fare"),
        "histograms": partial(
            distributions.standardized_histogram, cleaned, MEASURE_COLUMNS
        ),
        "pairs": partial(pairs_by_outcome, cleaned),
        "standardization": partial(
            distributions.standardization_report, cleaned, MEASURE_COLUMNS
        ),
        "correlations": partial(
            correlation.correlation_matrix, cleaned, CORRELATION_COLUMNS
        ),
        "survival_rates": partial(survival_rates, cleaned),
        "first_rows": partial(first_rows, passengers),
        "raw_info": partial(summaries.table_info, passengers),
        "missing": partial(missing.missing_report, passengers),
        "clean_shape": partial(_summarize_shape, cleaned),
    }
    reports = write_reports(passengers.sparkSession, builders, f"{folder}/reports")
    top_correlations = correlation.strongest_correlations(
        reports["correlations"], CORRELATION_COLUMNS
    )
    reports["top_correlations"] = write_table(
        top_correlations, f"{folder}/reports/top_correlations"
    )
    return ExplorationResult(
        reports, write_table(_build_findings(reports), f"{folder}/findings")
    )


def _summarize_shape(rows: DataFrame) -> DataFrame:
    return missing.missing_counts(rows).agg(
        F.max("total_rows").alias("total_rows"),
        count("*").alias("total_columns"),
        F.sum("missing_count").alias("missing_cells"),
    )


def _build_findings(reports: dict[str, DataFrame]) -> DataFrame:
    def select_finding(
        report: DataFrame, measure: str, subject: Column | str, amount_col: str
    ) -> DataFrame:
        selected_df = report.select(
            lit(measure), subject, col(amount_col).cast("double")
        )
        return selected_df.toDF("measure", "subject", "amount")

    return union_all(
        [
            select_finding(
                reports["raw_info"].filter("column_pos = 1"),
                "rows",
                lit("raw"),
                "total_rows",
            ),
            select_finding(reports["clean_shape"], "rows", lit("clean"), "total_rows"),
            select_finding(
                reports["missing"], "missing_pct", "column_name", "missing_pct"
            ),
            select_finding(reports["outliers"], "outliers", "column_name", "outliers"),
            *(
                select_finding(reports["fare_centres"], m, lit("fare"), m)
                for m in ("mean", "median", "mode")
            ),
            select_finding(
                reports["survival_rates"], "survival_rate", "group_label", "rate"
            ),
            select_finding(
                reports["top_correlations"],
                "correlation",
                concat_ws("/", "col_a", "col_b"),
                "r",
            ),
        ]
    )
