"""Data profiling and exploratory analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators import correlation, distributions, missing, outliers, summaries
from siftwell.plans import exploration
from siftwell.runtime import scratch_path
from siftwell.sources.tables import read_table


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five passengers in input order."""
    return exploration.first_rows(_read_passengers(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger table's shape and each column's data type and non-missing count."""
    return summaries.table_info(_read_passengers(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every passenger column except ``row_id``."""
    return summaries.describe(_read_passengers(spark, data_dir).drop("row_id"))


def describe_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the book catalog, using approximate quartiles and distinct counts to reduce cost."""
    books = read_table(spark, data_dir, "books")
    return summaries.describe_approximately(books, ["price_gbp", "price_inr", "rating"])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passenger columns with missing values by descending missing percentage."""
    return missing.missing_report(_read_passengers(spark, data_dir))


def missing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value policy's decision and its effect for each passenger column."""
    return missing.apply_missing_policy(
        _read_passengers(spark, data_dir), exempt=["row_id"]
    ).decisions


def policy_cleaned_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger table with the decisions of :func:`missing_policy` applied."""
    return missing.apply_missing_policy(
        _read_passengers(spark, data_dir), exempt=["row_id"]
    ).cleaned


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean passengers for analysis: drop rows missing ``embarked``, impute ``age`` and drop ``deck``."""
    return exploration.clean_passengers(_read_passengers(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``age``, ``sibsp``, ``parch`` and ``fare`` values with exact medians."""
    columns = ["age", "sibsp", "parch", "fare"]
    return missing.impute_median(
        _read_passengers(spark, data_dir).select("row_id", *columns), columns
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count age and fare values outside the IQR fences."""
    return outliers.count_outliers(
        clean_passengers(spark, data_dir), exploration.MEASURE_COLUMNS
    )


def price_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price outliers per category, using IQR fences from approximate quartiles."""
    books = missing.drop_missing(read_table(spark, data_dir, "books"), ["category_id"])
    price_stats = outliers.box_stats(books, "price_inr", ["category_id"], exact=False)
    return price_stats.select("category_id", *outliers.FENCE_COLUMNS)


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of fares, and flag whether they indicate right skew."""
    fare_stats = summaries.central_tendency(
        missing.drop_missing(_read_passengers(spark, data_dir), ["embarked"]), "fare"
    )
    return fare_stats.withColumnsRenamed(
        {name: f"fare_{name}" for name in ("mean", "median", "mode")}
    )


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by sex, by class and by both."""
    return exploration.survival_rates(
        missing.drop_missing(_read_passengers(spark, data_dir), ["embarked"])
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric passenger columns."""
    return correlation.correlation_matrix(
        clean_passengers(spark, data_dir), exploration.CORRELATION_COLUMNS
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most strongly correlated pairs of passenger columns."""
    return correlation.strongest_correlations(
        correlation_matrix(spark, data_dir), exploration.CORRELATION_COLUMNS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age and fare histograms with 30 equal-width bins each."""
    return distributions.histogram(
        clean_passengers(spark, data_dir), exploration.MEASURE_COLUMNS
    )


def standardized_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age and fare histograms with both raw and z-scored bin edges."""
    return distributions.standardized_histogram(
        clean_passengers(spark, data_dir), exploration.MEASURE_COLUMNS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age and fare, overall and by outcome."""
    return exploration.boxes_by_outcome(clean_passengers(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms by outcome for each pair of age, fare and class."""
    return exploration.pairs_by_outcome(clean_passengers(spark, data_dir))


def kde_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of age, fare and class by outcome."""
    return exploration.densities_by_outcome(clean_passengers(spark, data_dir))


def standardization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report means and standard deviations of age and fare before and after z-scoring."""
    return distributions.standardization_report(
        clean_passengers(spark, data_dir), exploration.MEASURE_COLUMNS
    )


def passenger_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return its key findings."""
    return exploration.explore_passengers(
        _read_passengers(spark, data_dir), scratch_path(spark, "exploration")
    ).findings
