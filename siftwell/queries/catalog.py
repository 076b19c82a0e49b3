"""Queries over scraped records and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftwell.functions import numbers
from siftwell.operators import dimensions
from siftwell.operators.constraints import count_violations
from siftwell.operators.joins import lookup_join_materialized
from siftwell.operators.ordering import with_position
from siftwell.operators.reconcile import compare_runs, compare_tables
from siftwell.operators.reshape import union_all
from siftwell.operators.sql import run_sql
from siftwell.operators.summaries import counts_with_total
from siftwell.plans import catalog_cleaning as cleaning
from siftwell.plans import catalog_reports as reports
from siftwell.plans.catalog_load import (
    BOOK_COLUMNS,
    CATALOG_RULES,
    CATEGORY_COLUMNS,
    load_catalog,
)
from siftwell.plans.crawl import CARD_FIELDS
from siftwell.runtime import scratch_path
from siftwell.sources.clustered import write_clustered
from siftwell.sources.csv_files import snapshot_csv
from siftwell.sources.tables import read_table


def _read_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("books", "categories")}


def csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped records to CSV and read them back."""
    records = read_table(spark, data_dir, "raw_books").select(
        "row_id", *CARD_FIELDS, "category"
    )
    return snapshot_csv(records, scratch_path(spark, "snapshot"))


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scraped price, rating and availability into typed columns, without imputation."""
    parsed = cleaning.parse_fields(read_table(spark, data_dir, "raw_books"))
    return parsed.select("row_id", "price_gbp", "rating", "in_stock")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scraped records, impute missing prices and ratings with medians, and add the INR price."""
    cleaned = cleaning.Cleaning.of(read_table(spark, data_dir, "raw_books")).records()
    return cleaned.select(
        "row_id", "title", "category", "price_gbp", "price_inr", "rating", "in_stock"
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing value and imputation statistics for each scraped field."""
    return cleaning.Cleaning.of(read_table(spark, data_dir, "raw_books")).report()


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored book's price to INR at the current fixed exchange rate."""
    prices = (
        read_table(spark, data_dir, "books")
        .select("book_id", "price_gbp")
        .dropDuplicates(["book_id"])
    )
    return prices.withColumn(
        "new_price_inr", numbers.convert_currency(col("price_gbp"), cleaning.GBP_TO_INR)
    )


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from scraped names, with consecutive surrogate keys in name order."""
    return dimensions.build_dimension(
        read_table(spark, data_dir, "raw_books"), "category", *CATEGORY_COLUMNS
    )


def lookup_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each scraped record's category ID in the stored dimension table."""
    records = read_table(spark, data_dir, "raw_books")
    categories = read_table(spark, data_dir, "categories")
    records_with_ids = dimensions.replace_with_key(
        records, "category", categories, *CATEGORY_COLUMNS
    )
    return records_with_ids.select("row_id", "category_id", "title")


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the scraped records, and return the stored books with their category names."""
    cleaned = cleaning.Cleaning.of(read_table(spark, data_dir, "raw_books")).records()
    catalog = load_catalog(cleaned, ["row_id"], scratch_path(spark, "catalog"))
    return lookup_join_materialized(
        catalog.books, catalog.categories, ["category_id"]
    ).select(*BOOK_COLUMNS, "category_name")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared constraint in the stored catalog."""
    return count_violations(_read_catalog(spark, data_dir), CATALOG_RULES)


def clustered_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books partitioned by stock and rating and clustered by category and price, then read them back."""
    return write_clustered(
        read_table(spark, data_dir, "books"),
        scratch_path(spark, "clustered"),
        partition_by=["in_stock", "rating"],
        cluster_by=["category_id", "price_inr"],
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped records per category and in total."""
    return counts_with_total(
        read_table(spark, data_dir, "raw_books"), "category", "records"
    )


def compare_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the records and row order of consecutive scrape runs, per category."""
    return compare_runs(
        read_table(spark, data_dir, "raw_books"),
        "run_no",
        ["category"],
        CARD_FIELDS,
        "row_id",
    )


def books_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-stock books priced above 300 INR."""
    return reports.filter_in_stock_above_price(
        read_table(spark, data_dir, "books")
    ).select("book_id", "title", "price_inr")


def most_expensive_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive books."""
    return reports.most_expensive(
        read_table(spark, data_dir, "books").select("book_id", "title", "price_inr")
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category names, ranked in ascending order."""
    return _rank_category_names(read_table(spark, data_dir, "categories"))


def _rank_category_names(categories: DataFrame) -> DataFrame:
    return dimensions.build_dimension(
        categories, "category_name", "rnk", "category_name"
    )


def well_rated_midprice_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books rated four or five stars and priced from 500 to 2000 INR."""
    books = read_table(spark, data_dir, "books")
    return reports.filter_by_rating_and_price(books).select(
        "book_id", "title", "rating", "price_inr"
    )


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated books per category, breaking ties by descending price."""
    return reports.top_books(**_read_catalog(spark, data_dir))


def rank_books_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book with its category name and its rank within that category."""
    return reports.rank_books(**_read_catalog(spark, data_dir))


def sort_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book a global row number, ordered by descending rating and price."""
    books = read_table(spark, data_dir, "books").select(
        "book_id", "title", "rating", "price_inr"
    )
    return with_position(books, reports.book_ranking_order(books), "row_pos").select(
        "row_pos", *books.columns
    )


def catalog_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard SQL reports and union the results."""
    stored_reports = reports.run_reports(
        **_read_catalog(spark, data_dir), folder=scratch_path(spark, "reports")
    ).reports
    reports_by_name = stored_reports | {
        "q3": _rank_category_names(stored_reports["q3"])
    }
    combined = union_all(
        df.withColumn("report", lit(name)) for name, df in reports_by_name.items()
    )
    return combined.select(
        "report", "rnk", "category_name", "title", "rating", "price_inr"
    )


def ranking_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the SQL and DataFrame implementations of the ranking report return the same result."""
    tables = _read_catalog(spark, data_dir)
    return compare_tables(
        run_sql(reports.REPORTS["q5"], tables), reports.top_books(**tables)
    )
