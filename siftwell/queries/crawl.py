"""Queries over the stored HTTP responses from shop crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.plans import crawl
from siftwell.plans.catalog_etl import run_catalog_etl
from siftwell.runtime import scratch_path
from siftwell.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored response to text, or report the error if it is unreadable."""
    return crawl.decode_responses(_read_responses(spark, data_dir)).select(
        "fetch_id", "url", "error", "charset", "html"
    )


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose latest response is unreadable, with the failure reason."""
    return crawl.failed_pages(
        crawl.decode_responses(_read_responses(spark, data_dir))
    ).drop("fetched_at")


def extract_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category links from each shop's home page as absolute URLs, in document order."""
    return crawl.category_links(_read_responses(spark, data_dir))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw record per product card from every readable response."""
    return crawl.extract_product_cards(_read_responses(spark, data_dir))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pagination from each category link and return the visited pages."""
    return crawl.Crawl.retrace(
        _read_responses(spark, data_dir), with_cards=False
    ).visited_pages()


def collect_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records from each shop's first five categories, with IDs assigned in crawl order."""
    return crawl.Crawl.retrace(
        _read_responses(spark, data_dir), crawl.CATEGORIES_PER_SHOP
    ).records()


def crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page and record counts per category link, and the reason pagination stopped."""
    return crawl.Crawl.retrace(_read_responses(spark, data_dir)).report()


def catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full catalog ETL job and return the top ten books per category."""
    return run_catalog_etl(
        _read_responses(spark, data_dir), scratch_path(spark, "catalog")
    ).reports.reports["q5"]
