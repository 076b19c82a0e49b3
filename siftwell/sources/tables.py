"""Input table schemas and Parquet read/write helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from siftwell.runtime import map_concurrently

SCHEMAS = {
    "catalog_pages": (
        "fetch_id long, site string, url string, is_start boolean, fetched_at timestamp_ntz, "
        "http_status int, body binary"
    ),
    "raw_books": (
        "row_id long, run_no int, scraped_at timestamp_ntz, title string, price string, "
        "star_rating string, availability string, category string"
    ),
    "categories": "category_id long, category_name string",
    "books": (
        "book_id long, title string, price_gbp double, price_inr double, rating long, "
        "in_stock boolean, category_id long"
    ),
    "passengers": (
        "row_id long, survived long, pclass long, sex string, age double, sibsp long, parch long, "
        "fare double, embarked string, class_name string, who string, adult_male boolean, "
        "deck string, embark_town string, alive string, alone boolean"
    ),
    "manifest_files": "file_name string, issued_at timestamp_ntz, csv_text string",
    "class_scores": "case_id long, model_name string, actual long, score double, predicted long",
    "fare_estimates": "booking_id long, model_name string, actual double, estimate double",
    "policy_files": "file_name string, file_text string, embedding array<float>",
    "help_articles": (
        "revision_id long, article_id long, saved_at timestamp_ntz, article_text string, "
        "embedding array<float>"
    ),
    "questions": "question_id long, asked_at timestamp_ntz, query_text string, embedding array<float>",
    "model_replies": "question_id long, call_kind string, attempt int, logged_at timestamp_ntz, reply string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Overwrite or ``append`` to the Parquet table at ``path``, then read the full table back."""
    df.write.mode("append" if append else "overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Build independent reports concurrently, write each to ``<output_dir>/<name>`` and read them back."""
    report_dfs = map_concurrently(
        spark,
        lambda name: write_table(reports[name](), f"{output_dir}/{name}"),
        reports,
    )
    return dict(zip(reports, report_dfs))
