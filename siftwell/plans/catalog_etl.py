"""End-to-end catalog ETL: build clean tables, reports and an audit trail from stored shop pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from siftwell.operators.summaries import counts_with_total
from siftwell.plans.catalog_cleaning import GBP_TO_INR, Cleaning
from siftwell.plans.catalog_load import StoredCatalog, load_catalog
from siftwell.plans.catalog_reports import CatalogReports, run_reports
from siftwell.plans.crawl import CATEGORIES_PER_SHOP, CRAWL_ORDER, Crawl, failed_pages
from siftwell.runtime import materialize, run_concurrently
from siftwell.sources.tables import write_reports


@dataclass(frozen=True)
class CatalogRun:
    """The outputs written by one ETL run."""

    catalog: StoredCatalog
    reports: CatalogReports
    audit: dict[str, DataFrame]


def run_catalog_etl(
    responses: DataFrame,
    folder: str,
    categories_per_shop: int = CATEGORIES_PER_SHOP,
    rate: float = GBP_TO_INR,
) -> CatalogRun:
    """Extract, clean, load and report, overwriting ``tables``, ``reports`` and ``audit`` in ``folder``.

    The audit covers failed or missing pages, record counts per category, and missing and
    imputed value counts.
    """
    spark = responses.sparkSession
    crawl = Crawl.retrace(responses, categories_per_shop)
    raw_df = materialize(crawl.records())
    cleaning_result = Cleaning.of(raw_df)
    audit_builders = {
        "chains": crawl.report,
        "failed_pages": lambda: failed_pages(crawl.pages),
        "records_per_category": lambda: counts_with_total(
            raw_df, "category", "records"
        ),
        "cleaning": cleaning_result.report,
    }
    catalog, audit = run_concurrently(
        spark,
        lambda: load_catalog(
            cleaning_result.records(rate), CRAWL_ORDER, f"{folder}/tables"
        ),
        lambda: write_reports(spark, audit_builders, f"{folder}/audit"),
    )
    return CatalogRun(
        catalog,
        run_reports(catalog.books, catalog.categories, f"{folder}/reports"),
        audit,
    )
