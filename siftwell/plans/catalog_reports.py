"""The five standard catalog reports, as SQL text and as DataFrame code."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan

from siftwell.operators.joins import lookup_join_materialized
from siftwell.operators.ordering import (
    sort_order,
    top_k,
    top_n_per_group,
    with_position,
)
from siftwell.operators.reconcile import compare_tables
from siftwell.operators.sql import run_sql
from siftwell.sources.tables import write_reports, write_table

log = logging.getLogger(__name__)

RANKING_COLUMNS = (
    "category_id",
    "category_name",
    "rnk",
    "book_id",
    "title",
    "rating",
    "price_inr",
)

REPORTS = {
    "q1": """
        SELECT title, price_inr FROM books
        WHERE in_stock AND price_inr > 300 AND NOT isnan(price_inr)
    """,
    "q2": """
        SELECT bigint(row_number() OVER (ORDER BY nanvl(price_inr, NULL) DESC, book_id)) AS rnk,
               title, price_inr
        FROM (SELECT * FROM books ORDER BY nanvl(price_inr, NULL) DESC, book_id LIMIT 10)
    """,
    "q3": "SELECT DISTINCT category_name FROM categories ORDER BY category_name NULLS LAST",
    "q4": """
        SELECT title, rating, price_inr FROM books
        WHERE rating IN (4, 5) AND price_inr BETWEEN 500 AND 2000
    """,
    "q5": """
        WITH ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY category_id ORDER BY rating DESC, nanvl(price_inr, NULL) DESC, book_id
            ) AS place
            FROM books
        )
        SELECT category_id, category_name, bigint(place) AS rnk, book_id, title, rating, price_inr
        FROM ranked JOIN categories USING (category_id)
        WHERE place <= 10
    """,
}


def filter_in_stock_above_price(books: DataFrame, price_inr: float = 300) -> DataFrame:
    """The books in stock that cost more than ``price_inr``."""
    return books.filter(
        col("in_stock") & (col("price_inr") > price_inr) & ~isnan("price_inr")
    )


def most_expensive(books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dearest books, ranked."""
    return top_k(books, sort_order(books, price_inr="desc", book_id="asc"), k)


def filter_by_rating_and_price(
    books: DataFrame,
    ratings: Collection[int] = (4, 5),
    lowest: float = 500,
    highest: float = 2000,
) -> DataFrame:
    """The books with one of ``ratings`` and a rupee price within the bounds, both included."""
    return books.filter(
        col("rating").isin(*ratings) & col("price_inr").between(lowest, highest)
    )


def book_ranking_order(books: DataFrame) -> list[Column]:
    """The catalog's order of merit: by rating, then dearer first, then by id."""
    return sort_order(books, rating="desc", price_inr="desc", book_id="asc")


def top_books(books: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """Each category's ``n`` best books. Names are joined last, when few rows are left."""
    best = top_n_per_group(books, ["category_id"], book_ranking_order(books), n)
    return best.join(categories, "category_id").select(*RANKING_COLUMNS)


def rank_books(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Every book's place in its category, however large the category is."""
    listed = books.select(
        "category_id", "book_id", "title", "rating", "price_inr"
    ).dropna(subset="category_id")
    ranked = with_position(
        listed, book_ranking_order(listed), "rnk", by=["category_id"]
    )
    return lookup_join_materialized(ranked, categories, ["category_id"]).select(
        *RANKING_COLUMNS
    )


@dataclass(frozen=True)
class CatalogReports:
    """Each stored report by name, and how ``q5`` compares with :func:`top_books`."""

    reports: dict[str, DataFrame]
    cross_check: DataFrame


def run_reports(
    books: DataFrame,
    categories: DataFrame,
    folder: str,
    queries: Mapping[str, str] | None = None,
) -> CatalogReports:
    """Store the standard reports under ``folder`` and cross-check the ranking without SQL.

    ``queries`` adds or replaces reports, as SQL text over ``books`` and ``categories``.
    """
    tables = {"books": books, "categories": categories}
    builders = {
        name: partial(run_sql, text, tables)
        for name, text in {**REPORTS, **(queries or {})}.items()
    }
    reports = write_reports(books.sparkSession, builders, folder)

    comparison = compare_tables(reports["q5"], top_books(books, categories))
    cross_check = write_table(comparison, f"{folder}/cross_check")
    outcome = cross_check.first()
    log.log(
        logging.INFO if outcome.matches else logging.ERROR,
        "Ranking cross-check: %s",
        outcome.asDict(),
    )
    return CatalogReports(reports, cross_check)
