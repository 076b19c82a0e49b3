"""Tests for the physical plan properties that keep jobs fast on large, skewed data."""

import pytest

from siftwell.queries import catalog, crawl, evaluation, modelling, profiling, support
from tests.helpers import physical_plan, sample_dir


def get_query_plan(spark, query):
    return physical_plan(query(spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (catalog.books_in_stock, "GreaterThan(price_inr,300.0)", "category_id"),
        (catalog.well_rated_midprice_books, "In(rating, [4,5])", "in_stock"),
        (support.validate_replies, "EqualTo(call_kind,answer)", "logged_at"),
        (support.classify_with_model, "EqualTo(attempt,1)", "embedding"),
        (crawl.extract_category_links, "EqualTo(is_start,true)", "site"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, query, pushed, unread):
    lines = get_query_plan(spark, query).splitlines()
    assert any(pushed in line for line in lines if line.startswith("PushedFilters"))
    assert not any(unread in line for line in lines if line.startswith("ReadSchema"))


@pytest.mark.parametrize(
    "query",
    [
        crawl.decode_pages,
        catalog.clean_catalog,
        modelling.stratified_split,
        modelling.encode_features,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, query):
    assert "Exchange" not in get_query_plan(spark, query)


@pytest.mark.parametrize(
    "query",
    [
        catalog.rank_books_in_category,
        catalog.check_constraints,
        profiling.box_stats,
        profiling.pair_density,
        profiling.kde_by_group,
        evaluation.roc_curve,
        support.embed_texts,
        support.generate_validated,
    ],
)
def test_queries_avoid_python_udfs_and_non_equi_joins(spark, query):
    plan = get_query_plan(spark, query)
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_top_n_queries_apply_limit_before_shuffle(spark):
    assert "10, Partial" in get_query_plan(spark, catalog.top_books_per_category)
    assert "TakeOrderedAndProject" in get_query_plan(
        spark, catalog.most_expensive_books
    )


def test_page_parser_udf_is_evaluated_once(spark):
    assert get_query_plan(spark, crawl.extract_records).count("read_pages(") == 1
