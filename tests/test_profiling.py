import math
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from siftwell.operators import correlation, distributions, missing, outliers
from siftwell.plans.exploration import explore_passengers
from siftwell.queries import profiling as queries
from siftwell.runtime import literal_table
from siftwell.sources.tables import read_table
from tests.helpers import NAN, assert_rows, read_table_rows

cells = st.sampled_from([None, NAN, 0.1]) | st.integers(-50, 50).map(lambda n: n / 4)
tables = st.lists(st.tuples(cells, cells), max_size=25)


def none_if_nan(value):
    return None if math.isnan(value) else value


def drop_missing(values):
    return [value for value in values if value is not None and value == value]


def assert_near_quantile(estimate, values, p):
    ranks = (
        math.floor((p - 0.001) * len(values)),
        math.ceil((p + 0.001) * len(values)) + 1,
    )
    low, high = (sorted(values)[min(max(rank, 1), len(values)) - 1] for rank in ranks)
    assert low <= estimate <= high


@given(tables)
@example([])
@example([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (0.7, None)] * 5)
def test_correlation_matrix_matches_pandas(spark, rows):
    expected = pd.DataFrame(rows, columns=["a", "b"], dtype=float).corr()
    actual_df = correlation.correlation_matrix(
        literal_table(spark, rows, "a double, b double"), ["a", "b"]
    )
    assert_rows(
        actual_df.drop("n"),
        [(a, b, none_if_nan(expected[a][b])) for a in "ab" for b in "ab"],
    )


def test_missing_policy_uses_inclusive_thresholds_and_imputes_from_retained_rows(spark):
    def make_column(null_indices, value_fn):
        return [None if n in null_indices else value_fn(n) for n in range(100)]

    columns = {
        "rare": make_column(range(96, 100), int),
        "five": make_column(range(5), int),
        "thirty": make_column(range(30), lambda n: n % 2 == 0),
        "more": make_column(range(31), str),
        "full": make_column([], str),
    }
    df = literal_table(
        spark,
        zip(*columns.values()),
        "rare int, five int, thirty boolean, more string, full string",
    )
    result = missing.apply_missing_policy(df)
    assert_rows(
        result.decisions,
        [
            ("rare", 4, "drop_rows", 96, None, None, 0),
            ("five", 5, "impute", 96, 50.0, None, 5),
            ("thirty", 30, "impute", 96, None, "false", 30),
            ("more", 31, "drop_column", 96, None, None, 0),
            ("full", 0, "keep", 96, None, None, 0),
        ],
    )
    assert tuple(result.cleaned.orderBy("rare").first()) == (0, 50.0, False, "0")


def test_missing_policy_leaves_no_missing_values(spark, data_dir):
    decisions = queries.missing_policy(spark, data_dir).collect()
    cleaned_pdf = queries.policy_cleaned_passengers(spark, data_dir).toPandas()
    assert set(cleaned_pdf.columns) == {"row_id"} | {
        d.column_name for d in decisions if d.decision != "drop_column"
    }
    assert len(cleaned_pdf) == decisions[0].rows_kept
    assert not cleaned_pdf.isna().any(axis=None)


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [(x,) for x in [-9.0, 2.0, 3.0, 4.0, 7.0]], "x double"
    ).selectExpr("x", "1 AS g")
    box = outliers.box_stats(df, "x", ["g"]).first()
    assert (
        box.lower_fence,
        box.upper_fence,
        box.whisker_low,
        box.whisker_high,
        box.outliers,
    ) == (-1, 7, 2, 7, 1)


def test_kernel_density_includes_grid_points_with_zero_density(spark):
    df = spark.range(5000).selectExpr("if(id = 0, 1e6, id % 7) AS x", "0 AS g")
    kde_pdf = (
        distributions.kernel_density(df, ["x"], "g", points=2000)
        .toPandas()
        .sort_values("point_no")
    )
    assert list(kde_pdf.point_no) == list(range(2000))
    assert kde_pdf.density.iloc[1000] == 0
    assert kde_pdf.density.sum() * kde_pdf.x.diff().mean() == pytest.approx(1, abs=0.01)


def test_approximate_summary_statistics_are_within_error_bounds(spark, data_dir):
    books = read_table_rows(data_dir, "books")
    column_stats = queries.describe_table_approx(spark, data_dir).collect()
    assert sorted(stats.column_name for stats in column_stats) == sorted(books[0])
    for stats in column_stats:
        values = drop_missing(book[stats.column_name] for book in books)
        assert stats.n == len(values)
        assert stats.n_unique == pytest.approx(len(set(values)), rel=0.05, abs=1)
        if stats.column_name in ("price_gbp", "price_inr", "rating"):
            assert (stats.min_value, stats.max_value) == (min(values), max(values))
            for estimate, p in [
                (stats.q1, 0.25),
                (stats.median, 0.5),
                (stats.q3, 0.75),
            ]:
                assert_near_quantile(estimate, values, p)
        else:
            assert set(stats[3:]) == {None}


def test_outlier_counts_are_exact_for_approximate_iqr_fences(spark, data_dir):
    prices_by_category = defaultdict(list)
    for book in read_table_rows(data_dir, "books"):
        if book["category_id"] is not None and drop_missing([book["price_inr"]]):
            prices_by_category[book["category_id"]].append(book["price_inr"])
    actual = queries.price_outliers_approx(spark, data_dir).collect()
    assert sorted(row.category_id for row in actual) == sorted(prices_by_category)
    for row in actual:
        values, fence_offset = prices_by_category[row.category_id], 1.5 * (
            row.q3 - row.q1
        )
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert (row.n, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.outliers == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )
