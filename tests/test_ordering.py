import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, lit, row_number

from siftwell.operators.ordering import (
    SortedSlices,
    latest_per_key,
    sort_order,
    top_k,
    top_n_per_group,
    with_position,
)
from tests.helpers import NAN, assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    records = [
        (n, rng.choice(groups), rng.choice([None, NAN, 1.0, rng.random()]))
        for n in range(900)
    ]
    return spark.createDataFrame(records, "id long, g string, x double")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_with_position_matches_row_number(rows, by):
    order = sort_order(rows, x="desc", id="asc")
    expected_df = rows.withColumn(
        "pos", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert_rows(with_position(rows, order, "pos", by), expected_df.collect())


def test_running_totals_lag_and_lead_span_partition_boundaries(rows):
    window = Window.partitionBy("g").orderBy("id")
    expected_df = rows.select(
        "*",
        lag("id").over(window),
        lead("id").over(window),
        F.sum("id").over(Window.partitionBy("g")),
        F.sum("id").over(window),
    )
    slices = SortedSlices.of(rows, ["id"], ["g"]).with_neighbours(
        col("id"), "before", "after"
    )
    assert_rows(
        slices.with_running_totals({"sum": col("id")}).result(), expected_df.collect()
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 40_000, numPartitions=16).select(
        lit("hot").alias("g"), lit(7).alias("x")
    )
    slices = SortedSlices.of(duplicates_df, ["x"], ["g"])
    assert (
        slices.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 10_000
    )
    positions_df = slices.with_position("pos").result()
    assert tuple(
        positions_df.agg(F.min("pos"), F.max("pos"), count_distinct("pos")).first()
    ) == (1, 40_000, 40_000)


def test_with_position_handles_empty_input(rows):
    assert with_position(rows.filter("id < 0"), ["id"], "pos").isEmpty()


def test_missing_values_sort_last_in_both_directions(spark):
    df = spark.createDataFrame(
        [(1, NAN), (2, None), (3, 5.0), (4, -1.0)], "id long, x double"
    )
    for direction, expected_ids in {"asc": [4, 3, 1], "desc": [3, 4, 1]}.items():
        top_df = top_k(df, sort_order(df, x=direction, id="asc"), 3)
        assert_rows(top_df.select("rnk", "id"), enumerate(expected_ids, start=1))


def test_top_n_per_group_is_independent_of_window_group_limit_threshold(
    rows, configure
):
    group_limit_rows = top_n_per_group(rows, ["g"], ["id"], 100).collect()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    assert_rows(top_n_per_group(rows, ["g"], ["id"], 100), group_limit_rows)


def test_latest_per_key_compares_version_columns_in_order(spark):
    versions_df = spark.createDataFrame(
        [("a", 2, 1), ("a", 1, 9), ("a", 2, 3), ("b", 1, 1)], "k string, day int, n int"
    )
    assert_rows(
        latest_per_key(versions_df, ["k"], ["day", "n"]), [("a", 2, 3), ("b", 1, 1)]
    )
