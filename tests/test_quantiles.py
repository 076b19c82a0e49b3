import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from siftwell.operators import quantiles
from siftwell.operators.quantiles import (
    OrderStatistics,
    TooManyGroupsError,
    quantile_table,
    with_buckets,
)
from siftwell.runtime import literal_table
from tests.helpers import NAN, assert_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 0.999, 1]


@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
@example([1.0, 2.0, 3.0, 10.0])
@example([0.0, -0.0, 5e-324, -5e-324, 1e-323])
def test_quantiles_match_numpy(spark, values):
    df = literal_table(spark, [(value,) for value in [*values, None, NAN]], "x double")
    actual = OrderStatistics(df, "x").quantiles(PROBABILITIES)[()]
    assert actual == pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12)


def test_frequency_weighted_quantiles_match_repeated_values(spark):
    values = 1 + np.arange(50) / 1e4
    counts = np.arange(50) % 7 + 1
    stats = OrderStatistics(
        literal_table(spark, zip(values, counts), "x double, n long"), "x", copies="n"
    )
    assert stats.quantiles(PROBABILITIES)[()] == pytest.approx(
        np.quantile(values.repeat(counts), PROBABILITIES)
    )


def test_order_statistics_distinguish_adjacent_doubles(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS_PER_RANGE", 16)
    values = [1 + n * 2.0**-52 for n in range(500)] + [1.0000001, 1.001] + [1.0] * 100
    ranks = [0, 99, 100, 101, 350, 599, 600, 601]
    actual = OrderStatistics(literal_table(spark, zip(values), "x double"), "x").at(
        {(): ranks}
    )
    assert actual[()] == {rank: sorted(values)[rank] for rank in ranks}


def test_integers_beyond_double_precision_stay_exact(spark):
    df = spark.range(20_000).select(
        (col("id") % 2).alias("g"), (2**63 - 1 - col("id")).alias("x")
    )
    df = df.union(spark.sql(f"SELECT 0, {-(2**63)}L"))
    actual = OrderStatistics(df, "x", ["g"]).at({(0,): [0, 9_000], (1,): [1_234]})
    assert actual == {
        (0,): {0: -(2**63), 9_000: 2**63 - 2_001},
        (1,): {1_234: 2**63 - 20_000 + 2 * 1_234},
    }


def test_boundary_value_is_assigned_to_lower_bucket(spark):
    df = literal_table(spark, zip([-1.0, 1.0, 1.5, 2.0, 9.0, NAN, None]), "x double")
    bucketed_df = with_buckets(
        df, {"band": (col("x"), [2.0, 1.0, 1.0]), "only": (col("x"), [])}
    )
    assert [row[1:] for row in bucketed_df.collect()] == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
    ]


def test_quartiles_are_unchanged_when_groups_exceed_collect_limit(
    spark, many_tasks, monkeypatch
):
    rng = np.random.default_rng(0)
    groups = {
        None: rng.normal(size=501),
        "ties": rng.integers(0, 4, 1000) * 0.1,
        "one": np.array([2.5]),
    }
    df = literal_table(
        spark,
        [(g, x) for g, values in groups.items() for x in values],
        "g string, x double",
    )
    expected = [
        (g, *np.quantile(values, [0.25, 0.5, 0.75])) for g, values in groups.items()
    ]
    assert_rows(quantile_table(df, "x", ["g"]), expected)

    monkeypatch.setattr(quantiles, "MAX_COLLECTED_RANGES", 5)
    with pytest.raises(TooManyGroupsError):
        OrderStatistics(df, "x", ["g"])
    assert_rows(quantile_table(df, "x", ["g"]), expected)
