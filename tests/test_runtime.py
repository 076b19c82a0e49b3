from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, rand

from siftwell.runtime import (
    broadcast_if_small,
    map_concurrently,
    materialize,
    scratch_path,
    scratch_scope,
    spread,
)
from siftwell.session import ARROW_BATCH_BYTES, arrow_batches_within
from tests.helpers import assert_rows, physical_plan


def test_materialize_writes_to_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    materialized_df = materialize(spark.range(3).select(rand()))
    monkeypatch.undo()
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert_rows(materialized_df, materialized_df.collect(), tolerance=0)


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(2))
    after_df = materialize(spark.range(3))
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "table")


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, many_tasks, monkeypatch, max_rows, is_broadcast
):
    monkeypatch.setattr("siftwell.runtime.MAX_BROADCAST_ROWS", max_rows)
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        10,
    )


@pytest.mark.parametrize(
    "value", ["text", "array(text)", "array(struct(text))", "map(1, text)"]
)
def test_broadcast_if_small_respects_byte_limit(spark, many_tasks, monkeypatch, value):
    monkeypatch.setattr("siftwell.runtime.MAX_BROADCAST_JOIN_BYTES", 5_000)
    wide_df = (
        spark.range(10)
        .withColumn("text", lit("x" * 1_000))
        .selectExpr("id", f"{value} AS value")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        spark.range(100).join(broadcast_if_small(wide_df), "id")
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in physical_plan(
        spread(spark.range(0, 100, numPartitions=2 * parallelism))
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])


@pytest.mark.parametrize(
    ("chosen", "inside"), [(None, "4096"), ("1m", "4096"), ("1k", "1k")]
)
def test_arrow_batch_limit_only_lowers_config_and_restores_it_on_exit(
    spark, configure, chosen, inside
):
    if chosen:
        configure(ARROW_BATCH_BYTES, chosen)
    with pytest.raises(RuntimeError, match="job failed"), arrow_batches_within(
        spark, 4096
    ):
        assert spark.conf.get(ARROW_BATCH_BYTES) == inside
        raise RuntimeError("job failed")
    assert spark.conf.get(ARROW_BATCH_BYTES, None) == chosen
