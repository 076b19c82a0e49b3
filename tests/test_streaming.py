import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from siftwell.plans.survival import labelled
from siftwell.queries.support import answer_questions
from siftwell.retrieval.corpus import Corpus
from siftwell.sources.tables import read_table
from siftwell.streaming.latest import UpsertTable
from tests.helpers import assert_rows, sample_dir


def shuffled_parts(table_name, tmp_path):
    table = pq.read_table(f"{sample_dir()}/{table_name}.parquet")
    shuffled_indices = random.Random(6).sample(range(len(table)), len(table))
    for part in range(4):
        pq.write_table(table.take(shuffled_indices[part::4]), tmp_path / "part")
        yield f"{part}.parquet", (tmp_path / "part").read_bytes()


def test_upsert_is_unaffected_by_snapshots_replays_and_partial_writes(spark, tmp_path):
    schema = "key int, version int"
    rng = random.Random(7)
    latest_versions = {}
    table = UpsertTable(
        spark, str(tmp_path), schema, "key", ["version"], batches_per_snapshot=2
    )
    assert table.read().isEmpty()
    for batch_id in range(5):
        batch = [(rng.randrange(8), rng.randrange(100)) for _ in range(6)]
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
        for _ in range(2):
            table.merge(spark.createDataFrame(batch, schema), batch_id)
        assert_rows(table.read(), latest_versions.items())

    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch_id=1",
        "batch_id=3",
    ]
    (tmp_path / "snapshots/batch_id=4").mkdir()
    assert_rows(table.read(), latest_versions.items())


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id long, version int",
        "id",
        ["version"],
        batches_per_snapshot=1,
    )
    for batch_id, batch_size in enumerate([100, 10, 20]):
        table.merge(
            spark.range(batch_size).withColumn("version", lit(batch_id)), batch_id
        )
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch_id=0",
        "batch_id=2",
    ]
    assert_rows(table.read().groupBy("version").count(), [(0, 80), (2, 20)])
