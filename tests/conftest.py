from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings

from siftwell import runtime
from siftwell.session import build_session
from siftwell.sources.tables import SCHEMAS
from tests.helpers import sample_dir

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

NON_NULL_COLUMNS = {
    "catalog_pages": "fetch_id fetched_at is_start site url",
    "raw_books": "row_id run_no scraped_at category",
    "categories": "category_id",
    "books": "book_id",
    "passengers": "row_id",
    "manifest_files": "file_name issued_at csv_text",
    "class_scores": "case_id model_name",
    "fare_estimates": "booking_id model_name",
    "policy_files": "file_name file_text",
    "help_articles": "revision_id article_id saved_at",
    "questions": "question_id asked_at",
    "model_replies": "question_id call_kind attempt logged_at",
}
TABLES_ALLOWING_DUPLICATES = {
    "books",
    "class_scores",
    "fare_estimates",
    "questions",
    "model_replies",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "siftwell-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Make small inputs behave like large ones: many partitions, small Arrow batches and shuffle joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


@pytest.fixture
def no_broadcasts(many_tasks, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Copy the smallest sample, injecting nulls and, where duplicates are allowed, skew (one row fills a third)."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(5)
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
        nullable = sorted(set(table.column_names) - set(NON_NULL_COLUMNS[name].split()))
        rows = [
            row | {column: None for column in nullable if rng.random() < 0.03}
            for row in table.to_pylist()
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            by_key = {
                tuple(row[column] for column in NON_NULL_COLUMNS[name].split()): row
                for row in rows
            }
            rows = list(by_key.values())
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(params=["sample", "rough"])
def data_dir(request):
    """Parametrize a test over the sample and dirty ("rough") datasets; the latter also enables ``many_tasks``."""
    if request.param == "sample":
        return sample_dir()
    request.getfixturevalue("many_tasks")
    return request.getfixturevalue("rough_dir")
