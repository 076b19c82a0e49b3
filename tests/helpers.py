"""Helpers for reading the sample tables without Spark and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from siftwell.queries.modelling import encode_features
from siftwell.sources.tables import SCHEMAS

NAN = float("nan")

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def encoded_passengers(
    spark: SparkSession, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passenger IDs, feature vectors and labels, with NaN for missing labels."""
    labels = {
        passenger["row_id"]: passenger["survived"]
        for passenger in read_table_rows(data_dir, "passengers")
    }
    rows = encode_features(spark, data_dir).collect()
    features = [[*row[1:6], *row.sex_flags, *row.embarked_flags] for row in rows]
    ids = [row.row_id for row in rows]
    return (
        np.array(ids),
        np.array(features),
        np.array([labels[row_id] for row_id in ids], dtype=float),
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row!r} is not {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TYPES.get(duckdb_type, duckdb_type.lower())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        columns = [
            (name, _spark_type(dtype))
            for name, dtype, *_ in conn.execute(f"DESCRIBE {sql}").fetchall()
        ]
        assert df.dtypes == columns, f"{df.dtypes} is not {columns}"
        assert_rows(df, conn.execute(sql).fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
