"""Shared runtime utilities for scratch storage, partitioning, join hints and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    size,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from siftwell.functions.columns import named

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# A join's hash table uses several times the memory of its raw values.
MAX_BROADCAST_JOIN_BYTES = 48 * 1024 * 1024

_RUN_FOLDER = f"siftwell-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fs, temp_dir = resolve_hadoop_path(
        spark, f"file:{tempfile.mkdtemp(prefix='siftwell-')}"
    )
    fs.deleteOnExit(temp_dir)
    sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    fs, run_dir = resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    )
    fs.mkdirs(run_dir)
    fs.deleteOnExit(run_dir)
    return fs.makeQualified(run_dir).toString()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path in shared storage, under ``spark.checkpoint.dir``.

    The paths of one run lie in a folder that the run makes for itself, and that is removed when
    the application exits.
    """
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables when it ends. Streams cannot rely on cleanup at application exit."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in shared storage and reading it back.

    The copy survives executor loss, allows downstream column pruning, and lets Spark plan joins
    using its actual size rather than an estimate.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits so that expensive per-row work uses every core.

    Spark divides a small file into one split per core, but splits without a row group are empty.
    Large scans have more splits than cores and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def repartition_deterministically(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Hash-partition rows by their unique ``key`` and sort each partition by it.

    MLlib seeds its sampling by position. This makes training reproducible across file layouts and
    cluster sizes, and ensures that lost partitions are recomputed identically.
    """
    return rows.repartition(max(1, num_partitions), key).sortWithinPartitions(key)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size within a row: an eight-byte slot plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    elif isinstance(kind, ArrayType):
        data_bytes = aggregate(
            value,
            lit(8),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        data_bytes = octet_length(to_json(value)) + 16 * size(value)
    else:
        data_bytes = lit(0)
    return 8 + coalesce(data_bytes, lit(0))


def _choose_join_hint(df: DataFrame) -> str | None:
    """Return ``broadcast`` if a materialized table fits in memory, ``shuffle_hash`` if its partitions do, else None."""
    # Spark automatically broadcasts tables within its own threshold, so skip the sizing job for those.
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return "broadcast"
    row_bytes = sum(
        (
            _estimate_value_bytes(named(field.name), field.dataType)
            for field in df.schema
        ),
        lit(8),
    )
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).collect()[0]
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for hint, partitions in (("broadcast", 1), ("shuffle_hash", shuffle_partitions)):
        if (
            row_count <= partitions * MAX_BROADCAST_ROWS
            and (total_bytes or 0) <= partitions * MAX_BROADCAST_JOIN_BYTES
        ):
            return hint
    return None


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast, measuring it on the executors."""
    return _choose_join_hint(df) == "broadcast"


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join without key skew, and add a broadcast hint if it fits.

    Spark does not know an aggregate's size at planning time, and would shuffle the large side first.
    """
    materialized_df = materialize(table)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def hint_hash_join_if_small(table: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but fall back to a shuffle hash join if the partitions fit in memory.

    This avoids sorting the other side of the join, which would spill wide rows to disk.
    """
    materialized_df = materialize(table)
    hint = _choose_join_hint(materialized_df)
    return materialized_df.hint(hint) if hint else materialized_df


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, returning results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
