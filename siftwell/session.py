"""SparkSession defaults and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk rather than in memory, and checkpoint only each batch's changes.
    STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # MLlib shuffles one object per tree node.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Larger jobs have more stages than the default 100 cache entries, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "siftwell",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in the block, unless a provider is already configured."""
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(
        STATE_STORE_PROVIDER_KEY, original_provider or ROCKSDB_STATE_STORE_PROVIDER
    )
    try:
        yield
    finally:
        if original_provider is None:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)


@contextmanager
def arrow_batches_within(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to ``max_bytes`` for jobs run in the block, unless the session's limit is lower.

    This is a soft limit: rows are never split, so a batch ends with the row that reaches it.
    """
    if spark._jconf.arrowMaxBytesPerBatch() <= max_bytes:
        yield
        return
    original_limit = spark.conf.get(ARROW_BATCH_BYTES, None)
    spark.conf.set(ARROW_BATCH_BYTES, max_bytes)
    try:
        yield
    finally:
        if original_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES)
        else:
            spark.conf.set(ARROW_BATCH_BYTES, original_limit)
