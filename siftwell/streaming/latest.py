"""A merge-on-read table that tracks the latest record per key across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators.ordering import latest_per_key
from siftwell.streaming.batches import BatchTable

BATCHES_PER_SNAPSHOT = 32
MIN_CHANGED_FRACTION = 0.25


class UpsertTable:
    """Upserts on plain Parquet, with a write cost that scales with batch size rather than table size.

    Each batch writes only its latest record per key to ``changes``. Reads merge these with the
    latest full snapshot. Every ``batches_per_snapshot`` batches, the changes are compacted into a
    new snapshot, unless they are too small a fraction of the table to justify rewriting it.

    Records are ordered by version, not arrival, so stale and replayed rows have no effect. To delete
    a key, write a tombstone that readers filter out. It must be retained to supersede older versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        version_columns: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        self._key = key
        self._version = version_columns
        self._batches_per_snapshot = batches_per_snapshot

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of versioned records, compacting the table when due."""
        self._changes.write(self._latest(batch_df), batch_id)
        if (batch_id + 1) % self._batches_per_snapshot:
            return
        # Search backwards from this batch to avoid touching directories older than the latest snapshot.
        snapshot_ids = list(
            islice(filter(self._snapshots.has, range(batch_id, -1, -1)), 1)
        )
        change_ids = list(
            filter(
                self._changes.has,
                range(max(snapshot_ids, default=-1) + 1, batch_id + 1),
            )
        )
        snapshot_df = self._snapshots.read(snapshot_ids)
        if (
            change_ids
            and self._changes.read(change_ids).count()
            >= MIN_CHANGED_FRACTION * snapshot_df.count()
        ):
            self._snapshots.write(self._merged(snapshot_df, change_ids), batch_id)

    def read(self) -> DataFrame:
        """Return the latest record per key, reading only the latest snapshot and subsequent changes."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        return self._merged(self._snapshots.read(snapshot_ids), change_ids)

    def _merged(self, snapshot_df: DataFrame, change_ids: list[int]) -> DataFrame:
        return (
            self._latest(snapshot_df.unionByName(self._changes.read(change_ids)))
            if change_ids
            else snapshot_df
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [self._key], self._version)
