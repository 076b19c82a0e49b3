"""Streaming job that answers incoming support questions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftwell.plans.support_desk import SupportDesk
from siftwell.retrieval.intent import rejected_requests
from siftwell.runtime import cached
from siftwell.session import state_on_disk
from siftwell.sources.tables import SCHEMAS
from siftwell.streaming.batches import Arrivals, BatchTable

MIN_QUESTIONS_PER_TASK = 5_000

_RESPONSES_SCHEMA = "question_id long, intent string, answer string, sources array<string>, confidence double"
_REJECTED_SCHEMA = "question_id long, asked_at timestamp_ntz, reason string"


class AnswerStream:
    """Write support desk ``responses`` and ``rejected`` requests to tables under ``folder``."""

    def __init__(self, spark: SparkSession, desk: SupportDesk, folder: str):
        self._spark = spark
        self._desk = desk
        self._folder = folder
        desk.corpus.prepare(desk.documents_per_answer)
        self.responses = BatchTable(spark, f"{folder}/responses", _RESPONSES_SCHEMA)
        self.rejected = BatchTable(spark, f"{folder}/rejected", _REJECTED_SCHEMA)

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start or resume the streaming query that answers requests from Parquet files.

        Duplicates can arrive arbitrarily late, so deduplication uses no watermark and retains
        every question id in the on-disk state store.
        """
        requests_df = source.parquet(self._spark, SCHEMAS["questions"])
        deduped_df = requests_df.mapInArrow(
            _deduplicate_locally, requests_df.schema
        ).dropDuplicates(["question_id"])
        with state_on_disk(self._spark):
            return source.start(deduped_df, self._take_batch, self._folder)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The state store's partition count is fixed, so coalesce to avoid writing many small files.
            coalesced_df = batch_df.coalesce(
                batch_df.count() // MIN_QUESTIONS_PER_TASK + 1
            )
            self.rejected.write(rejected_requests(coalesced_df), batch_id)
            self.responses.write(
                self._desk.answer(coalesced_df.dropna(subset="query_text")), batch_id
            )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which would send every copy of an id to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["question_id"], return_index=True)[1])
