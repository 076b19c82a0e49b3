"""Maintain a vector index of help articles from a stream of revisions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from siftwell.retrieval.corpus import (
    REVISION_VERSION_COLUMNS,
    PRECOMPUTED_EMBEDDING_DIMS,
    build_index_entries,
    filter_searchable,
)
from siftwell.sources.tables import SCHEMAS
from siftwell.streaming.batches import Arrivals
from siftwell.streaming.latest import UpsertTable

log = logging.getLogger(__name__)

_INDEX_SCHEMA = "article_id long, saved_at timestamp_ntz, revision_id long, doc_text string, embedding array<float>"


class ArticleIndex:
    """Vector index stored in ``folder``. An article is removed if its latest revision lacks text or a valid vector."""

    def __init__(
        self, spark: SparkSession, folder: str, dims: int = PRECOMPUTED_EMBEDDING_DIMS
    ):
        self._spark = spark
        self._folder = folder
        self._dims = dims
        self._entries = UpsertTable(
            spark, folder, _INDEX_SCHEMA, "article_id", REVISION_VERSION_COLUMNS
        )

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start or resume the streaming query that ingests revisions from Parquet files.

        The query's progress metrics include each batch's ``usable`` and ``unusable`` revision counts.
        """
        entries_df = build_index_entries(
            source.parquet(self._spark, SCHEMAS["help_articles"]), self._dims
        )
        metrics = count("doc_text").alias("usable"), count_if(
            col("doc_text").isNull()
        ).alias("unusable")
        return source.start(
            entries_df.observe("revisions", *metrics), self._entries.merge, self._folder
        )

    def documents(self) -> DataFrame:
        """Return ``(article_id, revision_id, doc_text, embedding)`` for every indexed article."""
        return filter_searchable(self._entries.read())

    def report_size(self) -> int:
        """Log and return the number of indexed articles."""
        doc_count = self.documents().count()
        log.info("The index at %s holds %d documents", self._folder, doc_count)
        return doc_count
