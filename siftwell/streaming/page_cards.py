"""Maintain the latest product cards for each page from a stream of crawl responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftwell.plans.crawl import (
    CARD_FIELDS,
    PAGE_BATCH_BYTES,
    RESPONSE_VERSION_COLUMNS,
    parse_responses,
    explode_records,
)
from siftwell.runtime import spread
from siftwell.session import arrow_batches_within
from siftwell.sources.tables import SCHEMAS
from siftwell.streaming.batches import Arrivals
from siftwell.streaming.latest import UpsertTable

_CARD_FIELDS_DDL = ", ".join(f"{field}: string" for field in CARD_FIELDS)
_PAGE_CARDS_SCHEMA = f"url string, fetched_at timestamp_ntz, fetch_id long, cards array<struct<{_CARD_FIELDS_DDL}>>"


class PageCards:
    """Product cards stored in ``folder``. A newer response replaces all cards for its URL, even if it has none."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._pages = UpsertTable(
            spark, folder, _PAGE_CARDS_SCHEMA, "url", RESPONSE_VERSION_COLUMNS
        )

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start or resume the streaming query that ingests crawl responses from Parquet files."""
        return source.start(
            source.parquet(self._spark, SCHEMAS["catalog_pages"]),
            self.take_batch,
            self._folder,
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a batch of responses and upsert their product cards."""
        parsed_df = parse_responses(spread(batch_df), "cards")
        with arrow_batches_within(batch_df.sparkSession, PAGE_BATCH_BYTES):
            self._pages.merge(
                parsed_df.select("url", *RESPONSE_VERSION_COLUMNS, "cards"), batch_id
            )

    def cards(self) -> DataFrame:
        """Return one row per product card in each URL's latest response."""
        cards_df = explode_records(
            self._pages.read(), "cards", "card_pos", "url", "fetch_id"
        )
        return cards_df.select("url", "card_pos", "fetch_id", *CARD_FIELDS)
