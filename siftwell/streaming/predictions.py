"""Streaming job that scores incoming passenger CSV files with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftwell.ml.persistence import load_pipeline
from siftwell.ml.training import predict
from siftwell.plans.manifests import MANIFEST_SCHEMA
from siftwell.sources.csv_files import QUARANTINE, CsvFiles, scan_records, unread_files
from siftwell.sources.tables import write_table
from siftwell.streaming.batches import Arrivals, BatchTable

_PREDICTIONS_SCHEMA = (
    "file_name string, ticket string, probability double, predicted long"
)


class PredictionStream:
    """Write a saved classifier's ``predictions`` and a ``quarantine`` table of invalid records under ``folder``."""

    def __init__(self, spark: SparkSession, model_path: str, folder: str):
        self._spark, self._folder = spark, folder
        self._classifier = load_pipeline(model_path)
        self.predictions = BatchTable(
            spark, f"{folder}/predictions", _PREDICTIONS_SCHEMA
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE)

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start or resume scoring manifest files. Files not visible to Spark at startup are listed in ``unread``."""
        write_table(unread_files(self._spark, source.folder), f"{self._folder}/unread")
        records_df = scan_records(source.reader(self._spark), source.folder)
        return source.start(records_df, self._take_batch, self._folder)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records = CsvFiles.of(batch_df).checked(MANIFEST_SCHEMA)
        self.quarantine.write(records.bad, batch_id)
        scored_df = predict(self._classifier, records.good)
        self.predictions.write(
            scored_df.select("file_name", "ticket", "probability", "predicted"),
            batch_id,
        )
