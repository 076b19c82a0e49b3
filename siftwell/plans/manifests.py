"""Ingest manifests: CSV files of new passenger records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from siftwell.sources.csv_files import CsvFiles, scan_records, unread_files
from siftwell.sources.tables import write_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "ticket string, pclass long, sex string, age double, sibsp long, parch long, fare double, "
    "embarked string, alone boolean, remark string"
)


def read_manifests(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Read the manifests in ``folder`` and return the valid records.

    Overwrites the table at ``quarantine_path`` with the invalid records and the files that Spark skips.
    """
    records = CsvFiles.of(scan_records(spark.read, folder)).checked(MANIFEST_SCHEMA)
    quarantine = write_table(
        records.bad.union(unread_files(spark, folder)), quarantine_path
    )
    log.info("Set %d bad record(s) aside at %s", quarantine.count(), quarantine_path)
    return records.good
