"""Ingest user-supplied passenger CSVs, which have no declared schema or row IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftwell.functions.columns import is_numeric, require_columns
from siftwell.plans.survival import SURVIVAL, split_labelled_passengers
from siftwell.sources.csv_types import InferredCsv
from siftwell.sources.tables import SCHEMAS


def read_passengers(
    spark: SparkSession, path: str, folder: str, require_label: bool = True
) -> DataFrame:
    """Read passengers from a CSV file or folder, assign ``row_id`` and write them under ``folder``.

    Columns may be in any order. Known columns are cast to their expected type where the values allow it.
    The input is rejected if a required label or feature is missing, or is non-numeric where numbers are expected.
    """
    type_hints = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS["passengers"])
    }
    passengers = InferredCsv.read(spark, path).store(folder, SURVIVAL.key, type_hints)
    numeric_cols = [*SURVIVAL.numeric, *[SURVIVAL.label] * require_label]
    require_columns(passengers, [*numeric_cols, *SURVIVAL.categorical])
    if non_numeric_cols := [
        name for name in numeric_cols if not is_numeric(passengers.select(name), name)
    ]:
        raise ValueError(
            f"The column(s) {', '.join(non_numeric_cols)} must hold only numbers"
        )
    return passengers


def with_split(passengers: DataFrame) -> DataFrame:
    """Add each passenger's train/test ``split``, which is null for rows without a valid label."""
    unlabelled_df = passengers.filter("survived IS NULL OR survived NOT IN (0, 1)")
    return (
        split_labelled_passengers(passengers)
        .drop("test_rows")
        .unionByName(unlabelled_df, allowMissingColumns=True)
    )
