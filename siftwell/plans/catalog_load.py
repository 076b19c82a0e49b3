"""Load cleaned records into a category dimension and a books table with surrogate keys."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnotnull, when

from siftwell.functions.columns import all_of
from siftwell.operators.constraints import TableRules, enforce_constraints
from siftwell.operators.dimensions import build_dimension, replace_with_key
from siftwell.operators.ordering import Order, with_position
from siftwell.runtime import resolve_hadoop_path, map_concurrently
from siftwell.sources.tables import write_table

log = logging.getLogger(__name__)

REQUIRED_FIELDS = ("title", "price_gbp", "rating", "category")
BOOK_VALUES = ("title", "price_gbp", "price_inr", "rating", "in_stock")
BOOK_COLUMNS = ("book_id", *BOOK_VALUES, "category_id")
CATEGORY_COLUMNS = ("category_id", "category_name")

_PUBLISHED_MARKER = "_PUBLISHED"

CATALOG_RULES = {
    "categories": TableRules(not_null=CATEGORY_COLUMNS, unique=CATEGORY_COLUMNS),
    "books": TableRules(
        not_null=BOOK_COLUMNS,
        unique=["book_id"],
        foreign_keys={"category_id": ("categories", "category_id")},
    ),
}


@dataclass(frozen=True)
class StoredCatalog:
    """The tables of one load, read back from storage, and their row counts."""

    categories: DataFrame
    books: DataFrame
    quarantine: DataFrame
    written: dict[str, int]


def load_catalog(cleaned: DataFrame, order: Order, folder: str) -> StoredCatalog:
    """Publish a new version of the ``categories``, ``books`` and ``quarantine`` tables under ``folder``.

    Surrogate keys are deterministic: books are numbered in ``order`` and categories by name. Records
    missing a required field are quarantined. Nothing is written if a constraint is violated.

    Each load writes to its own folder and creates the publish marker last, so :func:`read_catalog`
    sees a consistent snapshot even if a load fails. Cleanup of older loads is left to a retention policy.
    """
    is_complete = all_of(map(isnotnull, REQUIRED_FIELDS))
    missing_fields = array_compact(
        array(*(when(col(name).isNull(), name) for name in REQUIRED_FIELDS))
    )

    keyed_df = with_position(
        cleaned.filter(is_complete).select(*order, *BOOK_VALUES, "category"),
        order,
        "book_id",
    )
    categories = build_dimension(keyed_df, "category", *CATEGORY_COLUMNS)
    tables = {
        "categories": categories,
        "books": replace_with_key(
            keyed_df, "category", categories, *CATEGORY_COLUMNS
        ).select(*BOOK_COLUMNS),
        "quarantine": cleaned.filter(~is_complete).withColumn(
            "missing_fields", missing_fields
        ),
    }
    enforce_constraints(tables, CATALOG_RULES)

    spark = cleaned.sparkSession
    load_path = _get_load_path(
        folder, max(_list_load_numbers(spark, folder), default=0) + 1
    )

    def write_and_count(name: str) -> tuple[DataFrame, int]:
        table = write_table(tables[name], f"{load_path}/{name}")
        return table, table.count()

    stored_tables, counts = zip(*map_concurrently(spark, write_and_count, tables))
    fs, marker_path = resolve_hadoop_path(spark, f"{load_path}/{_PUBLISHED_MARKER}")
    fs.createNewFile(marker_path)
    rows_written = dict(zip(tables, counts))
    log.info("Rows written under %s: %s", load_path, rows_written)
    return StoredCatalog(*stored_tables, rows_written)


def read_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read ``books`` and ``categories`` from the latest published load under ``folder``."""
    published = _list_load_numbers(spark, folder, f"/{_PUBLISHED_MARKER}")
    if not published:
        raise FileNotFoundError(f"No catalog has been loaded under {folder}")
    return {
        name: spark.read.parquet(f"{_get_load_path(folder, max(published))}/{name}")
        for name in CATALOG_RULES
    }


def _get_load_path(folder: str, load_number: int | str) -> str:
    return f"{folder}/load-{load_number}"


def _list_load_numbers(spark: SparkSession, folder: str, suffix: str = "") -> list[int]:
    fs, pattern = resolve_hadoop_path(spark, _get_load_path(folder, "[0-9]*") + suffix)
    paths = (
        status.getPath().toString().removesuffix(suffix)
        for status in fs.globStatus(pattern) or []
    )
    return [int(path.rpartition("-")[2]) for path in paths]
