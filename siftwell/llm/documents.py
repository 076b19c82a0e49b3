"""The document schema shared by all operators, and helpers for joining results back to documents.

A documents table has an integer ``doc_id`` and a ``text`` column. Other columns may have any name and
are passed through, unless a result column of the same name replaces them. The join key is the id
plus a hash of the text, so results match the correct row even when ids are null or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from siftwell.operators.joins import join_groups
from siftwell.operators.ordering import top_n_per_group
from siftwell.runtime import hint_hash_join_if_small

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ("doc_id", "text_key")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def select_keyed_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the document key columns, ``text`` and any ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("long"),
        xxhash64("text").alias("text_key"),
        "text",
        *extra_cols,
    )


def _alias_passthrough_columns(
    documents: DataFrame,
) -> tuple[DataFrame, dict[str, Column]]:
    """Add ``text_key`` and alias passthrough columns to avoid name collisions.

    Return the DataFrame and a mapping from each original name to its aliased column.
    """
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"_carried_{position}"
        for position, name in enumerate(documents.columns)
    ]
    keyed_df = documents.toDF(*aliases).withColumn("text_key", xxhash64("text"))
    return keyed_df, dict(zip(documents.columns, map(F.col, aliases)))


def join_document_results(
    documents: DataFrame,
    results_df: DataFrame,
    result_cols: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``results_df`` on the document key and add ``result_cols``, which may use its columns and ``text``.

    The document texts are not shuffled if ``results_df`` is small enough to broadcast.
    """
    keyed_df, original_cols = _alias_passthrough_columns(documents)
    columns = {
        name.lower() if name.lower() in result_cols else name: col
        for name, col in original_cols.items()
    }
    joined_df = join_groups(keyed_df, hint_hash_join_if_small(results_df), DOC_KEY, how)
    return joined_df.select(
        *(col.alias(name) for name, col in (columns | dict(result_cols)).items())
    )


def drop_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text. Texts are shuffled only if there are duplicate ids."""
    if (
        documents.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return documents
    keyed_df, original_cols = _alias_passthrough_columns(documents)
    deduplicated_df = top_n_per_group(
        keyed_df, DOC_KEY, [xxhash64(to_json(struct(*original_cols.values())))], 1
    )
    return deduplicated_df.select(
        *(col.alias(name) for name, col in original_cols.items())
    )
