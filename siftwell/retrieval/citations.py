"""Validate model citations against the retrieved documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    size,
    sort_array,
    when,
)

from siftwell.operators.joins import lookup_join
from siftwell.runtime import materialize


def audit_citations(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``n_cited``, ``unknown_ids``, ``unretrieved_ids`` and ``verdict`` for each question.

    ``responses`` must contain ``question_id``, ``succeeded``, ``sources`` and ``retrieved_ids``.
    A citation is unknown if its ``doc_id`` has no exact match in ``documents``, and unretrieved if
    the document exists but was not retrieved for the question. Verdicts, in order of precedence,
    are ``failed``, ``no_sources``, ``unknown_source``, ``not_retrieved`` and ``grounded``.
    """
    # Materialize first, because evaluating the responses twice would repeat the model calls.
    materialized = materialize(
        responses.select("question_id", "succeeded", "sources", "retrieved_ids")
    )
    citations = materialized.withColumn(
        "doc_id", explode_outer(array_distinct("sources"))
    ).drop("sources")
    known_ids = documents.select("doc_id", lit(True).alias("known")).distinct()

    def collect_doc_ids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("doc_id"))))

    audited = (
        lookup_join(citations, known_ids, ["doc_id"], "left")
        .groupBy("question_id", "succeeded")
        .agg(
            count("doc_id").alias("n_cited"),
            collect_doc_ids(col("known").isNull()).alias("unknown_ids"),
            collect_doc_ids(
                col("known") & ~array_contains("retrieved_ids", col("doc_id"))
            ).alias("unretrieved_ids"),
        )
    )
    verdict = (
        when(~col("succeeded"), "failed")
        .when(col("n_cited") == 0, "no_sources")
        .when(size("unknown_ids") > 0, "unknown_source")
        .when(size("unretrieved_ids") > 0, "not_retrieved")
        .otherwise("grounded")
    )
    return audited.withColumn("verdict", verdict).drop("succeeded")
