"""Document selection, indexing and search for the retrieval corpus."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    get,
    left,
    length,
    octet_length,
    posexplode,
    when,
)

from siftwell.functions.text import has_text, strip
from siftwell.functions.vectors import is_finite_vector, is_finite_nonzero_vector
from siftwell.operators.constraints import (
    ConstraintError,
    TableRules,
    enforce_constraints,
)
from siftwell.operators.joins import join_salted
from siftwell.operators.neighbours.cosine import CosineSearch
from siftwell.operators.ordering import latest_per_key
from siftwell.retrieval.encoders import Encoder, HashingEncoder
from siftwell.runtime import MAX_BROADCAST_BYTES, materialize
from siftwell.sources.tables import write_table
from siftwell.sources.text_files import read_text_files

log = logging.getLogger(__name__)

DOCUMENT_PREFIX = "doc_"
DOCUMENT_SUFFIX = ".txt"
DOCUMENTS_PER_ANSWER = 3

# Dimension of the precomputed embeddings for questions, policy files and help articles.
PRECOMPUTED_EMBEDDING_DIMS = 64

REVISION_VERSION_COLUMNS = ("saved_at", "revision_id")


def extract_documents(
    files: DataFrame, prefix: str = DOCUMENT_PREFIX, suffix: str = DOCUMENT_SUFFIX
) -> DataFrame:
    """Derive ``doc_id``, ``source`` and a trimmed ``doc_text`` from ``file_name`` and ``file_text``.

    Each file becomes one document, without chunking. Blank files and files whose names do not
    match ``prefix`` and ``suffix`` are skipped.
    """
    name = col("file_name")
    text = col("file_text")
    matching_files = files.filter(
        name.startswith(prefix) & name.endswith(suffix) & has_text(text)
    )
    return matching_files.select(
        left(name, length(name) - len(suffix)).alias("doc_id"),
        name.alias("source"),
        strip(text).alias("doc_text"),
        *files.drop("file_name", "file_text").columns,
    )


def index_folder(
    spark: SparkSession,
    folder: str,
    index_path: str,
    encoder: Encoder | None = None,
    prefix: str = DOCUMENT_PREFIX,
    suffix: str = DOCUMENT_SUFFIX,
) -> DataFrame:
    """Encode the matching text files in ``folder`` and overwrite the index at ``index_path``."""
    files = read_text_files(spark, folder, f"{prefix}*{suffix}")
    return write_index(
        extract_documents(files, prefix, suffix),
        index_path,
        encoder or HashingEncoder(),
    )


def write_index(documents: DataFrame, index_path: str, encoder: Encoder) -> DataFrame:
    """Encode documents and write the index.

    Null or duplicate IDs and invalid vectors fail validation, leaving any existing index intact.
    """
    encoded = materialize(encoder.encode(documents, col("doc_text")))
    if invalid_count := encoded.filter(
        ~is_finite_vector(col("embedding"), encoder.dims)
    ).count():
        raise ConstraintError(
            f"{invalid_count} vector(s) do not hold exactly {encoder.dims} finite numbers"
        )
    enforce_constraints(
        {"index": encoded},
        {"index": TableRules(not_null=["doc_id"], unique=["doc_id"])},
    )
    index = write_table(encoded, index_path)
    log.info("Indexed %d documents at %s", index.count(), index_path)
    return index


def build_index_entries(
    revisions: DataFrame, dims: int = PRECOMPUTED_EMBEDDING_DIMS
) -> DataFrame:
    """Convert article revisions to index entries.

    A revision with blank text or an invalid vector becomes a tombstone, with null ``doc_text``
    and ``embedding``.
    """
    text = col("article_text")
    embedding = col("embedding")
    is_searchable = has_text(text) & is_finite_nonzero_vector(embedding, dims)
    return revisions.select(
        "article_id",
        *REVISION_VERSION_COLUMNS,
        when(is_searchable, strip(text)).alias("doc_text"),
        when(is_searchable, embedding).alias("embedding"),
    )


def filter_searchable(latest_entries: DataFrame) -> DataFrame:
    """Drop articles whose latest entry has a null embedding, without falling back to older revisions."""
    return latest_entries.dropna(subset="embedding").select(
        "article_id", "revision_id", "doc_text", "embedding"
    )


def get_current_articles(
    revisions: DataFrame, dims: int = PRECOMPUTED_EMBEDDING_DIMS
) -> DataFrame:
    """Return ``(article_id, revision_id, doc_text, embedding)`` for the currently searchable articles."""
    return filter_searchable(
        latest_per_key(
            build_index_entries(revisions, dims),
            ["article_id"],
            REVISION_VERSION_COLUMNS,
        )
    )


class Corpus:
    """Documents ``(doc_id, doc_text, embedding)``, materialized once and reused across searches."""

    def __init__(
        self,
        documents: DataFrame,
        dims: int,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.documents = materialize(
            documents.select("doc_id", "doc_text", "embedding")
        )
        self.dims = dims
        self._max_broadcast_bytes = max_broadcast_bytes
        points = self.documents.select("doc_id", "embedding").toDF("point_id", "vector")
        self._search = CosineSearch(points, dims, max_broadcast_bytes)

    @classmethod
    def of_embedded_files(
        cls, files: DataFrame, dims: int = PRECOMPUTED_EMBEDDING_DIMS
    ) -> Corpus:
        """Build a corpus from document files that have a valid precomputed ``embedding``."""
        return cls(
            extract_documents(files).filter(
                is_finite_nonzero_vector(col("embedding"), dims)
            ),
            dims,
        )

    def prepare(self, k: int = DOCUMENTS_PER_ANSWER) -> None:
        """Prepare the corpus for repeated top-``k`` searches."""
        self._search.prepare(k)

    def with_hits(
        self, questions: DataFrame, vector: Column, k: int = DOCUMENTS_PER_ANSWER
    ) -> DataFrame:
        """Add ``retrieved_ids`` and ``distances``, nearest first. Both are empty for a null vector."""
        retrieved = self._search.with_hits(questions, "question_id", vector, k)
        hit_columns = {
            "retrieved_ids": col("hits.point_id"),
            "distances": col("hits.distance"),
        }
        return retrieved.withColumns(hit_columns).drop("hits")

    def with_passages(
        self, retrieved: DataFrame, passage: Column, max_passages: int
    ) -> DataFrame:
        """Add ``passages`` by evaluating ``passage`` on the top ``max_passages`` retrieved documents.

        Joining once per rank keeps one row per question and avoids a shuffle to regroup the text.
        """
        passage_columns = [f"_passage_{rank}" for rank in range(max_passages)]
        for rank, column_name in enumerate(passage_columns):
            passages = self.documents.select(
                col("doc_id").alias("_doc_id"), passage.alias(column_name)
            )
            retrieved = retrieved.withColumn("_doc_id", get("retrieved_ids", rank))
            if self._texts_are_small:
                retrieved = retrieved.join(broadcast(passages), "_doc_id", "left")
            else:
                retrieved = join_salted(
                    materialize(retrieved), passages, ["_doc_id"], "left"
                )
        return retrieved.withColumn(
            "passages", array_compact(array(*passage_columns))
        ).drop("_doc_id", *passage_columns)

    @cached_property
    def _texts_are_small(self) -> bool:
        (total_bytes,) = self.documents.agg(
            F.sum(octet_length(concat_ws(" ", "doc_id", "doc_text")))
        ).first()
        return (total_bytes or 0) <= self._max_broadcast_bytes


def explode_hits(retrieved: DataFrame) -> DataFrame:
    """Explode the result of :meth:`Corpus.with_hits` into ``(question_id, rnk, doc_id, distance)`` rows."""
    hits = retrieved.select(
        "question_id", "distances", posexplode("retrieved_ids").alias("at", "doc_id")
    )
    rank = (col("at") + 1).cast("long")
    distance = get("distances", "at")
    return hits.select(
        "question_id", rank.alias("rnk"), "doc_id", distance.alias("distance")
    )
