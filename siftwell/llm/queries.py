"""Queries that run each operator on a full table in a data directory, using production settings.

Texts and token ids are returned as hashes, which are enough to compare two runs or two implementations.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from siftwell.llm.bpe import BytePairCodec
from siftwell.llm.compression import QualityRules
from siftwell.llm.jaccard import cluster_near_duplicates
from siftwell.llm.line_templates import drop_recurring_lines
from siftwell.llm.mixing import Mix, Mixer, compute_document_sizes, source_sizes
from siftwell.llm.permutation_index import nearest_neighbours
from siftwell.llm.suffix_trees import remove_repeated_spans
from siftwell.llm.token_files import TokenWriter, read_documents
from siftwell.llm.toxicity import NgramClassifier, fit_classifier, score_documents
from siftwell.runtime import materialize, scratch_path

NEIGHBOURS = 20
QUERY_EVERY = 20
SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> NgramClassifier:
    """Train a classifier on the labelled documents, holding out a quarter of the ids for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_classifier(read_corpus_table(spark, data_dir), train_labels)


def build_standard_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix, assigning weights 1, 2, 3, 1, ... to sources sorted by name, nulls last."""
    document_sizes = compute_document_sizes(documents)
    sources = sorted(
        source_sizes(document_sizes), key=lambda source: (source is None, source)
    )
    return Mixer().mix(document_sizes, dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    scored = score_documents(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    return drop_recurring_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def permutation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and hash the remaining text."""
    # The pattern skips single spaces, which are nearly all of the whitespace and need no replacement.
    normalized_text = trim(regexp_replace("text", r"\x20\s+|[\x09-\x0D]\s*", " "))
    deduplicated = remove_repeated_spans(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    usage = build_standard_mix(read_corpus_table(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids, decode them again, and hash both results."""
    round_trip = BytePairCodec(spark).round_trip(col("text")).alias("coded")
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            _sha256(array_join(col("coded.ids").cast("array<string>"), ",")).alias(
                "ids_sha256"
            ),
            _sha256(col("coded.decoded")).alias("decoded_sha256"),
        )
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    documents = read_corpus_table(spark, data_dir)
    rules = QualityRules()
    metrics = materialize(rules.measure(documents.select("doc_id", "text")))
    assessed = rules.fitted(metrics, measured=True).assess(metrics, measured=True)
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and summarize each document."""
    output_dir = scratch_path(spark, "tokens")
    TokenWriter(END_ID).write(read_corpus_table(spark, data_dir), output_dir)
    read_back = read_documents(spark, output_dir, as_bytes=True)
    return read_back.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
