"""Five-stage pipeline that turns raw documents into a weighted, tokenized training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns and keep ``n_chars`` in sync with the text. See each operator
for how it handles null and empty texts, null ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from siftwell.llm.bpe import BytePairCodec
from siftwell.llm.jaccard import drop_near_duplicates
from siftwell.llm.line_templates import drop_recurring_lines
from siftwell.llm.queries import read_corpus_table, build_standard_mix, toxicity_model
from siftwell.llm.toxicity import drop_toxic
from siftwell.runtime import materialize
from siftwell.session import build_session


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring lines only in the first document containing them, so one of each near-duplicate group stays intact.

    No rows are dropped, even if their text is null or becomes empty.
    """
    return _refresh_char_count(
        drop_recurring_lines(docs, keep_first=True, counts=False)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document yields up to three rows, each with its sampled words.

    Documents with no words are never sampled.
    """
    return _refresh_char_count(build_standard_mix(docs).taken_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, token ``ids``, ``n_tokens`` and a round-trip flag.

    Null text produces no tokens.
    """
    encoded_df = docs.select(
        "doc_id",
        "source",
        "text",
        BytePairCodec(spark).round_trip(col("text")).alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        "source",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into a weighted, tokenized training corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument("--out", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("siftwell corpus"), args.data).write.parquet(args.out)
