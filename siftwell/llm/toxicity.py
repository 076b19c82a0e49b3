"""Toxicity scoring with a linear model on character n-grams (Wang and Manning, 2012).

Each feature is the square root of a lowercased n-gram's rate in the text, scaled by the n-gram's naive
Bayes log-count ratio. Spark counts the n-grams by class and MLlib fits a logistic regression on
them. Scoring takes a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, log1p, zeroifnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from siftwell.functions.draws import DEFAULT_SEED, random_bits
from siftwell.llm.batches import map_texts, sizes_to_offsets, iter_text_slices
from siftwell.runtime import broadcast_if_small, literal_table, materialize

TOXICITY_THRESHOLD = 0.3
NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
PASSAGE_CHARS = 8_192

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18
# Rates are per _RATE_CHARS characters. Adding _EXTRA_CHARS to each length avoids inflated rates in short texts.
_RATE_CHARS, _EXTRA_CHARS = 1_000, 500
# Rates are summed as fixed-point integers, so the sums do not depend on row order.
_RATE_FRACTIONS = 64
_ROWS_PER_FITTING_TASK = 10_000

_Rates = tuple[np.ndarray, np.ndarray, np.ndarray]


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the row index and hash bucket of every n-gram. Texts are space-padded."""
    padding = " " * (NGRAM_SIZES[-1] - 1)
    padded = [f" {text}{padding}" for text in pc.utf8_lower(texts).to_pylist()]
    row_indices = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    code_points = np.maximum(
        np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), np.uint32),
        ord(" "),
    )
    hashes = np.zeros(len(row_indices), np.uint32)
    for size in range(1, NGRAM_SIZES[-1] + 1):
        hashes += code_points[size - 1 : size - 1 + len(row_indices)]
        hashes *= _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            yield row_indices, hashes >> (32 - BUCKET_BITS)


def _compute_sqrt_rates(
    texts: pa.Array, occurrences: Iterator[tuple[np.ndarray, np.ndarray]]
) -> _Rates:
    """Return each distinct (row index, value) pair with the square root of the value's rate in that text."""
    packed = np.concatenate(
        [rows << BUCKET_BITS | values for rows, values in occurrences]
    )
    keys, counts = np.unique(packed, return_counts=True)
    rows = keys >> BUCKET_BITS
    values = keys & (1 << BUCKET_BITS) - 1
    return (
        rows,
        values,
        np.sqrt(
            counts
            * _RATE_CHARS
            / (pc.utf8_length(texts).to_numpy()[rows] + _EXTRA_CHARS)
        ),
    )


def _split_passages(text: str) -> list[str]:
    """Split the text evenly into passages of bounded length, with enough overlap to preserve every n-gram."""
    num_passages = len(text) // PASSAGE_CHARS + 1
    stride = math.ceil(len(text) / num_passages)
    return [
        text[i * stride : (i + 1) * stride + NGRAM_SIZES[-1]]
        for i in range(num_passages)
    ]


class _FeatureExtractor:
    """Extracts (row index, feature index, sqrt rate) for selected buckets. The lookup array is built in the task."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._feature_of: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> _Rates:
        if self._feature_of is None:
            self._feature_of = np.full(1 << BUCKET_BITS, -1, np.int32)
            self._feature_of[self._buckets] = np.arange(len(self._buckets))
        return _compute_sqrt_rates(texts, self._hits(texts))

    def _hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_indices, buckets in _ngram_buckets(texts):
            feature_indices = self._feature_of.take(buckets)
            matches = np.flatnonzero(feature_indices >= 0)
            yield row_indices[matches], feature_indices[matches]


@dataclass(frozen=True)
class NgramClassifier:
    """A fitted classifier: the selected n-gram buckets with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as an empty string.

        A long text gets its maximum passage score, so that clean passages cannot mask a toxic one.
        """
        extractor = _FeatureExtractor(self.buckets)
        coefs = self.ratios * self.weights
        intercept = self.intercept

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            passages = pa.array(
                map(_split_passages, texts.to_pylist()), pa.list_(pa.string())
            )
            margins = np.full(len(passages.values), intercept)
            for row_slice, chunk in iter_text_slices(passages.values, _SLICE_BYTES):
                row_indices, feature_indices, rates = extractor(chunk)
                margins[row_slice] += np.bincount(
                    row_indices, coefs[feature_indices] * rates, len(chunk)
                )
            max_margins = np.maximum.reduceat(margins, passages.offsets.to_numpy()[:-1])
            return pa.array(np.exp(-np.logaddexp(0, -max_margins)))

        return map_texts(text, predict_probabilities, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        row = (
            self.buckets.tolist(),
            self.ratios.tolist(),
            self.weights.tolist(),
            self.intercept,
        )
        schema = "buckets array<int>, ratios array<double>, weights array<double>, intercept double"
        literal_table(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramClassifier:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.buckets, np.int32),
            np.array(row.ratios),
            np.array(row.weights),
            row.intercept,
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the square-root rates by bucket and class within one partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            row_indices, buckets, rates = _compute_sqrt_rates(
                texts, _ngram_buckets(texts)
            )
            flat_indices = (
                batch["label"][row_slice].to_numpy()[row_indices] << BUCKET_BITS
                | buckets
            )
            np.add.at(
                counts.ravel(),
                flat_indices,
                np.rint(rates * _RATE_FRACTIONS).astype(np.int32),
            )
    observed = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": observed,
            "negative": counts[0, observed],
            "positive": counts[1, observed],
        }
    )


def _select_ngram_features(
    examples: DataFrame, max_features: int, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that best separate the classes according to a G-test, and their log-count ratios."""
    classes = ("negative", "positive")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket int, negative int, positive int"
    )
    sum_exprs = [(F.sum(name) / _RATE_FRACTIONS).alias(name) for name in classes]
    counts = materialize(partial_counts.groupBy("bucket").agg(*sum_exprs))
    class_totals = dict(zip(classes, counts.agg(*map(F.sum, classes)).first()))
    priors = {
        name: total / sum(class_totals.values()) for name, total in class_totals.items()
    }
    bucket_total = col("negative") + col("positive")
    g_stat = 2 * sum(
        zeroifnull(col(name) * log(col(name) / (bucket_total * priors[name])))
        for name in priors
    )
    # A single pseudocount is split in proportion to class size, so an unseen n-gram has a log-count ratio of 0.
    log_ratio = log1p(col("positive") / priors["positive"]) - log1p(
        col("negative") / priors["negative"]
    )
    top_buckets = (
        counts.where(g_stat >= min_g_statistic)
        .orderBy(g_stat.desc(), "bucket")
        .limit(max_features)
    )
    selected = top_buckets.select("bucket", log_ratio.alias("ratio")).toArrow()
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    extractor = _FeatureExtractor(buckets)
    fields = list(to_arrow_type(VectorUDT()))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                row_indices, feature_indices, rates = extractor(texts)
                offsets = sizes_to_offsets(
                    np.bincount(row_indices, minlength=len(texts))
                )
                sparse_arrays = [
                    np.zeros(len(texts), np.int8),
                    np.full(len(texts), len(buckets), np.int32),
                    pa.ListArray.from_arrays(
                        offsets, feature_indices.astype(np.int32), fields[2].type
                    ),
                    pa.ListArray.from_arrays(
                        offsets, ratios[feature_indices] * rates, fields[3].type
                    ),
                ]
                vectors = pa.StructArray.from_arrays(sparse_arrays, fields=fields)
                yield pa.record_batch(
                    {"label": batch["label"][row_slice], "features": vectors}
                )

    return examples.mapInArrow(
        encode_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 50_000,
    max_features: int = 30_000,
    min_g_statistic: float = 8.0,
    l2_penalty: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> NgramClassifier:
    """Fit a classifier on the documents whose ``doc_id`` has a 0 or 1 in ``label_col`` of ``labels``.

    At most ``max_training_rows`` labelled ids are sampled, using a seeded hash. The features are
    the top ``max_features`` n-grams by G statistic, among those that reach ``min_g_statistic``, and
    ``l2_penalty`` is the regularization strength. Null ids and other labels are ignored, an id with
    both labels counts as 1, and texts are deduplicated per label. With only one class or no
    informative n-gram, every text scores roughly the positive rate; without labels, roughly 0.
    """
    valid = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sampled = valid.orderBy(
        random_bits(col("doc_id"), seed, "training"), "doc_id"
    ).limit(max_training_rows)
    labelled_texts = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled), "doc_id"
    )
    examples = materialize(labelled_texts.select("text", "label").distinct())
    num_rows, num_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()

    buckets = np.empty(0, np.int32)
    ratios = np.empty(0)
    if 0 < num_positive < num_rows:
        buckets, ratios = _select_ngram_features(
            examples, max_features, min_g_statistic
        )
    if not len(buckets):
        return NgramClassifier(
            buckets,
            ratios,
            ratios,
            math.log((num_positive + 1e-6) / (num_rows - num_positive + 1)),
        )

    vectors = materialize(_feature_vectors(examples, buckets, ratios))
    estimator = LogisticRegression(
        regParam=l2_penalty / num_rows, standardization=False, maxIter=60, tol=1e-4
    )
    model = estimator.fit(
        vectors.coalesce(math.ceil(num_rows / _ROWS_PER_FITTING_TASK))
    )
    return NgramClassifier(
        buckets, ratios, model.coefficients.toArray(), model.intercept
    )


def score_documents(
    documents: DataFrame, model: NgramClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column: 1 if the score is at least ``threshold``, else 0."""
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: NgramClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(model.score(col("text")) < threshold)
