"""Feature preprocessing fitted on training data only, as a pipeline stage that is saved with the model.

MLlib's built-in stages differ in ways that change results: its imputer uses an approximate median and
does not support strings, its scaler uses the sample standard deviation, and its encoder cannot both
drop the first category and encode unseen categories as all zeros.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple
from zlib import crc32

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    lit,
    log2,
    posexplode,
    try_element_at,
    zeroifnull,
)

from siftwell.functions.columns import (
    collection_literal,
    named,
    nan_to_null,
    require_columns,
)
from siftwell.operators.missing import compute_medians
from siftwell.operators.reshape import unpivot_non_missing
from siftwell.runtime import literal_table, run_concurrently

# Longer feature vectors are mostly zeros, so they are stored as sparse vectors.
MAX_DENSE_FEATURES = 64


class NumericFeature(NamedTuple):
    """A numeric column, imputed with the training median and standardized by the imputed training column."""

    column: str
    fill: float
    center: float
    scale: float

    def z_score(self) -> Column:
        """Return the imputed and standardized value of the raw column."""
        imputed = coalesce(
            nan_to_null(named(self.column).cast("double")), lit(self.fill)
        )
        return (imputed - self.center) / self.scale


class CategoricalFeature(NamedTuple):
    """A string column, imputed with the training mode and one-hot encoded without the first training category."""

    column: str
    fill: str
    flagged: list[str]

    def position(self) -> Column:
        """Return the 0-based one-hot index. The first category and unseen ones get one past the last index."""
        # Spark map lookups are linear scans, so the categories are hash-bucketed into small maps.
        buckets: list[dict[str, int]] = [{} for _ in range(len(self.flagged) // 4 + 1)]
        for index, category in enumerate(self.flagged):
            buckets[crc32(category.encode()) % len(buckets)][category] = index
        imputed = coalesce(named(self.column).cast("string"), lit(self.fill))
        bucket = collection_literal(buckets, "array<map<string,int>>")[
            F.crc32(imputed) % len(buckets)
        ]
        return coalesce(try_element_at(bucket, imputed), lit(len(self.flagged)))

    def flags(self) -> Column:
        """Return the one-hot encoding of the raw column as a 0/1 array."""
        zeros = array_repeat(lit(0), len(self.flagged))
        return F.slice(
            array_insert(zeros, self.position() + 1, 1), 1, len(self.flagged)
        )


def fit_numeric_features(df: DataFrame, columns: Sequence[str]) -> list[NumericFeature]:
    """Fit a numeric feature for each of ``columns`` that has at least one non-missing value."""
    medians = {
        name: median
        for name, median in compute_medians(df, columns).items()
        if median is not None
    }
    # The median is within one standard deviation of the mean, so centering on it limits cancellation in the variance.
    deviations = [
        zeroifnull(nan_to_null(named(name).cast("double")) - median)
        for name, median in medians.items()
    ]
    means = (
        _exact_means(df, [*deviations, *(dev * dev for dev in deviations)])
        if deviations
        else []
    )
    return [
        NumericFeature(
            name,
            median,
            median + mean_dev,
            math.sqrt(max(mean_sq_dev - mean_dev**2, 0)) or 1.0,
        )
        for (name, median), mean_dev, mean_sq_dev in zip(
            medians.items(), means, means[len(deviations) :]
        )
    ]


def _exact_means(df: DataFrame, terms: Sequence[Column]) -> list[float]:
    """Compute means that are bit-identical for any row order, which matters for values at a tree's split threshold.

    Doubles with the same exponent are summed as integers.
    """
    power = floor(log2(F.abs("value"))) - 53
    mantissa = (col("value") / F.pow(2.0, power)).try_cast("long").cast("decimal(28,0)")
    values = df.select(posexplode(array(*terms)).alias("term", "value"))
    sums, counts = Counter(), Counter()
    for term, exponent, total, count in (
        values.groupBy("term", power).agg(F.sum(mantissa), F.count("*")).collect()
    ):
        sums[term] += int(total or 0) * Fraction(2) ** (exponent if total else 0)
        counts[term] += count
    return [float(sums[term] / counts[term]) for term in range(len(terms))]


def fit_categorical_features(
    df: DataFrame, columns: Sequence[str]
) -> list[CategoricalFeature]:
    """Fit a categorical feature for each of ``columns`` that has at least one non-missing value."""
    value_counts = (
        unpivot_non_missing(df, columns, "string")
        .groupBy("column_name", "value")
        .count()
        .collect()
    )
    features = []
    for name in columns:
        if counts := {
            category: n
            for column, category, n in sorted(value_counts)
            if column == name
        }:
            features.append(
                CategoricalFeature(name, max(counts, key=counts.get), list(counts)[1:])
            )
    return features


class Preprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation values, scaling parameters and categories; see :class:`PreprocessorModel`."""

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns to fill and z-score",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to fill and flag",
        TypeConverters.toListString,
    )

    def __init__(self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
        super().__init__()
        self._set(numericCols=list(numeric), categoricalCols=list(categorical))

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        numeric_cols, categorical_cols = map(
            self.getOrDefault, ("numericCols", "categoricalCols")
        )
        features = run_concurrently(
            dataset.sparkSession,
            lambda: fit_numeric_features(dataset, numeric_cols),
            lambda: fit_categorical_features(dataset, categorical_cols),
        )
        return PreprocessorModel(*features, [*numeric_cols, *categorical_cols])


class PreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``features`` vector to any DataFrame with the input columns: z-scores first, then one-hot encodings."""

    numericFeatures = Param(
        Params._dummy(), "numericFeatures", "what was learned of each numeric column"
    )
    categoricalFeatures = Param(
        Params._dummy(), "categoricalFeatures", "what was learned of each text column"
    )
    inputCols = Param(
        Params._dummy(), "inputCols", "the raw columns that a table must have"
    )

    def __init__(
        self,
        numeric: Sequence[NumericFeature] = (),
        categorical: Sequence[CategoricalFeature] = (),
        inputs: Sequence[str] = (),
    ):
        super().__init__()
        self._set(
            numericFeatures=list(numeric),
            categoricalFeatures=list(categorical),
            inputCols=list(inputs),
        )

    def numeric(self) -> list[NumericFeature]:
        """Return the numeric features in vector order."""
        return [
            NumericFeature(*fields) for fields in self.getOrDefault("numericFeatures")
        ]

    def categorical(self) -> list[CategoricalFeature]:
        """Return the categorical features in vector order."""
        return [
            CategoricalFeature(*fields)
            for fields in self.getOrDefault("categoricalFeatures")
        ]

    def feature_names(self) -> list[str]:
        """Return the name of each vector position, such as ``age`` or ``sex_male``."""
        return [name for name, *_ in self._positions()]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector position, with its fitted parameters."""
        return literal_table(
            spark,
            [
                (name, position, *params)
                for position, (name, *params) in enumerate(self._positions(), start=1)
            ],
            "feature string, feature_pos long, fill_number double, center double, scale double, fill_text string",
        )

    def z_score(self, column: str) -> Column:
        """Return a numeric column's z-score, or null if the column had no values in the training data."""
        matches = (
            feature.z_score() for feature in self.numeric() if feature.column == column
        )
        return next(matches, lit(None).cast("double"))

    def flags(self, column: str) -> Column:
        """Return a categorical column's one-hot encoding as an array."""
        matches = (
            feature.flags()
            for feature in self.categorical()
            if feature.column == column
        )
        return next(matches, array().cast("array<int>"))

    def feature_array(self) -> Column:
        """Return all features as an array of doubles."""
        z_scores = array(*(feature.z_score() for feature in self.numeric())).cast(
            "array<double>"
        )
        return concat(z_scores, *(feature.flags() for feature in self.categorical()))

    def _positions(self) -> list[tuple]:
        return [(*feature, None) for feature in self.numeric()] + [
            (f"{feature.column}_{category}", None, None, None, feature.fill)
            for feature in self.categorical()
            for category in feature.flagged
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getOrDefault("inputCols"))
        attrs = [
            {"idx": position, "name": name}
            for position, name in enumerate(self.feature_names())
        ]
        metadata = (
            {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
            if attrs
            else {}
        )
        df = dataset.drop("features")
        if len(attrs) > MAX_DENSE_FEATURES:
            return self._with_sparse_features(df).withMetadata("features", metadata)
        return df.select(
            "*",
            array_to_vector(self.feature_array()).alias("features", metadata=metadata),
        )

    def _with_sparse_features(self, df: DataFrame) -> DataFrame:
        z_scores = {
            f"_z_score_{index}": feature.z_score()
            for index, feature in enumerate(self.numeric())
        }
        df = df.withColumns(z_scores)
        feature_cols = list(z_scores)
        for feature in (feature for feature in self.categorical() if feature.flagged):
            feature_cols.append(f"_flags_{len(feature_cols)}")
            # With the category count in the metadata, the encoder fits without a scan. It drops the last category.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(feature.flagged) + 1}
            }
            df = df.select(
                "*", feature.position().alias("_position", metadata=metadata)
            )
            df = (
                OneHotEncoder(inputCol="_position", outputCol=feature_cols[-1])
                .fit(df)
                .transform(df)
                .drop("_position")
            )
        return (
            VectorAssembler(inputCols=feature_cols, outputCol="features")
            .transform(df)
            .drop(*feature_cols)
        )
