"""Supervised learning task definitions and cached training sets for iterative learners."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from siftwell.functions.columns import named
from siftwell.ml.preprocessing import Preprocessor, PreprocessorModel
from siftwell.runtime import cached, repartition_deterministically

# Small training sets use small partitions until the partition count reaches the target parallelism.
SMALL_PARTITION_ROWS = 25_000
FULL_PARTITION_ROWS = 1_000_000
TARGET_PARALLELISM = 64

_NO_ROWS_MESSAGE = "There are no rows to learn from"

Learner = Callable[[DataFrame], Transformer]


@dataclass(frozen=True)
class Task:
    """The columns of a supervised learning task. ``key`` is a unique integer; unlisted columns are ignored."""

    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]

    def fit_preprocessor(self, df: DataFrame) -> PreprocessorModel:
        """Fit the preprocessor on ``df`` only."""
        return Preprocessor(self.numeric, self.categorical).fit(df)

    def examples(self, df: DataFrame, preprocessor: PreprocessorModel) -> DataFrame:
        """Transform raw rows into ``(key, label, features)``."""
        label = col(self.label).cast("double")
        return preprocessor.transform(df).select(
            col(self.key).alias("key"), label.alias("label"), "features"
        )

    def fit(self, df: DataFrame, learner: Learner) -> PipelineModel:
        """Fit a preprocessor and a model on raw rows, and return a pipeline that accepts raw rows."""
        preprocessor = self.fit_preprocessor(df)
        return PipelineModel([preprocessor, learner(self.examples(df, preprocessor))])


@contextmanager
def training_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache the examples within the context, partitioned deterministically so that sampling is reproducible.

    Examples that are already cached are yielded unchanged, so that several learners can share one set.
    """
    if examples.is_cached:
        yield examples
        return
    num_rows = example_count(examples)
    num_partitions = max(
        min(num_rows / SMALL_PARTITION_ROWS, TARGET_PARALLELISM),
        num_rows / FULL_PARTITION_ROWS,
    )
    with cached(
        repartition_deterministically(examples, "key", math.ceil(num_partitions))
    ) as cached_df:
        cached_df.count()
        yield cached_df


def example_count(examples: DataFrame) -> int:
    """Return the number of examples. Raise ``ValueError`` if there are none."""
    if num_rows := examples.count():
        return num_rows
    raise ValueError(_NO_ROWS_MESSAGE)


def feature_count(examples: DataFrame) -> int:
    """Return the feature vector length. Raise ``ValueError`` if there are no examples."""
    if example := examples.select("features").first():
        return len(example.features)
    raise ValueError(_NO_ROWS_MESSAGE)


def predicted_label(probability: Column) -> Column:
    """Return 1 where the probability of class 1 exceeds 0.5, else 0."""
    return (probability > 0.5).cast("long")


def predict(classifier: Transformer, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and the ``predicted`` label.

    Accepts any fitted binary classifier or pipeline that outputs ``probability``, either as a
    scalar or, like MLlib's classifiers, as a vector of class probabilities.
    """
    scored_df = classifier.transform(df)
    probability = col("probability")
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    probability_df = scored_df.select(
        *map(named, df.columns), probability.alias("probability")
    )
    return probability_df.withColumn("predicted", predicted_label(col("probability")))
