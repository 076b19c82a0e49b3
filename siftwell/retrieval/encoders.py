"""Text embedding encoders. Documents and queries must use the same encoder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

DEFAULT_DIMS = 384

EncodeBatch = Callable[[list[str]], Sequence[Sequence[float]]]


class Encoder(Protocol):
    """Interface for encoding text as vectors of dimension ``dims``."""

    dims: int

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        """Add or replace ``embedding``, a float array column that is null when ``text`` is null."""


@dataclass(frozen=True)
class HashingEncoder:
    """Encodes text as L2-normalized, hashed character 4-gram counts, without a model or Python UDF.

    Subword n-grams (Bojanowski et al., 2017) let "cancellation" match "cancel", and a single hash
    collision does not make unrelated words similar. Stop words are removed unless the text contains
    only stop words. Use a pretrained encoder if you need synonym matching.
    """

    dims: int = DEFAULT_DIMS

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        """See :meth:`Encoder.encode`."""
        words = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
        )
        remover = StopWordsRemover(
            inputCol="_words", outputCol="_content", caseSensitive=True
        )
        df = remover.transform(df.withColumn("_words", words))

        tokens = when(size("_content") > 0, col("_content")).otherwise(col("_words"))
        delimited_tokens = concat(lit("<"), array_join(tokens, "> <"), lit(">"))
        ngrams = regexp_extract_all(delimited_tokens, lit("(?=([^ ]{4}|<[^ ]>))"), 1)
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="_counts", numFeatures=self.dims
        )
        df = hashing_tf.transform(df.withColumn("_terms", ngrams))
        df = Normalizer(inputCol="_counts", outputCol="_unit").transform(df)

        embedding = when(text.isNotNull(), vector_to_array("_unit", "float32"))
        return df.withColumn("embedding", embedding).drop(
            "_words", "_content", "_terms", "_counts", "_unit"
        )


@dataclass(frozen=True)
class BatchEncoder:
    """Wraps a user-supplied encoder. Each task calls ``load`` once to get a batch encoding function."""

    load: Callable[[], EncodeBatch]
    dims: int = DEFAULT_DIMS

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        """See :meth:`Encoder.encode`. Texts are deduplicated within each batch before encoding."""

        @arrow_udf("array<float>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for batch in batches:
                dict_array = batch.dictionary_encode()
                texts = dict_array.dictionary.to_pylist()
                vectors = np.asarray(
                    encode(texts) if texts else np.empty((0, self.dims)),
                    dtype=np.float32,
                )
                if vectors.shape != (len(texts), self.dims):
                    raise ValueError(
                        f"Expected {len(texts)} vectors of width {self.dims}, got {vectors.shape}"
                    )
                offsets = np.arange(len(texts) + 1) * self.dims
                yield pa.ListArray.from_arrays(offsets, vectors.ravel()).take(
                    dict_array.indices
                )

        # Mark the UDF nondeterministic so Catalyst does not duplicate the expensive call in downstream filters.
        return df.withColumn("embedding", encode_batches.asNondeterministic()(text))


def sentence_encoder(model: str, dims: int = DEFAULT_DIMS) -> BatchEncoder:
    """Create an encoder from a pretrained model name or path. Executors need ``sentence-transformers``."""

    def load() -> EncodeBatch:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "Install sentence-transformers on the executors, or use HashingEncoder"
            ) from error
        return SentenceTransformer(model).encode

    return BatchEncoder(load, dims)
