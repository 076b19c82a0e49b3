"""Utilities for word spans, where ``start`` is 0-based and ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
    when,
    zip_with,
)

from siftwell.llm.batches import map_texts, raw_bytes, iter_text_slices

SPANS_TYPE = "array<struct<start:int,end:int>>"
_MAX_SPAN_END = 2**31 - 1


def merge_spans(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per group with a sorted ``spans`` array."""
    window = Window.partitionBy(*group_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def complement_spans(spans: Column) -> Column:
    """Return the gaps before, between and after ``spans``, which must be sorted and non-overlapping."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], _MAX_SPAN_END)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(texts)
    is_space = _is_space(data)
    after_boundary = np.concatenate([[True], is_space])
    after_boundary[offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(np.flatnonzero(after_boundary[:-1] & ~is_space), offsets)
        )
    )


def length_in_words(text: Column) -> Column:
    """Count words without materializing them. This is the ``end`` of a full-text span, or 0 for null."""
    return map_texts(text, _count_words, "long")


def _slice_text(text: bytes, spans: list[dict]) -> list[bytes]:
    is_space = _is_space(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.concatenate(
        [[0], np.flatnonzero(is_space[:-1] & ~is_space[1:])[1:], [len(text)]]
    )
    return [
        text[slice(*word_offsets.take([span["start"], span["end"]], mode="clip"))]
        for span in spans
    ]


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text verbatim, including trailing whitespace. Return null if ``spans`` is null."""

    def extract_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, span_batch in batches:
            for row_slice, texts in iter_text_slices(text_batch):
                pairs = zip(
                    texts.cast(pa.binary()).to_pylist(),
                    span_batch[row_slice].to_pylist(),
                )
                yield pa.array(
                    [
                        row_spans and _slice_text(data, row_spans)
                        for data, row_spans in pairs
                    ],
                    pa.list_(pa.string()),
                )

    return arrow_udf(extract_spans, "array<string>")(
        when(spans.isNotNull(), text), spans
    )
