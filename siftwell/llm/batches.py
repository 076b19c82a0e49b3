"""Array helpers for processing a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# Odd multipliers from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield slices of whole texts, about ``max_bytes`` each, to keep intermediate arrays small. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to one slice of texts at a time in an Arrow UDF, returning a ``return_type`` column."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, max_bytes):
                yield func(texts)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(map_slices, return_type).asNondeterministic()(text)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as dense, zero-based integer codes."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys. Faster than ``np.unique`` for mostly distinct integers."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize pairs of dense codes. Unlike hashes, the results never collide but are only valid within a batch."""
    return factorize_keys(left * (right.max(initial=0) + 1) + right)


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit hashes into one 64-bit hash."""
    mixed = left * _GOLDEN_RATIO_64
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words and stored as a flat array of vocabulary indices."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        offsets = sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def padded(self, width: int) -> TokenizedTexts:
        """Return a copy with each text right-padded with empty words to at least ``width`` words."""
        pad_counts = np.maximum(width - self.counts, 0)
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return TokenizedTexts(
            codes, vocabulary, sizes_to_offsets(self.counts + pad_counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``codes`` of every ``width``-word window within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        return text_idx, np.arange(len(text_idx)) + np.repeat(
            (self.offsets - sizes_to_offsets(n_windows))[:-1], n_windows
        )
