"""Document quality filtering by compression ratio.

The compression ratio of prose falls in a band that depends mostly on its length. Text far below
that band is repetitive, and text far above it is noise, such as encoded data. The whole document
and its fixed-size chunks are each checked against the band for their length, so that averaging
cannot mask low-quality sections.

Bands that cover all prose are wide, so they are narrowed by fitting them to the corpus. Below about
a kilobyte, the compressor finds too few matches to separate prose from low-quality text. Noise is
therefore also detected by byte entropy, and symbol spam by symbol count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from siftwell.llm.batches import (
    TokenizedTexts,
    reduce_windows,
    map_texts,
    sizes_to_offsets,
    pair_codes,
    pair_hashes,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
COMPRESSION_LEVEL = 3
REPEAT_WINDOW = 3

# (min size in bytes, min ratio, max ratio) for prose in an alphabetic script, where the ratio is compressed
# over uncompressed size at zstandard level 3. These are outer limits; see QualityRules.fitted.
PROSE_BANDS = (
    (0, 0.35, 10.0),
    (128, 0.33, 1.00),
    (256, 0.30, 0.87),
    (512, 0.26, 0.77),
    (1_024, 0.23, 0.72),
    (2_048, 0.21, 0.68),
    (4_096, 0.20, 0.65),
    (16_384, 0.17, 0.62),
    (65_536, 0.12, 0.60),
)

# Histograms bin ratios to the nearest 0.001, with two length buckets per power of two.
_RATIO_STEPS = 1_000
_CLASS_STARTS = tuple(round(2 ** (i / 2)) for i in range(14, 62))
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "ratio": "double",
    "chunk_ratios": "array<double>",
    "evenness": "double",
    "chunk_evenness": "array<double>",
}


def _sum_per_text(words: TokenizedTexts, word_values: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(word_values)[words.offsets])


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _candidate_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start of each n-gram with a duplicate hash, a superset of those repeated within a text."""
    rows, starts = words.windows(REPEAT_WINDOW)
    hashes = reduce_windows(words.codes.astype(np.uint64), REPEAT_WINDOW, pair_hashes)[
        starts
    ]
    hashes = pair_hashes(hashes, rows.astype(np.uint64))
    is_duplicate = _is_duplicated(hashes)
    return rows[is_duplicate], starts[is_duplicate]


def _in_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    # Exact codes cost far more than hashes, so compute them only for candidates: by row, then word by word.
    ngram_codes, starts = _candidate_windows(words)
    for offset in range(REPEAT_WINDOW):
        ngram_codes = pair_codes(ngram_codes, words.codes[starts + offset])
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(ngram_codes)[ngram_codes] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _byte_entropy_ratio(text: bytes) -> float:
    """Return the Shannon entropy of the non-whitespace bytes, normalized by the maximum for the byte values present."""
    counts = np.bincount(np.frombuffer(text.translate(None, b" \t\n\v\f\r"), np.uint8))
    probs = counts[counts > 0] / counts.sum()
    return (
        -(probs * np.log2(probs)).sum() / np.log2(len(probs)) if len(probs) > 1 else 0.0
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents by quality.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams. Otherwise its compression ratio must
    be within its band and its normalized byte entropy must not exceed ``max_evenness``. The same
    two checks apply to its ``chunk_bytes``-sized chunks, of which a fraction of at most
    ``max_odd_chunks`` may fail. Chunks use ``chunk_band`` if set, or else the band for their length.
    Finally, a document may have at most ``max_symbol_percent`` symbols per 100 words.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunks: float = 0.25
    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_band: tuple[float, float] | None = None
    max_evenness: float = 0.97
    max_symbol_percent: int = 25

    def measure(self, documents: DataFrame) -> DataFrame:
        """Add quality metrics to every row, replacing ``text`` with its size ``n_bytes`` and hash ``text_key``.

        Computing the metrics dominates the cost. To do it only once, persist the result and pass it to
        :meth:`fitted` and :meth:`assess` with ``measured=True``. It can be reused by any rules with the
        same ``chunk_bytes``.
        """
        summary_cols = {"n_bytes": octet_length("text"), "text_key": xxhash64("text")}
        return self._with_measures(documents).withColumns(summary_cols).drop("text")

    def fitted(
        self,
        documents: DataFrame,
        n_stddevs: float = 4.0,
        min_margin: float = 0.06,
        min_texts: int = 20,
        *,
        measured: bool = False,
    ) -> QualityRules:
        """Return a copy of these rules with the bands narrowed to fit all distinct texts that pass them.

        Each band extends ``n_stddevs`` robust standard deviations on either side of the median, and at
        least ``min_margin`` times the median, so that a cluster of near-duplicates cannot collapse it.
        Length buckets with fewer than ``min_texts`` texts keep their current band. Fitting takes one
        scan and collects only a histogram. Set ``measured`` if the input comes from :meth:`measure`.
        """
        bands = sorted(self.bands)
        starts = sorted(
            {band[0] for band in bands}
            | {start for start in _CLASS_STARTS if start > bands[0][0]}
        )
        histograms = self._histograms(
            documents if measured else self.measure(documents.select("text")), starts
        )

        def fit_band(start: int | None, low: float, high: float) -> tuple[float, float]:
            if sum(histograms[start].values()) < max(min_texts, 1):
                return low, high
            ratios, counts = np.array(list(histograms[start].items())).T
            median = _weighted_median(ratios, counts)
            margin = max(
                n_stddevs
                * _weighted_median(abs(ratios - median), counts)
                / _NORMAL_MAD,
                min_margin * median,
            )
            return max(low, median - margin), min(high, median + margin)

        def get_current_band(size: int) -> tuple[float, float]:
            return max(
                (band for band in bands if band[0] <= size), default=(0, 0.0, np.inf)
            )[1:]

        return replace(
            self,
            bands=tuple(
                (start, *fit_band(start, *get_current_band(start))) for start in starts
            ),
            chunk_band=fit_band(
                None, *(self.chunk_band or get_current_band(self.chunk_bytes))
            ),
        )

    def assess(self, documents: DataFrame, *, measured: bool = False) -> DataFrame:
        """Add quality metrics, ``base_failed``, ``kept`` and the first rejection ``reason`` to every row.

        The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words``;
        ``ratio`` and ``chunk_ratios``; and ``evenness`` and ``chunk_evenness`` (normalized byte
        entropy, which is 1 when all byte values present are equally frequent). The last chunk is
        aligned to the end of the text, and a text shorter than one chunk has no chunks. Null or empty
        text has zero counts and a null ratio. Rows are evaluated independently in a single scan. Set
        ``measured`` if the input comes from :meth:`measure`, in which case no text is read.
        """
        metrics_df = documents if measured else self._with_measures(documents)
        is_short = col("n_words") < self.min_words
        repeats = 100 * col("n_repeat_words") > self.max_repeat_percent * col("n_words")
        low, high = self._band(col("n_bytes") if measured else octet_length("text"))
        chunk_low, chunk_high = self.chunk_band or self._band(lit(self.chunk_bytes))
        outlier_flags = zip_with(
            "chunk_ratios",
            "chunk_evenness",
            lambda ratio, entropy: ~ratio.between(chunk_low, chunk_high)
            | (entropy > self.max_evenness),
        )
        n_outlier_chunks = F.size(array_remove(outlier_flags, False))
        reason = (
            when(is_short, "too_short")
            .when(repeats, "repeated_words")
            .when(col("ratio") < low, "repetitive")
            .when(
                (col("ratio") > high) | (col("evenness") > self.max_evenness),
                "incompressible",
            )
            .when(
                n_outlier_chunks > self.max_odd_chunks * F.size("chunk_ratios"),
                "odd_chunks",
            )
            .when(
                100 * col("n_symbols") > self.max_symbol_percent * col("n_words"),
                "symbols",
            )
        )
        return metrics_df.withColumns(
            {
                "base_failed": is_short | repeats,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )

    def _with_measures(self, documents: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items())
        # Stage the metrics struct under an output column name to avoid overwriting an unrelated input column.
        measured = documents.withColumn(
            "ratio", map_texts(col("text"), self._measure, schema, 1 << 18)
        )
        return measured.withColumns(
            {name: col("ratio")[name] for name in _METRIC_TYPES}
        )

    def _histograms(
        self, metrics_df: DataFrame, starts: list[int]
    ) -> dict[int | None, dict[float, float]]:
        """Build ratio histograms of the distinct texts that pass the rules, keyed by length bucket start.

        Chunk ratios are keyed by None and weighted so that the chunks of each text sum to one.
        """
        bucket_start = array_max(
            F.filter(lit(starts), lambda start: start <= col("n_bytes"))
        )
        valid_df = self.assess(metrics_df, measured=True).filter("kept")
        distinct_df = valid_df.select(
            "text_key", bucket_start.alias("start"), "ratio", "chunk_ratios"
        ).distinct()
        ratios_df = distinct_df.select(
            "start",
            F.size("chunk_ratios").alias("chunks"),
            posexplode(array_prepend("chunk_ratios", col("ratio"))).alias(
                "place", "ratio"
            ),
        )
        is_doc_ratio = col("place") == 0
        # Use decimals so the sum does not depend on aggregation order.
        weight = (1 / when(is_doc_ratio, 1).otherwise(col("chunks"))).cast(
            "decimal(13,12)"
        )
        grouped = ratios_df.groupBy(
            when(is_doc_ratio, col("start")), F.round(col("ratio") * _RATIO_STEPS)
        )
        histograms = defaultdict(dict)
        for bucket, ratio_bin, count in grouped.agg(F.sum(weight)).collect():
            histograms[bucket][ratio_bin / _RATIO_STEPS] = float(count)
        return histograms

    def _band(self, size: Column) -> tuple[Column, Column]:
        bands_desc = sorted(self.bands, reverse=True)
        low, high = (
            coalesce(*(when(size >= band[0], band[idx]) for band in bands_desc))
            for idx in (1, 2)
        )
        return low, high

    def _measure(self, texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_content_size=False
        ).compress
        raw_texts = texts.cast(pa.binary()).to_pylist()
        words = TokenizedTexts.of(texts)
        size = self.chunk_bytes

        def compute_ratio(text: bytes) -> float | None:
            return len(compress(text)) / len(text) if text else None

        def map_chunks(
            metric_fn: Callable[[bytes], float | None], text: bytes
        ) -> list[float | None]:
            starts = [*range(0, len(text) - size, size), len(text) - size]
            return [
                metric_fn(text[start : start + size]) for start in starts if start >= 0
            ]

        metrics = [
            words.counts,
            _sum_per_text(
                words, pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            ),
            pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
            pa.array(map(_count_duplicate_lines, raw_texts), pa.int64()),
            _sum_per_text(words, _in_repeated_windows(words)),
            pa.array(map(compute_ratio, raw_texts), pa.float64()),
            pa.array(
                [map_chunks(compute_ratio, text) for text in raw_texts],
                pa.list_(pa.float64()),
            ),
            pa.array(map(_byte_entropy_ratio, raw_texts), pa.float64()),
            pa.array(
                [map_chunks(_byte_entropy_ratio, text) for text in raw_texts],
                pa.list_(pa.float64()),
            ),
        ]
        return pa.StructArray.from_arrays(metrics, list(_METRIC_TYPES))
