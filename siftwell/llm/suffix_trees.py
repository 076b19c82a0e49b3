"""Remove long passages that occur in an earlier document, using prefix-partitioned suffix trees.

The tree is word-level and is built as subtrees that each share a prefix (Mansour et al., 2011):

1. Each window of ``min_words`` words selects an anchor: its minimizer, the n-gram with the lowest hash.
   Identical windows have the same anchor and adjacent ones usually share one, so the suffixes that start
   at anchors, about 5% of the total, are enough to find every repeat (Roberts et al., 2004).
2. Each suffix is truncated at the end of its last window and keeps left context back to the start of
   its first. Identical suffixes are deduplicated into one leaf across all documents. Anchors that
   occur in only one document cannot be under a shared node and are filtered out.
3. Prefixes are extended until each has few enough leaves for one task to build its subtree.
4. The leaves under an internal node match up to its depth. If enough left context also matches to fill
   a window, all but the earliest are repeats, which are extended both ways as far as that holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from siftwell.llm.batches import (
    TokenizedTexts,
    reduce_windows,
    pair_codes,
    pair_hashes,
    iter_text_slices,
)
from siftwell.llm.documents import (
    DOC_KEY,
    join_document_results,
    drop_duplicate_documents,
    select_keyed_texts,
    word_count,
)
from siftwell.llm.spans import (
    SPANS_TYPE,
    extract_span_texts,
    complement_spans,
    merge_spans,
)
from siftwell.operators.joins import join_groups, lookup_join, lookup_join_materialized
from siftwell.operators.reshape import union_all
from siftwell.runtime import broadcast_if_small, materialize

MIN_WORDS = 50
LEAVES_PER_GROUP = 10_000

_LEAF_KEY = ("anchor", "leaf")
_SUFFIXES_SCHEMA = "doc_id long, text_key long, anchor long, leaf long, offset int, lead int, length int"
_REPEATS_SCHEMA = "anchor long, leaf long, first_doc long, start int, end int"
_PREFIX_GROWTH = 3


@dataclass(frozen=True)
class _Subtree:
    """A suffix tree stored as a sorted leaf order and a longest common prefix (LCP) array."""

    order: np.ndarray
    fork_depths: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, paths: pa.ChunkedArray) -> _Subtree:
        words = TokenizedTexts.of(paths.combine_chunks())
        width = words.counts.max() + 1
        labels = np.full((len(paths), width), -1, np.int32)
        labels[np.arange(width) < words.counts[:, None]] = words.codes
        # End each path with a unique terminator so that any two paths differ at some position.
        labels[:, -1] = np.arange(len(paths))
        order = np.argsort(labels.view(f"V{labels.itemsize * width}").ravel())
        lcp_lengths = (labels[order[1:]] != labels[order[:-1]]).argmax(axis=1)
        return cls(order, np.concatenate([[0], lcp_lengths]), words.counts)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's shallowest ancestor that is at least ``depth`` words deep."""
        node_ids = np.empty_like(self.order)
        node_ids[self.order] = np.cumsum(self.fork_depths < depth)
        return node_ids


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on sliding windows of ``min_words`` words."""

    min_words: int

    @property
    def anchor_words(self) -> int:
        return max(self.min_words // 4, 1)

    @property
    def anchor_choices(self) -> int:
        return self.min_words - self.anchor_words + 1

    def anchored_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per run of windows sharing an anchor: ``length`` words, ``lead`` of them before the anchor."""
        position_mask = np.uint64(0xFFFFFFFF)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                words = TokenizedTexts.of(texts)
                rows, starts = words.windows(self.min_words)
                if not len(starts):
                    continue
                word_hashes = words.hashes()
                ngram_hashes = reduce_windows(
                    word_hashes, self.anchor_words, pair_hashes
                )
                packed = ngram_hashes & ~position_mask | np.arange(
                    len(ngram_hashes), dtype=np.uint64
                )
                anchors = (
                    reduce_windows(packed, self.anchor_choices, np.minimum)[starts]
                    & position_mask
                ).astype(np.int64)
                run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
                first = starts[run_starts]
                last = starts[np.append(run_starts[1:], len(starts)) - 1]
                window_hashes = reduce_windows(word_hashes, self.min_words, pair_hashes)
                length = last - first + self.min_words
                columns = {
                    "anchor": ngram_hashes[anchors[run_starts]].view(np.int64),
                    "leaf": pair_hashes(window_hashes[first], window_hashes[last]).view(
                        np.int64
                    )
                    ^ length,
                    "offset": (first - words.offsets[rows[run_starts]]).astype(
                        np.int32
                    ),
                    "lead": (anchors[run_starts] - first).astype(np.int32),
                    "length": length.astype(np.int32),
                }
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(rows[run_starts])
                        for name in DOC_KEY
                    }
                    | columns
                )

    def maximal_repeats(self, leaves: pa.Table) -> pa.Table:
        """Find the span of each leaf that occurs in an earlier document. ``leaves`` must hold complete subtrees."""
        forward_tree = _Subtree.of(leaves["suffix"])
        backward_tree = _Subtree.of(leaves["backward"])
        first_docs = leaves["first_doc"].to_numpy()
        context_lengths = backward_tree.lengths
        left_extent = np.zeros_like(context_lengths)
        right_extent = np.zeros_like(context_lengths)
        for left_depth in range(self.anchor_choices):
            depth = self.min_words - left_depth
            candidates = np.flatnonzero(
                (context_lengths >= left_depth) & (forward_tree.lengths >= depth)
            )
            nodes = pair_codes(
                forward_tree.nodes(depth)[candidates],
                backward_tree.nodes(left_depth)[candidates],
            )
            min_doc_ids = np.full(len(candidates), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, nodes, first_docs[candidates])
            repeats = candidates[min_doc_ids[nodes] < first_docs[candidates]]
            left_extent[repeats] = left_depth
            right_extent[repeats] = np.maximum(right_extent[repeats], depth)
        bounds = (context_lengths - left_extent, context_lengths + right_extent)
        start, end = (
            pa.array(bound, pa.int32(), mask=right_extent == 0) for bound in bounds
        )
        return (
            leaves.select([*_LEAF_KEY, "first_doc"])
            .append_column("start", start)
            .append_column("end", end)
        )


def _shared_suffixes(texts: DataFrame, processor: _WindowProcessor) -> DataFrame:
    suffixes = materialize(
        texts.mapInArrow(processor.anchored_suffixes, _SUFFIXES_SCHEMA)
    )
    anchors = suffixes.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return lookup_join(suffixes, anchors.filter("shared").select("anchor"), ["anchor"])


def _extract_leaf_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each requested leaf's suffix, starting at its anchor, and its reversed left context."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            rows = []
            documents = zip(
                batch["doc_id"][row_slice].to_pylist(),
                texts.to_pylist(),
                batch["wanted"][row_slice].to_pylist(),
            )
            for doc_id, text, requested_leaves in documents:
                words = text.encode().split()
                for leaf in requested_leaves:
                    leaf_words, anchor_offset = (
                        words[leaf["offset"] : leaf["offset"] + leaf["length"]],
                        leaf["lead"],
                    )
                    paths = (
                        b" ".join(path).decode()
                        for path in (
                            leaf_words[anchor_offset:],
                            leaf_words[:anchor_offset][::-1],
                        )
                    )
                    rows.append((leaf["anchor"], leaf["leaf"], doc_id, *paths))
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                names=[*_LEAF_KEY, "first_doc", "suffix", "backward"],
            )


def _distinct_leaves(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Deduplicate leaves, reading each one's words from the first document that contains it."""
    span_columns = ("offset", "lead", "length")
    first_seen = (
        suffixes.groupBy(*_LEAF_KEY)
        .agg(F.min(struct(*DOC_KEY, *span_columns)).alias("first"))
        .select(*_LEAF_KEY, "first.*")
    )
    leaves_by_doc = first_seen.groupBy(*DOC_KEY).agg(
        collect_list(struct(*_LEAF_KEY, *span_columns)).alias("wanted")
    )
    source_texts = join_groups(texts, broadcast_if_small(leaves_by_doc), DOC_KEY)
    return source_texts.mapInArrow(
        _extract_leaf_words,
        "anchor long, leaf long, first_doc long, suffix string, backward string",
    )


def _partition_by_prefix(
    leaves: DataFrame, anchor_words: int, leaves_per_group: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each leaf the shortest ``prefix`` shared by at most ``leaves_per_group`` leaves.

    Return the assigned leaves and those whose group is still oversized at the full anchor length
    (``None`` if there are none).
    """
    assigned, prefix_words = [], 1
    while True:
        leaves = leaves.withColumn(
            "prefix", xxhash64(substring_index("suffix", " ", prefix_words))
        )
        prefix_counts = leaves.groupBy("prefix").agg(count("*").alias("crowd"))
        oversized_prefixes = materialize(
            prefix_counts.filter(col("crowd") > leaves_per_group)
        )
        if oversized_prefixes.isEmpty():
            return union_all([*assigned, leaves]), None
        flagged = lookup_join_materialized(
            leaves, oversized_prefixes, ["prefix"], "left"
        )
        assigned.append(flagged.filter("crowd IS NULL").drop("crowd"))
        leaves = materialize(flagged.filter("crowd IS NOT NULL").drop("crowd"))
        if prefix_words == anchor_words:
            return union_all(assigned), leaves
        prefix_words = min(prefix_words * _PREFIX_GROWTH, anchor_words)


def _repeats_by_window(leaves: DataFrame, min_words: int) -> DataFrame:
    """Find repeats in oversized prefix groups by grouping on window hash, treating each window as its own node."""
    left_context = reverse(array_remove(split("backward", " "), ""))
    leaf_words = leaves.select(
        *_LEAF_KEY,
        "first_doc",
        concat(left_context, split("suffix", " ")).alias("words"),
    )
    starts = sequence(lit(1), size("words") - min_words + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, min_words))
    )
    windows = materialize(
        leaf_words.select(
            *_LEAF_KEY, "first_doc", posexplode(hashes).alias("start", "node")
        )
    )
    nodes = windows.groupBy("anchor", "node").agg(F.min("first_doc").alias("earliest"))
    repeat_start = when(col("earliest") < col("first_doc"), col("start"))
    per_leaf = lookup_join(windows, nodes, ["anchor", "node"]).groupBy(
        *_LEAF_KEY, "first_doc"
    )
    return per_leaf.agg(
        F.min(repeat_start).alias("start"), F.max(repeat_start + min_words).alias("end")
    )


def _find_leaf_repeats(
    leaves: DataFrame, processor: _WindowProcessor, leaves_per_group: int
) -> DataFrame:
    """Find repeats per subtree, bucketing small ones so each UDF call gets about ``leaves_per_group`` leaves."""
    assigned, oversized = _partition_by_prefix(
        leaves, processor.anchor_words, leaves_per_group
    )
    n_buckets = (
        math.ceil(leaves.count() / leaves_per_group)
        + leaves.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = assigned.withColumn("bundle", pmod("prefix", lit(n_buckets))).groupBy(
        "bundle"
    )
    repeats = bucketed.applyInArrow(
        lambda group: processor.maximal_repeats(group), _REPEATS_SCHEMA
    )
    return (
        repeats
        if oversized is None
        else repeats.unionByName(_repeats_by_window(oversized, processor.min_words))
    )


def find_repeated_spans(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    leaves_per_group: int = LEAVES_PER_GROUP,
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Return the key and ``spans`` of each document that has repeats. ``leaves_per_group`` limits subtree
    size, and therefore memory use per task. It does not affect the result.
    """
    processor = _WindowProcessor(min_words)
    texts = select_keyed_texts(
        drop_duplicate_documents(
            documents.select("doc_id", "text").dropna(subset="doc_id")
        )
    )
    suffixes = materialize(_shared_suffixes(texts, processor))
    leaves = materialize(_distinct_leaves(texts, suffixes))
    joined = lookup_join(
        suffixes, _find_leaf_repeats(leaves, processor, leaves_per_group), _LEAF_KEY
    )

    def get_bound(name: str, full_leaf_bound: Column) -> Column:
        relative_bound = when(
            col("doc_id") > col("first_doc"), full_leaf_bound
        ).otherwise(col(name))
        return (col("offset") + relative_bound).alias(name)

    return merge_spans(
        joined.select(
            *DOC_KEY, get_bound("start", lit(0)), get_bound("end", col("length"))
        ).dropna(),
        DOC_KEY,
    )


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    leaves_per_group: int = LEAVES_PER_GROUP,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all other whitespace.

    Keeps every row and adds ``removed_spans``, ``n_words`` (the original word count) and ``n_removed``.
    Repeats are detected on the original input, and those within one document, or between rows with the
    same id, are kept. Null text stays null and has zero words. Rows with a null id cannot be ordered,
    so they are left unchanged and cause no removals from other rows.
    """
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    result_columns = {
        "text": coalesce(
            array_join(
                extract_span_texts(col("text"), complement_spans(col("spans"))), ""
            ),
            "text",
        ),
        "removed_spans": spans,
        "n_words": word_count(col("text")),
        "n_removed": aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
    }
    return join_document_results(
        documents,
        find_repeated_spans(documents, min_words, leaves_per_group),
        result_columns,
    )
