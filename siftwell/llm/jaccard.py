"""Document similarity self-join on word n-gram Jaccard similarity, with Bayesian pruning.

Texts with identical word sequences are deduplicated first. Locality-sensitive hashing (LSH) then
selects candidate pairs whose MinHash signatures match in at least one band. Signatures are compared
incrementally, and a pair is pruned once it is too unlikely to reach the threshold (Satuluri and
Parthasarathy, 2012). The remaining pairs are verified with exact Jaccard similarity.

Candidate pairs are never shuffled. Each LSH bucket is identified by its leader, the smallest node
id in it. Buckets with the same leader are searched together, so a cluster of near duplicates is
shuffled a few times rather than once per band. A leader's texts are partitioned into blocks of
bounded size, and each pair of blocks forms a tile. A tile returns one row per linked text, with
its link count and one connected node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from siftwell.functions.draws import DEFAULT_SEED, random_int_below
from siftwell.llm.batches import (
    TokenizedTexts,
    binary_array,
    factorize_keys,
    reduce_windows,
    map_texts,
    sizes_to_offsets,
    pair_codes,
    pair_hashes,
    raw_bytes,
    sorted_distinct,
)
from siftwell.llm.components import find_connected_components
from siftwell.llm.documents import (
    DOC_KEY,
    join_document_results,
    drop_duplicate_documents,
    select_keyed_texts,
)
from siftwell.operators.joins import join_groups, lookup_join
from siftwell.runtime import hint_hash_join_if_small, materialize

_SIGNATURE_DTYPE = np.dtype(np.uint16)
_VALUES_PER_STEP = 16
_MATRIX_CELLS = 1 << 22
_UNSHARED = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold matches no band with probability
    ``(1 - threshold ** band_values) ** bands``, which is 5e-8 by default, and is pruned only if its
    posterior probability of being a link falls below ``tolerance``. There are no false positives.
    ``block_texts`` and ``block_words`` control the tile size and do not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    bands: int = 32
    band_values: int = 4
    block_texts: int = 512
    block_words: int = 400_000
    seed: int = DEFAULT_SEED

    def matches_needed(self) -> dict[int, int]:
        """Map each number of signature values compared to the minimum matches needed to avoid pruning.

        Under a uniform prior, the probability of a similarity of at least t given m matches in n values
        is the binomial probability of at most m successes in n + 1 trials with success probability t.
        """
        signature_size = self.bands * self.band_values
        t = self.threshold
        min_matches = {}
        for n in [
            *range(_VALUES_PER_STEP, signature_size, _VALUES_PER_STEP),
            signature_size,
        ]:
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's 128-bit word sequence hash, word count and MinHash signature of 16-bit values."""
        words = TokenizedTexts.of(texts).padded(self.ngram)
        hashes = words.hashes()
        ngrams = (
            reduce_windows(hashes, self.ngram, pair_hashes)[
                words.windows(self.ngram)[1]
            ]
            >> 32
        ).astype(np.uint32)
        starts = sizes_to_offsets(words.counts - self.ngram + 1)[:-1]
        size = self.bands * self.band_values
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, size, np.uint32) | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(ngrams * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        columns = {
            "content": pa.array(
                [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(words.offsets)
                ]
            ),
            "n_words": words.counts,
            "signature": binary_array(
                (minhashes ^ minhashes >> 16).astype(_SIGNATURE_DTYPE).ravel(),
                np.arange(len(texts) + 1) * size,
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def search_tile(self, tile: pa.Table, min_matches: dict[int, int]) -> pa.Table:
        """Return the number of linked documents and the smallest connected node for each linked text in the tile."""
        signatures = (
            raw_bytes(tile["signature"].combine_chunks())[0]
            .view(_SIGNATURE_DTYPE)
            .reshape(len(tile), -1)
        )
        left, right = _prune_by_signature(
            *_tile_candidate_pairs(tile), signatures, min_matches
        )
        if len(left):
            intersection, union = _intersection_union_sizes(
                left, right, tile["text"].combine_chunks(), self.ngram
            )
            threshold = Fraction(self.threshold).limit_denominator(1_000_000)
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            left, right = left[is_similar], right[is_similar]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        has_links = links > 0
        peers = _min_connected_nodes(left, right, nodes)
        return pa.table(
            {
                "node": nodes[has_links],
                "peer": peers[has_links],
                "links": links[has_links].astype(np.int64),
            }
        )


def _tile_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose first shared bucket has this tile's leader, so each pair is checked only once."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    blocks = tile["block"].to_numpy()
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    same_bucket = (leaders[rows, None] == leaders[None, columns]) & (
        leaders[rows, None] != _UNSHARED
    )
    in_tile = same_bucket.any(axis=2) & (
        np.take_along_axis(leaders[rows], same_bucket.argmax(axis=2), axis=1) == leader
    )
    left, right = np.nonzero(np.triu(in_tile, 1) if low == high else in_tile)
    return rows[left], columns[right]


def _prune_by_signature(
    left: np.ndarray,
    right: np.ndarray,
    signatures: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, pruning pairs with too few matches after each step."""
    matches = np.zeros(len(left), np.int64)
    for start, end in pairwise([0, *min_matches]):
        matches += (signatures[left, start:end] == signatures[right, start:end]).sum(
            axis=1
        )
        is_candidate = matches >= min_matches[end]
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _intersection_union_sizes(
    left: np.ndarray, right: np.ndarray, texts: pa.Array, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each pair's exact intersection and union sizes by multiplying an incidence matrix by its transpose."""
    text_indices, (left, right) = np.unique(
        np.stack([left, right]), return_inverse=True
    )
    n_texts = len(text_indices)
    words = TokenizedTexts.of(pc.fill_null(texts.take(text_indices), "")).padded(ngram)
    text_ids, starts = words.windows(ngram)
    ngrams = reduce_windows(words.codes, ngram, pair_codes)[starts]
    ngrams, text_ids = np.divmod(sorted_distinct(ngrams * n_texts + text_ids), n_texts)
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(ngrams)[ngrams] > 1
    ngrams = factorize_keys(ngrams[is_shared])
    text_ids = text_ids[is_shared]

    intersection = np.zeros(len(left), np.int64)
    n_columns = ngrams.max(initial=-1) + 1
    step = _MATRIX_CELLS // n_texts
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(ngrams, [start, start + step]))
        matrix = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
        matrix[text_ids[chunk], ngrams[chunk] - start] = 1
        intersection += (matrix @ matrix.T)[left, right].astype(np.int64)
    return intersection, sizes[left] + sizes[right] - intersection


def _min_connected_nodes(
    left: np.ndarray, right: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's connected component, using label propagation."""
    labels = nodes.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels


def _find_candidates(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the texts that share an LSH bucket, with each band's bucket leader in ``leaders``."""
    width = join.band_values * _SIGNATURE_DTYPE.itemsize
    hashes = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(join.bands)
    ]
    entries = nodes.select("node", posexplode(array(*hashes)).alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("texts")
    )
    collisions = lookup_join(
        entries, buckets.filter("texts > 1").drop("texts"), ["bucket"]
    )
    leaders = [
        F.max(when(col("band") == band, col("leader")).otherwise(_UNSHARED))
        for band in range(join.bands)
    ]
    node_attributes = nodes.select(
        "node", "first.doc_id", "first.text_key", "n_words", "copies", "signature"
    )
    return (
        collisions.groupBy("node")
        .agg(array(*leaders).alias("leaders"))
        .join(node_attributes, "node")
    )


def _find_similar_pairs(
    texts: DataFrame, nodes: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Replicate each candidate to its tiles and search each tile for similar pairs."""
    leader = explode(array_remove(array_distinct("leaders"), _UNSHARED))
    candidates = materialize(_find_candidates(nodes, join)).withColumn("leader", leader)
    blocks_needed = greatest(
        count("*") / join.block_texts, F.sum("n_words") / join.block_words
    )
    block_counts = candidates.groupBy("leader").agg(
        least(ceil(blocks_needed), count("*")).alias("blocks")
    )
    candidates = lookup_join(candidates, block_counts, ["leader"])
    candidates = candidates.withColumn(
        "block", random_int_below(col("node"), col("blocks"), join.seed, "block")
    )
    tiles = (
        join_groups(texts, hint_hash_join_if_small(candidates), DOC_KEY)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "leader",
            "low",
            "high",
            "block",
            "node",
            "copies",
            "leaders",
            "signature",
            "text",
        )
    )
    min_matches = join.matches_needed()
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: join.search_tile(tile, min_matches),
        "node long, peer long, links long",
    )


def cluster_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near duplicates and return each document's key, ``class_id``, ``n_links`` and ``is_first``.

    ``n_links`` counts the other documents it is similar to, including exact duplicates. A cluster is
    a connected component of the similarity graph. Its first document has the smallest id (nulls
    last), which becomes the ``class_id``. A text with fewer than ``ngram`` words is a single n-gram,
    so null and blank texts are duplicates of each other. Rows with the same id and text count as
    one document.
    """
    texts = select_keyed_texts(
        drop_duplicate_documents(documents.select("doc_id", "text"))
    )
    sketch = map_texts(
        col("text"), join.sketch, "content binary, n_words long, signature binary"
    )
    sketches = materialize(
        texts.select(*DOC_KEY, sketch.alias("sketch")).select(*DOC_KEY, "sketch.*")
    )
    sort_key = struct(col("doc_id").isNull().alias("last"), *DOC_KEY)
    nodes = materialize(
        sketches.groupBy("content", "n_words", "signature")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(_find_similar_pairs(texts, nodes, join))
    linked_nodes = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        find_connected_components(edges.select("node", "peer")), "node", "left"
    )
    root = coalesce("root", "node")
    n_links = zeroifnull("links") + col("copies") - 1
    clustered = nodes.join(linked_nodes, "node", "left").withColumns(
        {"root": root, "n_links": n_links}
    )
    clustered = materialize(
        clustered.filter("n_links > 0").select("content", "first", "root", "n_links")
    )
    clustered = lookup_join(
        clustered.drop("first"),
        clustered.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    members = lookup_join(
        sketches.select(*DOC_KEY, "content"),
        clustered.drop("root"),
        ["content"],
        "left",
    )
    first_key = coalesce("first", sort_key)
    return members.select(
        *DOC_KEY,
        first_key["doc_id"].alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Remove near duplicates, keeping one unchanged row for the first document of each cluster."""
    duplicate_keys = (
        cluster_near_duplicates(documents, join).filter("NOT is_first").select(*DOC_KEY)
    )
    return join_document_results(
        drop_duplicate_documents(documents), duplicate_keys, {}, "left_anti"
    )
