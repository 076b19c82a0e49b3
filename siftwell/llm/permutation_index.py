"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and added to their posting lists.
A query reads only the posting lists of its own nearest pivots, ranks the candidates by Spearman's
footrule distance, and reranks the top candidates by exact inner product.

The index is partitioned into equal-sized shards. Pivots capture only a vector's direction, so each
shard holds vectors of similar norm. Queries are grouped into blocks, and each (shard, block) pair
is searched independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    zeroifnull,
)

from siftwell.functions.draws import DEFAULT_SEED, random_int_below, random_bits
from siftwell.functions.vectors import is_finite_nonzero_vector
from siftwell.llm.batches import sizes_to_offsets
from siftwell.operators.ordering import top_n_per_group, with_position
from siftwell.runtime import literal_table, materialize

QUERY_BLOCK_ROWS = 8_192

_HITS_SCHEMA = "query_id long, vec_id long, score double, footrule_rank long"
_BATCH_ROWS = 1_024


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite_nonzero_vector(vector, size(vector))
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``dims`` columns."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), sizes.max(initial=dims)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dims]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    batches = np.array_split(vectors, math.ceil(len(vectors) / _BATCH_ROWS))
    return np.concatenate(
        [
            np.argsort(-(batch @ pivots.T), axis=1)[:, :prefix].astype(np.int32)
            for batch in batches
        ]
    )


def _build_shard(rows: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    """Build a single-row shard: the vectors sorted by id, and a posting list of (vector, pivot rank) per pivot."""
    rows = rows.sort_by("vec_id")
    vectors = _to_padded_matrix(rows["embedding"], pivots.shape[1])
    pivot_ids = _nearest_pivots(vectors, pivots, prefix).ravel()
    postings, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "components": vectors.ravel(),
        "file_sizes": np.bincount(pivot_ids, minlength=len(pivots)),
        "members": postings.astype(np.int32),
        "places": ranks.astype(np.int16),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    pivots: np.ndarray,
    prefix: int,
    k: int,
    depth: int,
) -> pa.Table:
    """Return each query's top ``k`` hits among the shard's ``depth`` nearest vectors by footrule distance."""
    column_names = ("ids", "components", "file_sizes", "members", "places")
    ids, components, posting_counts, postings, ranks = (
        shard[name][0].values.to_numpy() for name in column_names
    )
    vectors = components.reshape(len(ids), -1).astype(np.float64)
    bounds = sizes_to_offsets(posting_counts)[1:-1]
    postings, ranks = np.split(postings, bounds), np.split(ranks, bounds)
    query_vectors = _to_padded_matrix(queries["embedding"], pivots.shape[1]).astype(
        np.float64
    )
    query_ranks = np.arange(prefix, dtype=np.int16)
    row_indices = np.arange(len(ids))

    hits = []
    for query_id, vector, pivot_ids in zip(
        queries["vec_id"].to_numpy(),
        query_vectors,
        _nearest_pivots(query_vectors, pivots, prefix),
    ):
        # A pivot missing from a ranking is given rank `prefix`, so only shared pivots reduce the distance.
        max_ranks = np.maximum(
            np.concatenate([ranks[pivot] for pivot in pivot_ids]),
            np.repeat(query_ranks, posting_counts[pivot_ids]),
        )
        overlap = np.bincount(
            np.concatenate([postings[pivot] for pivot in pivot_ids]),
            prefix - max_ranks,
            len(ids),
        )
        footrule = prefix * (prefix + 1) - 2 * overlap.astype(np.int64)
        candidates = np.sort((footrule * len(ids) + row_indices)[ids != query_id])[
            :depth
        ] % len(ids)
        scores = (vectors[candidates] * vector).sum(axis=1)
        top_k = np.lexsort((candidates, -scores))[:k]
        hits.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                top_k + 1,
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))),
        names=["query_id", "vec_id", "score", "footrule_rank"],
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm pivots and a materialized DataFrame with one row of vectors and posting lists per shard.

    Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null
    id are excluded, as are vectors that are null, all zero, or contain null or non-finite components.
    Duplicate ids are resolved by keeping the lexicographically smallest vector. Vectors with fewer
    dimensions are zero-padded.
    """

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    n_shards: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 1_024,
        prefix: int = 64,
        shard_rows: int = 8_192,
        seed: int = DEFAULT_SEED,
    ) -> PermutationIndex:
        """Index every vector under its ``prefix`` nearest pivots, chosen from a sample of ``2 * n_pivots`` rows."""
        rows = materialize(_clean_vectors(vectors))
        count, dims = rows.agg(
            F.count("*"), zeroifnull(F.max(size("embedding")))
        ).first()
        sample = (
            rows.orderBy(random_bits(col("vec_id"), seed, "pivots"))
            .limit(2 * n_pivots)
            .toArrow()
        )
        candidates = _to_padded_matrix(sample["embedding"], dims).astype(np.float64)
        pivots = candidates[
            np.sort(np.unique(candidates, axis=0, return_index=True)[1])[:n_pivots]
        ]
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        prefix, n_shards = min(prefix, len(pivots)), math.ceil(count / shard_rows)

        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        ranked = with_position(
            rows.withColumn("length", squared_norm), ["length", "vec_id"], "position"
        )
        schema = (
            f"shard long, ids array<long>, components {dict(rows.dtypes)['embedding']}, "
            "file_sizes array<long>, members array<int>, places array<short>"
        )
        shards = (
            ranked.select(
                expr(f"(position - 1) * {n_shards} div {count}").alias("shard"),
                "vec_id",
                "embedding",
            )
            .groupBy("shard")
            .applyInArrow(lambda group: _build_shard(group, pivots, prefix), schema)
        )
        return cls(pivots, prefix, materialize(shards), n_shards, shard_rows)

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours after reranking ``depth`` candidates per shard.

        The output columns are ``query_id``, ``rank`` (one-based), ``vec_id``, ``score`` (the inner
        product in double precision) and ``footrule_rank`` (within the shard). The query's own id is
        excluded, and ties are broken by the smaller id.
        """
        spark = queries.sparkSession
        valid_queries = materialize(_clean_vectors(queries))
        n_blocks = math.ceil(valid_queries.count() / QUERY_BLOCK_ROWS)
        hits = literal_table(spark, [], _HITS_SCHEMA)
        if n_blocks and self.n_shards:
            tile_key = ("shard", "block")
            n_partitions = min(
                n_blocks * self.n_shards,
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            blocks = valid_queries.withColumn(
                "block",
                random_int_below(col("vec_id"), n_blocks, DEFAULT_SEED, "block"),
            )
            blocks = blocks.withColumn(
                "shard", _explode_range(self.n_shards)
            ).repartition(n_partitions, *tile_key)
            shards = self.shards.withColumn(
                "block", _explode_range(n_blocks)
            ).repartition(n_partitions, *tile_key)
            search = partial(
                _search_shard,
                pivots=self.pivots,
                prefix=self.prefix,
                k=k,
                depth=max(depth, k),
            )
            tiles = shards.groupBy(*tile_key).cogroup(blocks.groupBy(*tile_key))
            hits = tiles.applyInArrow(
                lambda shard, block: search(shard, block), _HITS_SCHEMA
            )
        top_hits = top_n_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_hits.select(
            "query_id", col("rank").cast("int"), "vec_id", "score", "footrule_rank"
        )

    def depth_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_rows: int = 256,
        seed: int = DEFAULT_SEED,
    ) -> int:
        """Estimate the depth needed to reach ``recall`` from a brute-force search of ``sample_rows`` sampled queries."""
        sample = (
            _clean_vectors(queries)
            .orderBy(random_bits(col("vec_id"), seed, "calibration"))
            .limit(sample_rows)
        )
        ranks = (
            self.search(sample, k, self.shard_rows)
            .select("footrule_rank")
            .toArrow()[0]
            .to_numpy()
        )
        return int(np.quantile(ranks, recall, method="higher")) if len(ranks) else k


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and find each query's ``k`` nearest neighbours, calibrating the depth to reach ``recall``."""
    index = PermutationIndex.build(vectors)
    return index.search(queries, k, index.depth_for_recall(queries, k, recall))
