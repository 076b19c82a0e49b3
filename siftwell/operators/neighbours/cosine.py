"""Exact nearest-neighbour search over a corpus by cosine distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    collect_list,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from siftwell.operators.neighbours.inverted import InvertedIndex
from siftwell.operators.neighbours.matrices import (
    earlier_copies,
    nearest_directions,
    to_matrix,
    unit_rows,
)
from siftwell.operators.neighbours.tiles import TILE_ROWS, hits_schema
from siftwell.operators.ordering import top_n_per_group
from siftwell.runtime import MAX_BROADCAST_BYTES, materialize


class CosineSearch:
    """Reusable exact search over a corpus of ``(point_id, vector)`` rows.

    A corpus within ``max_broadcast_bytes`` is broadcast, so queries run without a shuffle. A larger
    corpus is stored in an inverted index, and the queries are broadcast instead if they fit. Otherwise
    each query probes only the cells that can contain its neighbours. All strategies give the same results.
    """

    def __init__(
        self,
        points: DataFrame,
        dims: int,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        tile_rows: int = TILE_ROWS,
    ):
        self._dims = dims
        self._tile_rows = tile_rows
        self._capacity = max_broadcast_bytes // (8 * dims)
        hit_type = (
            StructType()
            .add("point_id", points.schema["point_id"].dataType)
            .add("distance", DoubleType())
        )
        self._hits_type = ArrayType(hit_type)

        head = points.limit(self._capacity + 1).toArrow().sort_by("point_id")
        self._is_empty = len(head) == 0
        self._shared = None
        if len(head) > self._capacity:
            self._points = points
            self._index_by_k: dict[int, InvertedIndex] = {}
        elif len(head):
            vectors = to_matrix(head["vector"])
            corpus = (
                head["point_id"].combine_chunks(),
                unit_rows(vectors),
                earlier_copies(vectors),
            )
            self._shared = points.sparkSession.sparkContext.broadcast(corpus)

    def prepare(self, k: int) -> None:
        """Build and cache the index for ``k`` neighbours, if one is needed, so searches do not rebuild it."""
        if self._shared is None and not self._is_empty and k not in self._index_by_k:
            self._index_by_k[k] = InvertedIndex.build(self._points, self._dims, k)

    def with_hits(
        self, queries: DataFrame, key: str, vector: Column, k: int
    ) -> DataFrame:
        """Add ``hits``: up to ``k`` ``(point_id, distance)`` structs, ordered by distance, then id.

        ``key`` must uniquely identify a query. A null ``vector`` is skipped and gets an empty array.
        """
        empty_hits = array().cast(self._hits_type)
        if self._is_empty:
            return queries.withColumn("hits", empty_hits)
        if self._shared is not None:
            return queries.withColumn("hits", self._search_shared(vector, k))
        queries = materialize(queries.withColumn("_vector", vector))
        hits_df = self._search_stored(
            queries.select(key, "_vector").toDF("query_id", "vector").dropna(), k
        )
        joined_df = queries.drop("_vector").join(
            hits_df.withColumnRenamed("query_id", key), key, "left"
        )
        return joined_df.withColumn("hits", coalesce("hits", empty_hits))

    def _search_shared(self, vector: Column, k: int) -> Column:
        corpus_bc = self._shared

        @arrow_udf(self._hits_type)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids, corpus, duplicate_ranks = corpus_bc.value
            # Ties are broken by lowest id, so only the first k occurrences of a vector can be in a top k.
            if duplicate_ranks.max() >= k:
                ids = ids.filter(duplicate_ranks < k)
                corpus = corpus[duplicate_ranks < k]
            for vectors in batches:
                indices = np.empty(0, dtype=np.int64)
                distances = np.empty(0)
                if len(valid_vectors := vectors.drop_null()):
                    indices, distances = nearest_directions(
                        unit_rows(to_matrix(valid_vectors)), corpus, k
                    )
                fields = [ids.take(indices.ravel()), pa.array(distances.ravel())]
                offsets = np.append(
                    0, np.cumsum(np.asarray(vectors.is_valid()) * min(k, len(ids)))
                )
                yield pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays(fields, ["point_id", "distance"]),
                )

        # Mark the UDF nondeterministic so that Catalyst does not duplicate it in filters on its result.
        return search.asNondeterministic()(vector)

    def _search_stored(self, queries: DataFrame, k: int) -> DataFrame:
        index = self._index_by_k.get(k) or InvertedIndex.build(
            self._points, self._dims, k
        )
        if 0 < queries.count() <= self._capacity:
            top_k_df = top_n_per_group(
                _brute_force_search(queries, index.points, k),
                ["query_id"],
                ["distance", "point_id"],
                k,
            )
        else:
            top_k_df = index.search_exactly(queries, self._tile_rows)
        ranked_hits = array_sort(
            collect_list(struct("rnk", struct("point_id", "distance").alias("hit")))
        )
        return top_k_df.groupBy("query_id").agg(ranked_hits["hit"].alias("hits"))


def _brute_force_search(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Broadcast the queries and find each one's ``k`` nearest neighbours per batch of points, without a shuffle."""
    query_table = queries.toArrow()
    unit_vectors = unit_rows(to_matrix(query_table["vector"]))
    queries_bc = points.sparkSession.sparkContext.broadcast(
        (query_table["query_id"].combine_chunks(), unit_vectors)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, query_vectors = queries_bc.value
        for batch in filter(len, batches):
            batch = batch.sort_by("point_id")
            indices, distances = nearest_directions(
                query_vectors, unit_rows(to_matrix(batch["vector"])), k
            )
            query_ids = ids.take(np.arange(len(ids)).repeat(indices.shape[1]))
            point_ids = batch["point_id"].take(indices.ravel())
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "point_id": point_ids,
                    "distance": distances.ravel(),
                }
            )

    return points.mapInArrow(search_batches, hits_schema(queries, points))
