"""Cosine search using an inverted file (IVF) index (Sivic and Zisserman, 2003).

K-means partitions the corpus into cells, and each query is joined only with the cells whose centroids
are nearest to it. The number of cells to probe depends on the data, so it is calibrated on a sample.
Exact search also probes every cell that the triangle inequality on angular distance cannot prune.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, arrow_udf, col

from siftwell.functions.draws import DEFAULT_SEED, random_bits, random_uniform
from siftwell.operators.neighbours.matrices import (
    nearest_by_cosine,
    to_matrix,
    unit_rows,
)
from siftwell.operators.neighbours.tiles import (
    MAX_CELLS,
    TILE_ROWS,
    search_listed_cells,
    without_surplus_copies,
)
from siftwell.operators.ordering import top_n_per_group
from siftwell.runtime import materialize, repartition_deterministically

log = logging.getLogger(__name__)

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 512
TRAINING_POINTS_PER_CELL = 48
TRAINING_DISTANCES_PER_TASK = 5_000_000
MIN_TRAINING_POINTS_PER_TASK = 2_000
KMEANS_ITERATIONS = 6

# Floating-point tolerance for angles, and the number of angles a task computes at once.
_ANGLE_TOLERANCE = 1e-6
_ANGLES_PER_BATCH = 2**20


@dataclass(frozen=True)
class InvertedIndex:
    """IVF index of materialized ``(point_id, vector, cell)`` rows, for searches of up to ``k`` neighbours.

    ``cells`` holds the non-empty cell ids, ``centres`` their unit centroids and ``sizes`` their point counts.
    """

    points: DataFrame
    cells: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    k: int

    @classmethod
    def build(
        cls, points: DataFrame, dims: int, k: int, seed: int = DEFAULT_SEED
    ) -> InvertedIndex:
        """Build an index of about ``2 * sqrt(n)`` cells from ``n`` rows of ``(point_id, vector)``."""
        points = materialize(without_surplus_copies(points, k))
        num_points = points.count()
        centroids = (
            _fit_centroids(points, num_points, seed)
            if num_points > 1
            else np.zeros((1, dims))
        )
        nearest_cell = _nearest_cells(
            points.sparkSession, np.arange(len(centroids)), centroids, 1
        )[0]
        assigned_df = materialize(points.withColumn("cell", nearest_cell))
        cells, sizes = (
            column.to_numpy()
            for column in assigned_df.groupBy("cell").count().toArrow().sort_by("cell")
        )
        return cls(assigned_df, cells, centroids[cells], sizes, k)

    def search(
        self,
        queries: DataFrame,
        recall: float = TARGET_RECALL,
        seed: int = DEFAULT_SEED,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return ``(query_id, rnk, point_id, distance)`` for distinct ``(query_id, vector)`` rows.

        Distances are exact, but the search is approximate: ``recall`` is the target fraction of true neighbours.
        """
        num_probes = self.probes_needed(queries, recall, seed)
        log.info(
            "Probing %d of %d cells for a recall of %.2f",
            num_probes,
            len(self.cells),
            recall,
        )
        cells = _nearest_cells(
            queries.sparkSession, self.cells, self.centres, num_probes
        )
        return self._best(
            self._visit(materialize(queries.withColumn("cells", cells)), tile_rows)
        )

    def search_exactly(
        self, queries: DataFrame, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Run an exact :meth:`search`, using candidates from the nearest cells to bound the search radius."""
        cells = _nearest_cells(queries.sparkSession, self.cells, self.centres, self.k)
        routed_df = materialize(queries.withColumn("cells", cells))
        candidates_df = materialize(
            self._best(self._visit(routed_df, tile_rows)).drop("rnk")
        )
        bounded_df = routed_df.join(
            candidates_df.groupBy("query_id").agg(F.max("distance").alias("reach")),
            "query_id",
        )
        extra_cells = array_except(
            self.cells_within(col("vector"), col("reach")), "cells"
        )
        return self._best(
            candidates_df.unionByName(
                self._visit(
                    materialize(bounded_df.withColumn("cells", extra_cells)), tile_rows
                )
            )
        )

    def cells_within(self, vector: Column, distance: Column) -> Column:
        """Return the cells that may contain a point within ``distance`` of ``vector``."""
        cells_bc = self.points.sparkSession.sparkContext.broadcast(
            (self.cells, self.centres, self._radii)
        )

        @arrow_udf("array<long>")
        def find_candidate_cells(vectors: pa.Array, distances: pa.Array) -> pa.Array:
            cell_ids, centroids, radii = cells_bc.value
            unit_vectors = unit_rows(to_matrix(vectors))
            max_angles = _angle(1 - distances.to_numpy()) + _ANGLE_TOLERANCE
            candidates = []
            for chunk in np.array_split(
                np.arange(len(vectors)),
                len(vectors) * len(cell_ids) // _ANGLES_PER_BATCH + 1,
            ):
                candidates += [
                    cell_ids[mask]
                    for mask in _angle(unit_vectors[chunk] @ centroids.T) - radii
                    <= max_angles[chunk, None]
                ]
            return pa.array(candidates, pa.list_(pa.int64()))

        return find_candidate_cells(vector, distance)

    @cached_property
    def _radii(self) -> np.ndarray:
        """Angular radius of each cell: the maximum angle between its centroid and any of its points."""
        cells_bc = self.points.sparkSession.sparkContext.broadcast(
            (self.cells, self.centres)
        )

        @arrow_udf("double")
        def angle_to_centroid(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            cell_ids, centroids = cells_bc.value
            return pa.array(
                _angle(
                    (
                        unit_rows(to_matrix(vectors))
                        * centroids[cell_ids.searchsorted(cells)]
                    ).sum(axis=1)
                )
            )

        radii_df = self.points.groupBy("cell").agg(
            F.max(angle_to_centroid("vector", "cell"))
        )
        return radii_df.toArrow().sort_by("cell")[1].to_numpy()

    def _visit(self, routed_df: DataFrame, tile_rows: int) -> DataFrame:
        cell_sizes = dict(zip(self.cells.tolist(), self.sizes.tolist()))
        return search_listed_cells(
            routed_df, self.points, cell_sizes, self.k, nearest_by_cosine, tile_rows
        )

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        top_k_df = top_n_per_group(
            candidates_df, ["query_id"], ["distance", "point_id"], self.k
        )
        return top_k_df.select("query_id", "rnk", "point_id", "distance")

    def probes_needed(
        self,
        queries: DataFrame,
        recall: float = TARGET_RECALL,
        seed: int = DEFAULT_SEED,
    ) -> int:
        """Estimate how many cells to probe for ``recall``, from an exact search on a fixed-size query sample.

        Calibration scans the index once. The result is at least ``k``, so that every query
        gets ``k`` candidates if the index has that many points.
        """
        sample_df = queries.orderBy(
            random_bits(col("query_id"), seed, "calibration")
        ).limit(CALIBRATION_QUERIES)
        vectors = sample_df.toArrow()["vector"]
        if not len(vectors) or not len(self.cells):
            return self.k
        sample, k = to_matrix(vectors), self.k

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                batch = batch.sort_by("cell")
                indices, distances = nearest_by_cosine(
                    sample, to_matrix(batch["vector"]), k
                )
                query_indices = np.arange(len(sample)).repeat(indices.shape[1])
                yield pa.record_batch(
                    {
                        "query": query_indices,
                        "cell": batch["cell"].take(indices.ravel()),
                        "distance": distances.ravel(),
                    }
                )

        candidates_df = self.points.select("cell", "vector").mapInArrow(
            search_batches, "query long, cell long, distance double"
        )
        cell_ranks = []
        for hit in top_n_per_group(
            candidates_df, ["query"], ["distance", "cell"], k
        ).collect():
            similarities = self.centres @ sample[hit.query]
            cell_ranks.append(
                (similarities >= similarities[self.cells.searchsorted(hit.cell)]).sum()
            )
        return max(k, int(np.quantile(cell_ranks, recall, method="higher")))


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _fit_centroids(points: DataFrame, num_points: int, seed: int) -> np.ndarray:
    num_cells = min(MAX_CELLS, num_points, math.ceil(2 * math.sqrt(num_points)))
    sample_size = min(num_points, num_cells * TRAINING_POINTS_PER_CELL)
    sample_df = points.filter(
        random_uniform(col("point_id"), seed, "centres") < sample_size / num_points
    )
    points_per_task = max(
        MIN_TRAINING_POINTS_PER_TASK, TRAINING_DISTANCES_PER_TASK / num_cells
    )
    sample_df = repartition_deterministically(
        sample_df, "point_id", math.ceil(sample_size / points_per_task)
    )
    normalized_df = Normalizer(inputCol="raw", outputCol="features").transform(
        sample_df.select(array_to_vector("vector").alias("raw"))
    )
    model = KMeans(
        k=num_cells, initMode="random", maxIter=KMEANS_ITERATIONS, seed=seed
    ).fit(normalized_df)
    return unit_rows(np.array(model.clusterCenters()))


def _nearest_cells(
    spark: SparkSession, cells: np.ndarray, centroids: np.ndarray, num_cells: int
) -> Column:
    """Return the ``num_cells`` cells whose centroids are nearest to each row's ``vector``."""
    if not len(cells):
        return array().cast("array<long>")
    cells_bc = spark.sparkContext.broadcast((cells, centroids))

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids, cell_centroids = cells_bc.value
        indices, _ = nearest_by_cosine(to_matrix(vectors), cell_centroids, num_cells)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * indices.shape[1], cell_ids[indices.ravel()]
        )

    return assign_cells("vector")
