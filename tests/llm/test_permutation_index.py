from collections import defaultdict

import numpy as np
import pytest

from siftwell.llm import permutation_index, queries
from siftwell.llm.permutation_index import PermutationIndex, nearest_neighbours
from siftwell.runtime import literal_table
from tests.helpers import NAN, assert_rows, sample_dir, read_table_rows


def make_vector_df(spark, rows):
    return literal_table(
        spark,
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<float>, score string",
    )


def recall(result, matrix, query_ids, k):
    retrieved = defaultdict(list)
    for row in result.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], abs=1e-12
        )
        retrieved[row.query_id].append((-row.score, row.vec_id))
    assert list(retrieved) == list(query_ids) and all(
        len(hits) == k and hits == sorted(hits) for hits in retrieved.values()
    )
    true_positives = 0
    for query_id in query_ids:
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(
                -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
            )
            if vec_id != query_id
        ]
        true_positives += len(
            set(exact_ranking[:k]) & {vec_id for _, vec_id in retrieved[query_id]}
        )
    return true_positives / (k * len(query_ids))


def test_query_meets_recall_target(spark):
    rows = sorted(
        read_table_rows(sample_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    matrix = np.array([row["embedding"] for row in rows])
    result = queries.permutation_search(spark, sample_dir("sf0.1"))
    assert recall(result, matrix, range(0, len(rows), 20), 20) >= 0.95
    assert result.agg({"footrule_rank": "max"}).first()[0] < len(rows) / 4


def test_recall_with_varying_norms_and_duplicates_across_shards(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(permutation_index, "QUERY_BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    matrix = (
        (rng.normal(size=(1_500, 16)) * rng.lognormal(size=(1_500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3] = matrix[0]
    vectors = make_vector_df(spark, enumerate(matrix.tolist()))
    index = PermutationIndex.build(vectors, 128, 16, shard_rows=400)
    query_vectors = vectors.filter("vec_id % 5 = 0")
    depth = index.depth_for_recall(query_vectors, 10, 0.97, sample_rows=100)
    assert (
        depth < 375
        and recall(
            index.search(query_vectors, 10, depth), matrix, range(0, 1_500, 5), 10
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0]),
    ]
    invalid = [
        (4, None),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [np.inf, 1.0]),
        (9, []),
        (None, [1.0]),
    ]
    vectors = make_vector_df(spark, valid + invalid)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 3"), 20, recall=1
    )
    assert_rows(
        result.drop("footrule_rank"), [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_vector_df(spark, rows), make_vector_df(spark, rows), 5
        ).collect()
        == []
    )
