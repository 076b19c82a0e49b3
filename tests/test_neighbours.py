import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from siftwell.operators.neighbours.cosine import CosineSearch
from siftwell.operators.neighbours.inverted import InvertedIndex
from siftwell.queries.support import ann_topk
from siftwell.runtime import literal_table
from tests.brute_force import cosine_distances, get_current_articles, is_valid_vector
from tests.helpers import assert_rows, read_table_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_vector_df(spark, vectors, id_col="point_id"):
    return literal_table(
        spark,
        enumerate(np.asarray(vectors).tolist()),
        f"{id_col} long, vector array<double>",
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [10**6, 8_000, 100],
    ids=["small corpus", "few queries", "tiled"],
)
def test_cosine_search_is_exact_and_breaks_ties_by_id(spark, max_broadcast_bytes):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(150, 9))
    queries = rng.normal(size=(90, 9))
    points[::3], points[7], queries[0], queries[1] = points[0], 0, 0, points[0] * 4
    distances = cosine_distances(queries, points)
    nearest_ids = distances.round(12).argsort(kind="stable")[:, :3]

    search = CosineSearch(
        make_vector_df(spark, points), 9, max_broadcast_bytes, tile_rows=40
    )
    query_vector = when(col("id") != 5, col("vector"))
    hits_df = search.with_hits(
        make_vector_df(spark, queries, "id"), "id", query_vector, 3
    )

    expected = [
        (n, [] if n == 5 else [(p, distances[n, p]) for p in top_ids])
        for n, top_ids in enumerate(nearest_ids)
    ]
    assert_rows(hits_df.select("id", "hits"), expected)


@pytest.mark.parametrize("size", [0, 2])
def test_cosine_search_returns_all_points_when_corpus_is_smaller_than_k(spark, size):
    search = CosineSearch(make_vector_df(spark, np.eye(2)[:size]), 2)
    hits_df = search.with_hits(
        make_vector_df(spark, [[0, 3]], "id"), "id", col("vector"), 3
    )
    assert hits_df.first().hits == [(1, 0.0), (0, 1.0)][:size]


@pytest.mark.parametrize("spread", [0.3, 30], ids=["clustered", "shapeless"])
def test_approximate_search_adapts_probe_count_to_data_distribution(spark, spread):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(25, 32))
    points, queries = (
        centroids[rng.integers(25, size=n)] + spread * rng.normal(size=(n, 32))
        for n in (3000, 1500)
    )
    points[::3] = points[0]
    distances = cosine_distances(queries, points)

    index = InvertedIndex.build(make_vector_df(spark, points), 32, 3)
    queries_df = make_vector_df(spark, queries, "query_id")
    hits_pdf = index.search(queries_df, tile_rows=400).toPandas()

    assert hits_pdf.distance.to_numpy() == pytest.approx(
        distances[hits_pdf.query_id, hits_pdf.point_id]
    )
    assert len(hits_pdf.drop_duplicates(["query_id", "point_id"])) == 3 * len(queries)
    assert (
        hits_pdf.distance <= np.sort(distances)[hits_pdf.query_id, 2] + 1e-9
    ).mean() >= 0.93
    assert (index.probes_needed(queries_df) < len(index.cells) / 8) == (spread < 1)


def test_exact_search_prunes_most_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 16))
    points, queries = (
        centroids[rng.integers(12, size=n)] + 0.2 * rng.normal(size=(n, 16))
        for n in (900, 200)
    )
    distances = cosine_distances(queries, points)
    index = InvertedIndex.build(make_vector_df(spark, points), 16, 3)
    queries_df = make_vector_df(spark, queries, "query_id")

    expected = [
        (n, rank, p)
        for n, top_ids in enumerate(distances.argsort()[:, :3])
        for rank, p in enumerate(top_ids, 1)
    ]
    assert_rows(
        index.search_exactly(queries_df, tile_rows=100).drop("distance"), expected
    )
    probe_count = F.size(
        index.cells_within(col("vector"), lit(np.sort(distances)[:, 2].max()))
    )
    assert queries_df.agg(avg(probe_count)).first()[0] < len(index.cells) / 4


def test_ann_topk_has_high_recall_and_is_deterministic(spark, data_dir):
    articles = {
        article_id: vector
        for article_id, _, _, vector in get_current_articles(
            read_table_rows(data_dir, "help_articles")
        )
    }
    questions = {
        q["question_id"]: q["embedding"]
        for q in read_table_rows(data_dir, "questions")
        if is_valid_vector(q["embedding"])
    }
    distances = dict(
        zip(
            questions,
            cosine_distances(list(questions.values()), list(articles.values())),
        )
    )

    hits = ann_topk(spark, data_dir).collect()

    assert sorted(hit[:2] for hit in hits) == [
        (question_id, rank) for question_id in sorted(questions) for rank in (1, 2, 3)
    ]
    for hit in hits:
        assert hit.distance == pytest.approx(
            distances[hit.question_id][list(articles).index(hit.article_id)]
        )
    assert (
        np.mean(
            [
                hit.distance <= np.sort(distances[hit.question_id])[2] + 1e-9
                for hit in hits
            ]
        )
        >= 0.93
    )
    assert_rows(ann_topk(spark, data_dir), hits, tolerance=0)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_approximate_search_returns_all_points_when_corpus_is_smaller_than_k(
    spark, size
):
    index = InvertedIndex.build(make_vector_df(spark, np.eye(2)[:size]), 2, 3)
    hits_df = index.search(make_vector_df(spark, [[2, 0]], "query_id"))
    assert_rows(hits_df, [(0, 1, 0, 0.0), (0, 2, 1, 1.0)][:size])
