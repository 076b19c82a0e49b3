import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm import queries
from siftwell.llm.components import find_connected_components
from siftwell.llm.jaccard import JaccardJoin, cluster_near_duplicates
from siftwell.runtime import literal_table
from tests.helpers import assert_rows, sample_dir, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    split_words,
)


def brute_force(rows):
    rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    tokenized = [split_words(text) for _, text in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    degrees, cluster_ids = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, rows[root][0], degree)
        for (doc_id, _), root, degree in zip(rows, cluster_ids, degrees)
    ]


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir(), "documents")
    ]
    assert_rows(queries.jaccard_join(spark, sample_dir()), brute_force(rows))


def test_large_cluster_across_multiple_blocks_with_edge_cases(spark, no_broadcasts):
    rng = random.Random(1)
    base_words = random_words("family", 120)
    chain_words = random_words("chain", 300)
    variants = [
        " ".join(f"x{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 80, 8)]
    at_threshold = [random_text("edge", count) for count in (104, 84, 83)]
    long_text = random_text("long", 150_000)
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        "one",
        "a b",
        "a  b",
        long_text,
        long_text + " more",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, random_text("same id", 30)),
        (None, chain[0]),
        (None, "nameless"),
    ]
    docs = documents(spark, [(*row, 1, 1) for row in rows], "node int, content int")
    result = cluster_near_duplicates(
        docs, JaccardJoin(block_texts=16, block_words=100_000)
    )
    assert_rows(result.select("doc_id", "class_id", "n_links"), brute_force(rows))


def test_pruning_thresholds_match_posterior_probability():
    grid = np.linspace(0, 1, 200_001)
    for n_hashes, min_matches in JaccardJoin(tolerance=1e-3).matches_needed().items():
        densities = [
            grid**matches * (1 - grid) ** (n_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 1e-3 <= retained_posterior


@pytest.mark.parametrize(
    ("shared", "survives"),
    [(40, True), (10, False)],
    ids=["at the threshold", "far below"],
)
def test_signatures_retain_pairs_at_threshold_and_prune_dissimilar_pairs(
    shared, survives
):
    join = JaccardJoin()
    texts = [
        random_text(pair, ngrams + 4)
        for pair in range(1_000)
        for ngrams in (50, shared)
    ]
    signatures = join.sketch(pa.array(texts)).field("signature").to_pylist()
    hashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(1_000, 2, -1)
    matches = hashes[:, 0] == hashes[:, 1]
    similarity = shared / 50
    assert matches.mean() == pytest.approx(similarity, abs=0.005)
    assert matches.sum(axis=1).var() == pytest.approx(
        matches.shape[1] * similarity * (1 - similarity), rel=0.15
    )
    shares_bucket = matches.reshape(1_000, join.bands, -1).all(axis=2).any(axis=1)
    passes_pruning = np.all(
        [
            matches[:, :n_hashes].sum(axis=1) >= min_matches
            for n_hashes, min_matches in join.matches_needed().items()
        ],
        axis=0,
    )
    assert ((shares_bucket & passes_pruning) == survives).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((node, 900) for node in range(100, 400)),
        (950, 950),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 900]
    ]
    assert_rows(
        find_connected_components(literal_table(spark, edges, "a long, b long")),
        expected,
    )
