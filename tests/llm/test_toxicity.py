import zlib

import numpy as np
import pytest

from siftwell.llm import queries
from siftwell.llm.toxicity import (
    NgramClassifier,
    drop_toxic,
    fit_classifier,
    score_documents,
)
from siftwell.runtime import literal_table
from tests.helpers import assert_rows, sample_dir, read_table_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_text

# "zyxgrub" is a made-up insult.
TRAINING_ROWS = [
    (doc_id, random_text(doc_id, 30) + " zyxgrub" * (doc_id % 5 == 0))
    for doc_id in range(200)
]


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(201)]
    invalid_labels = [(None, 1), (1, None), (2, 7), (5, 0), (999, 1)]
    return fit_classifier(
        documents(spark, [*TRAINING_ROWS, (200, None), TRAINING_ROWS[0]]),
        make_labels_df(spark, labels + invalid_labels),
    )


def test_classifies_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert len(rows) == 10_000
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    actual, predicted = np.array(held_out, bool).T
    assert predicted[actual].mean() > 0.85 and predicted[~actual].mean() < 0.02


def test_scores_full_text_and_ignores_other_columns(spark, model):
    clean_text = random_text("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text + " ZyxGrub" * 20,
        "zyxgrub",
        "zyxgrub",
    ]
    docs = documents(spark, [(None, text, "own") for text in texts], "score string")
    scored = score_documents(docs, model).collect()
    assert [row.predicted for row in scored] == [0] * (len(texts) - 3) + [1, 1, 1]
    assert scored[0].score == scored[1].score
    assert_rows(drop_toxic(docs, model), [(None, text, "own") for text in texts[:-3]])


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = NgramClassifier.load(spark, str(tmp_path / "model"))
    docs = documents(spark, TRAINING_ROWS)
    assert_rows(
        score_documents(docs, loaded_model),
        score_documents(docs, model).collect(),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("known", "about"),
    [([], 0), ([(1, 0), (2, 0)], 0), ([(n, 1) for n in range(99)], 0.99)],
)
def test_scores_fall_back_to_positive_rate_when_a_class_is_missing(spark, known, about):
    docs = documents(spark, TRAINING_ROWS)
    scores = {
        row.score
        for row in score_documents(
            docs, fit_classifier(docs, make_labels_df(spark, known))
        ).collect()
    }
    assert list(scores) == pytest.approx([about], abs=1e-3)
