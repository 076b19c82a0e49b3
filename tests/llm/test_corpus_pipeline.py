from collections import Counter

import pytest

import corpus_pipeline
from siftwell.llm.queries import read_corpus_table, toxicity_model
from siftwell.runtime import materialize
from tests.helpers import assert_rows, sample_dir, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    split_words,
)

COLUMNS_DDL = "lang string, source string, n_chars long, spans string, score string, n_lines string, `a.b` string"


@pytest.fixture(scope="module")
def model(spark):
    return toxicity_model(spark, sample_dir())


@pytest.fixture(autouse=True)
def train_once(model, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "toxicity_model", lambda spark, data_dir: model
    )


def collect_stage_outputs(spark, docs):
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir()))
        yield docs.collect()


def test_each_stage_produces_expected_output(spark):
    input_rows, labels = (
        read_table_rows(sample_dir(), name) for name in ("documents", "labels")
    )
    filtered, trimmed, deduped, mixed, encoded = collect_stage_outputs(
        spark, read_corpus_table(spark, sample_dir())
    )

    retained_ids = {row.doc_id for row in filtered}
    outcomes = Counter((row["toxic"], row["doc_id"] in retained_ids) for row in labels)
    assert (
        outcomes[1, False] > 3 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert_rows(
        filtered,
        [tuple(row.values()) for row in input_rows if row["doc_id"] in retained_ids],
    )

    assert {row.doc_id for row in trimmed} == retained_ids
    assert (
        0.9
        < sum(row.n_chars for row in trimmed) / sum(row.n_chars for row in filtered)
        < 1
    )
    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len({row.text for row in trimmed})
    )
    assert set(deduped) <= set(trimmed)

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert (
        abs(words_after - words_before) <= 10
        and 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3
    )
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)

    expected_ids = reference_token_ids([row.text for row in mixed])
    assert_rows(
        encoded,
        [
            (row.doc_id, row.source, ids, len(ids), True)
            for row, ids in zip(mixed, expected_ids)
        ],
    )
    assert_rows(corpus_pipeline.run(spark, sample_dir()), encoded)


def test_each_stage_handles_edge_cases(spark):
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "said twice", "en", "a")] * 2 + [
        (None, "nameless", None, "a"),
        (21, "x " * 100_000, "en", "b"),
    ]
    rows += [(20, random_text("same id", 3), "en", None)]
    outputs = list(
        collect_stage_outputs(
            spark,
            documents(spark, [(*row, None, *"wxyz") for row in rows], COLUMNS_DDL),
        )
    )
    assert [len(rows) for rows in outputs[:3]] == [12, 12, 9]
    assert {row[5:] for rows in outputs[:4] for row in rows} == {tuple("wxyz")}
    assert len(outputs[4]) == len(outputs[3]) and all(
        row.round_trips for row in outputs[4]
    )


def test_empty_input(spark):
    assert (
        list(collect_stage_outputs(spark, documents(spark, [], COLUMNS_DDL)))
        == [[]] * 5
    )
