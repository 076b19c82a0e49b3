import base64
import random
import re
import string
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from siftwell.llm import compression, queries
from siftwell.llm.batches import map_texts, pair_codes, pair_hashes
from siftwell.llm.compression import QualityRules
from siftwell.runtime import materialize
from tests.helpers import assert_rows, physical_plan, sample_dir, read_table_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_text, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_query_matches_brute_force_counts_and_keeps_high_quality_documents(spark):
    result = queries.compression_quality(spark, sample_dir())
    expected = [
        (row["doc_id"], *brute_force(row["text"]))
        for row in read_table_rows(sample_dir(), "documents")
    ]
    assert_rows(result.select("doc_id", *COUNT_COLUMNS), expected)
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir(), "labels")
        if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(
        kept_flags
    ) and "Exchange" not in physical_plan(result)


def test_each_quality_rule_with_edge_cases(spark):
    # Synthetic low-quality texts, each designed to violate one rule.
    rng = random.Random(2)
    noise = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(100))
    repetitive_text = " ".join(f"item-number-of-the-long-list-{i}" for i in range(150))
    cases = [
        *(
            (text, "too_short")
            for text in [
                *EDGE_CASE_TEXTS,
                "a\n a\na\n \n \n#a|\r\n#a|\r\n",
                random_text(0, 49),
            ]
        ),
        *((random_text(1, count), None) for count in (50, 50, 500, 300_000)),
        ("buy it now " * 40, "repeated_words"),
        (repetitive_text, "repetitive"),
        (noise, "incompressible"),
        (f"{noise} {repetitive_text} {random_text(2, 300)}", "odd_chunks"),
    ]
    docs = documents(
        spark,
        [(None, text, "x", "y") for text, _ in cases],
        "ratio string, words string",
    )
    for row, (text, reason) in zip(
        QualityRules().assess(docs).collect(), cases, strict=True
    ):
        assert (row.reason, row.kept, row.words) == (reason, reason is None, "y")
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force(text)
        if row.kept:
            assert row.ratio == pytest.approx(
                len(zstandard.compress(text.encode())) / len(text), abs=0.01
            )


def test_query_rejects_low_quality_documents_mostly_by_compression_ratio(spark):
    data_dir = sample_dir("sf0.1")
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = (
        queries.compression_quality(spark, data_dir).filter("NOT base_failed").collect()
    )
    low_quality, high_quality = (
        Counter(row.reason for row in rows if quality.get(row.doc_id) == label)
        for label in (0, 1)
    )
    assert (
        low_quality[None] <= 0.01 * low_quality.total()
        and high_quality[None] >= 0.99 * high_quality.total()
    )
    assert (
        low_quality["repetitive"] + low_quality["odd_chunks"]
        > 0.5 * low_quality.total()
    )


def test_rejects_random_letters_and_hex_at_any_length_and_inside_prose(spark):
    # The noise is synthetic.
    rng = random.Random(3)

    def make_noise(alphabet, count):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)
        )

    alphabets = (string.ascii_lowercase, "0123456789abcdef")
    cases = [
        (make_noise(alphabet, count), "incompressible")
        for alphabet in alphabets
        for count in (60, 200, 1_000, 5_000)
    ]
    cases += [
        (f"{random_text(4, 600)} {make_noise(alphabet, 600)}", "odd_chunks")
        for alphabet in alphabets
    ]
    result = QualityRules().assess(
        documents(spark, [(None, text) for text, _ in cases])
    )
    assert [row.reason for row in result.collect()] == [reason for _, reason in cases]


def test_fitting_narrows_ratio_bands_and_ignores_duplicates(spark):
    # Synthetic prose, plus a deliberately padded text that symbol counts would not detect.
    texts = [random_text(i, 500) for i in range(40)]
    padded = random_text("padded", 270).replace(" ", "-click ")
    docs = documents(
        spark, list(enumerate([*texts, random_text("lone", 9_000), *[padded] * 100]))
    )
    rules = QualityRules().fitted(docs)
    assert QualityRules().assess(docs).filter("NOT kept").isEmpty()
    assert [row.reason for row in rules.assess(docs).collect()] == [None] * 41 + [
        "repetitive"
    ] * 100
    chunks_only = replace(rules, bands=QualityRules().bands).assess(docs)
    assert [row.reason for row in chunks_only.collect()] == [None] * 41 + [
        "odd_chunks"
    ] * 100
    assert QualityRules().fitted(docs.repartition(7)) == rules


def test_query_computes_metrics_once_per_text(spark, monkeypatch):
    texts_processed = spark.sparkContext.accumulator(0)

    def map_texts_spy(text, compute, *args):
        def count_and_compute(texts):
            texts_processed.add(len(texts))
            return compute(texts)

        return map_texts(text, count_and_compute, *args)

    monkeypatch.setattr(compression, "map_texts", map_texts_spy)
    rows = queries.compression_quality(spark, sample_dir("sf0.001")).collect()
    assert texts_processed.value == len(rows) > 0


def test_precomputed_metrics_give_same_bands_and_results_as_raw_text(spark):
    # Synthetic prose and duplicates of a deliberately padded text, with null IDs, duplicate IDs and duplicate rows.
    padded = random_text("padded", 270).replace(" ", "-click ")
    accented = random_text("accented", 500).replace("e", "é")
    texts = [
        *(random_text(i, 500) for i in range(40)),
        accented,
        *[padded] * 100,
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(spark, [(i % 7 or None, text) for i, text in enumerate(texts)])
    metrics = materialize(QualityRules().measure(docs))
    rules = QualityRules().fitted(metrics, measured=True)
    assert rules == QualityRules().fitted(docs) and "text" not in metrics.columns
    expected = rules.assess(docs).drop("text").collect()
    assert_rows(
        rules.assess(metrics, measured=True).drop("n_bytes", "text_key"),
        expected,
        tolerance=0,
    )
    assert {None, "repetitive", "too_short"} <= {
        row.reason for row in expected
    } and len(expected) == len(texts)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, None), (1, None), (1, ""), (None, "")]]
)
def test_query_handles_input_without_text(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, 0, 0, 0, 0, 0, True, False, "too_short", None) for doc_id, _ in rows
    ]
    assert_rows(queries.compression_quality(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "hashes", [pair_hashes, lambda left, right: np.zeros_like(left)]
)
def test_repeated_word_counts_are_exact_despite_hash_collisions(monkeypatch, hashes):
    # Synthetic texts with a tiny vocabulary, so n-grams repeat within texts, between texts and across text boundaries.
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randint(0, 20))) for _ in range(200)
    ] * 2
    monkeypatch.setattr(compression, "pair_hashes", hashes)
    actual = QualityRules()._measure(pa.array(texts)).field("n_repeat_words")
    assert actual.to_pylist() == [
        brute_force(text)[COUNT_COLUMNS.index("n_repeat_words")] for text in texts
    ]


def test_exact_codes_are_computed_only_for_candidate_duplicate_ngrams(monkeypatch):
    monkeypatch.setattr(
        compression, "pair_codes", pair_codes_spy := Mock(wraps=pair_codes)
    )
    text = f"one two three {random_text(5, 1_000)} one two three"
    assert QualityRules()._measure(pa.array([text, text])).field(
        "n_repeat_words"
    ).to_pylist() == [6, 6]
    assert max(len(call.args[0]) for call in pair_codes_spy.call_args_list) == 4


def test_empty_input(spark):
    assert QualityRules().assess(documents(spark, [])).collect() == []
    assert (
        QualityRules()
        .fitted(documents(spark, []))
        .assess(documents(spark, []))
        .collect()
        == []
    )
