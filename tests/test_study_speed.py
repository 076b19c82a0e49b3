"""Tests for the survival study's performance optimizations on large tables."""

from threading import Event

import numpy as np
import pytest
from siftwell.plans import survival


def test_classifier_comparison_runs_concurrently_with_grid_search(
    spark, tmp_path, monkeypatch
):
    comparison_started = Event()

    def fake_compare_classifiers(*_):
        comparison_started.set()
        raise InterruptedError

    def fake_tune_forest(*_):
        assert comparison_started.wait(10)
        raise InterruptedError

    monkeypatch.setattr(
        survival.Experiment, "of", lambda df: survival.Experiment(df, df, df, None)
    )
    monkeypatch.setattr(
        survival.Experiment, "compare_classifiers", fake_compare_classifiers
    )
    monkeypatch.setattr(survival, "tune_forest", fake_tune_forest)
    monkeypatch.setattr(survival, "run_fare_regression", lambda *_: {})
    with pytest.raises(InterruptedError):
        survival.run_study(spark.range(3).toDF("row_id"), str(tmp_path))
