"""The survival study: model passenger survival and fares without data leakage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count_if, desc, lit

from siftwell.ml import metrics
from siftwell.ml.forests import ForestSettings, fit_forest
from siftwell.ml.imbalance import oversample, with_class_weights
from siftwell.ml.linear import fit_least_squares, fit_logistic
from siftwell.ml.out_of_bag import OutOfBag, score_out_of_bag
from siftwell.ml.persistence import save_and_verify
from siftwell.ml.preprocessing import PreprocessorModel
from siftwell.ml.splits import FOLDS, split_rows, train_and_test
from siftwell.ml.training import Learner, Task, predict, training_set
from siftwell.ml.trees import fit_tree, tree_rules
from siftwell.ml.tuning import Tuning, forest_grid, tune_forest
from siftwell.operators.missing import drop_missing
from siftwell.operators.ordering import top_k
from siftwell.operators.reshape import union_all
from siftwell.operators.summaries import label_shares
from siftwell.runtime import (
    literal_table,
    map_concurrently,
    materialize,
    run_concurrently,
)
from siftwell.sources.csv_files import snapshot_csv
from siftwell.sources.tables import write_reports, write_table

log = logging.getLogger(__name__)

SURVIVAL = Task(
    "row_id",
    "survived",
    ("pclass", "age", "sibsp", "parch", "fare"),
    ("sex", "embarked"),
)
FARE = Task(
    "row_id",
    "fare",
    ("pclass", "age", "sibsp", "parch", "survived"),
    ("sex", "embarked"),
)

CLASS_METRICS = ("precision", "recall", "f1")
CLASSIFIER_METRICS = ("accuracy", *CLASS_METRICS, "auc")
REGRESSION_METRICS = ("mae", "rmse", "r2", "adjusted_r2")


def labelled(passengers: DataFrame) -> DataFrame:
    """Return the passengers whose ``survived`` label is 0 or 1."""
    return passengers.filter(col("survived").isin(0, 1))


def split_labelled_passengers(passengers: DataFrame) -> DataFrame:
    """Split the labelled passengers 80/20 into training and test sets, stratified by label."""
    return split_rows(labelled(passengers), SURVIVAL.key, stratify_by=SURVIVAL.label)


def survival_rules(tree: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return a decision tree's rules, with the death and survival counts of ``rows`` at each node."""
    return tree_rules(tree, rows, SURVIVAL.label).withColumnsRenamed(
        {"negatives": "n_died", "positives": "n_survived"}
    )


def compute_oob_scores(rows: DataFrame, pipeline: PipelineModel) -> OutOfBag:
    """Compute out-of-bag scores for a pipeline whose bagged forest was fitted on ``rows``."""
    preprocessor, forest = pipeline.stages
    return score_out_of_bag(forest, SURVIVAL.examples(rows, preprocessor))


def compute_accuracy(rows: DataFrame, classifier: Transformer) -> float | None:
    """Compute a pipeline's accuracy on raw labelled rows."""
    return (
        predict(classifier, rows)
        .agg(metrics.accuracy(col("survived"), col("predicted")))
        .first()[0]
    )


@dataclass(frozen=True)
class ModelComparison:
    """Candidate pipelines by name, and their materialized predictions on a shared test set."""

    pipelines: dict[str, PipelineModel]
    predictions: DataFrame

    def scores(self) -> DataFrame:
        """Return each model's test set size, confusion matrix counts and classification metrics."""
        metrics_df = metrics.classification_metrics(self.predictions)
        return metrics.rounded(metrics_df, ["accuracy", *CLASS_METRICS]).select(
            metrics.MODEL,
            col("n").alias("test_rows"),
            (col("fn") + col("tp")).alias("test_positives"),
            *metrics.OUTCOMES,
            "accuracy",
            *CLASS_METRICS,
        )

    def ranking(self) -> DataFrame:
        """Return :meth:`scores` with ``auc`` and ``is_best`` (highest F1; ties go to the first model listed)."""
        auc_df = metrics.rounded(metrics.roc_auc(self.predictions), ["auc"]).select(
            metrics.MODEL, "auc"
        )
        model_position = array_position(lit(list(self.pipelines)), col(metrics.MODEL))
        ranked = top_k(
            self.scores().join(auc_df, metrics.MODEL),
            [desc("f1"), model_position],
            len(self.pipelines),
        )
        return ranked.withColumn("is_best", col("rnk") == 1).drop("rnk")

    def roc_points(self) -> DataFrame:
        """Return each model's ROC curve on the test set."""
        return metrics.roc_curve(self.predictions)


@dataclass(frozen=True)
class Experiment:
    """A stratified split and a preprocessor fitted on its training set, shared by all models."""

    split: DataFrame
    train: DataFrame
    test: DataFrame
    preprocessor: PreprocessorModel

    @classmethod
    def of(cls, passengers: DataFrame) -> Experiment:
        """Split the labelled passengers and fit the preprocessor on the training set."""
        split = split_labelled_passengers(passengers)
        train, test = train_and_test(split)
        return cls(split, train, test, SURVIVAL.fit_preprocessor(train))

    def compare(self, learners: Mapping[str, Learner]) -> ModelComparison:
        """Fit the learners concurrently on the training set, and score the test set with each."""

        def fit_and_predict(name: str) -> tuple[PipelineModel, DataFrame]:
            pipeline = PipelineModel([self.preprocessor, learners[name](examples)])
            scored = predict(pipeline, self.test).select(
                lit(name), "row_id", "survived", "probability", "predicted"
            )
            return pipeline, scored.toDF(
                metrics.MODEL, "row_id", "actual", "score", "predicted"
            )

        with training_set(SURVIVAL.examples(self.train, self.preprocessor)) as examples:
            pipelines, predictions = zip(
                *map_concurrently(examples.sparkSession, fit_and_predict, learners)
            )
        return ModelComparison(
            dict(zip(learners, pipelines)), materialize(union_all(predictions))
        )

    def compare_classifiers(
        self, forest: ForestSettings = ForestSettings()
    ) -> ModelComparison:
        """Compare logistic regression, a shallow decision tree and a random forest."""
        return self.compare(
            {
                "logistic_regression": fit_logistic,
                "decision_tree": fit_tree,
                "random_forest": partial(fit_forest, settings=forest),
            }
        )

    def compare_rebalancing(
        self,
        forest: ForestSettings = ForestSettings(),
        baseline: Transformer | None = None,
    ) -> DataFrame:
        """Return metrics and ``train_rows`` for forests trained with no rebalancing, class weights and SMOTE.

        Pass ``baseline`` to reuse a forest already fitted without rebalancing.
        """
        train_counts = dict.fromkeys(["baseline", "balanced"], self.train.count())

        def fit_with_smote(examples: DataFrame) -> Transformer:
            with training_set(oversample(examples, seed=forest.seed)) as oversampled:
                train_counts["smote"] = oversampled.count()
                return fit_forest(oversampled, forest)

        comparison = self.compare(
            {
                "baseline": lambda examples: baseline or fit_forest(examples, forest),
                "balanced": lambda examples: fit_forest(
                    with_class_weights(examples), forest
                ),
                "smote": fit_with_smote,
            }
        )
        train_counts_df = literal_table(
            self.train.sparkSession,
            train_counts.items(),
            "model_name string, train_rows long",
        )
        return train_counts_df.join(comparison.scores(), metrics.MODEL).drop("accuracy")


def fit_fare_regression(passengers: DataFrame) -> DataFrame:
    """Fit least squares on a training split of the passengers with a known fare.

    Return ``(row_id, fare, split, estimate, residual)`` for both training and test rows.
    """
    split = split_rows(drop_missing(passengers, [FARE.label]), FARE.key)
    train, _ = train_and_test(split)
    predictions = (
        FARE.fit(train, fit_least_squares)
        .transform(split)
        .select("row_id", "fare", "split", "estimate")
    )
    return predictions.withColumn("residual", col("fare") - col("estimate"))


def _select_test_predictions(predictions: DataFrame) -> DataFrame:
    _, test = train_and_test(predictions)
    return test.select(
        lit("fare").alias(metrics.MODEL), col("fare").alias("actual"), "estimate"
    )


def evaluate_fare_regression(predictions: DataFrame) -> DataFrame:
    """Compute test set regression metrics from the output of :func:`fit_fare_regression`."""
    return metrics.regression_metrics(
        _select_test_predictions(predictions),
        inputs=len(FARE.numeric) + len(FARE.categorical),
    )


def run_fare_regression(passengers: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Fit the fare regression, overwriting ``fare_residuals`` and the test set's ``fare_scores`` in ``folder``."""
    residuals = write_table(fit_fare_regression(passengers), f"{folder}/fare_residuals")
    return {
        "fare_residuals": residuals,
        "fare_scores": write_table(
            evaluate_fare_regression(residuals), f"{folder}/fare_scores"
        ),
    }


@dataclass(frozen=True)
class StudyResult:
    """The stored reports by name, the tuning result, and all metrics as ``(stage, subject, metric, amount)``."""

    reports: dict[str, DataFrame]
    tuning: Tuning
    summary: DataFrame


def run_study(
    passengers: DataFrame,
    folder: str,
    forest: ForestSettings = ForestSettings(),
    grid: Sequence[ForestSettings] | None = None,
    folds: int = FOLDS,
) -> StudyResult:
    """Run the full study, overwriting ``snapshot``, ``reports``, ``model`` and ``summary`` in ``folder``.

    The study starts from the raw snapshot rather than cleaned rows, so test data cannot leak into
    imputed values. The saved model is always the tuned forest, regardless of which classifier has
    the best F1, and the out-of-bag and test accuracies are computed for that same fitted model.
    """
    spark = passengers.sparkSession
    # The study scans its input many times; materialize it so the CSV is parsed only once.
    raw = materialize(snapshot_csv(passengers, f"{folder}/snapshot"))
    experiment = Experiment.of(raw)

    def run_comparisons() -> tuple[ModelComparison, DataFrame]:
        classifiers = experiment.compare_classifiers(forest)
        return classifiers, experiment.compare_rebalancing(
            forest, classifiers.pipelines["random_forest"].stages[-1]
        )

    # Run concurrently: grid search leaves cores idle while preparing folds and refitting the best model.
    tuning, (classifiers, rebalancing), fare_reports = run_concurrently(
        spark,
        lambda: tune_forest(experiment.train, SURVIVAL, grid or forest_grid(), folds),
        run_comparisons,
        lambda: run_fare_regression(raw, f"{folder}/reports"),
    )
    oob_result, roundtrip_predictions, test_accuracy = run_concurrently(
        spark,
        lambda: compute_oob_scores(experiment.train, tuning.pipeline),
        lambda: save_and_verify(tuning.pipeline, f"{folder}/model", experiment.test),
        lambda: compute_accuracy(experiment.test, tuning.pipeline),
    )
    tuned_scores = literal_table(
        spark,
        [("tuned_forest", tuning.cv_accuracy, oob_result.accuracy, test_accuracy)],
        "model_name string, cv_accuracy double, oob_accuracy double, test_accuracy double",
    )
    mismatch_count = count_if(col("predicted") != col("reloaded_predicted")).alias(
        "mismatches"
    )
    report_builders = {
        "classifiers": classifiers.ranking,
        "roc_points": classifiers.roc_points,
        "confusion_matrices": partial(
            metrics.confusion_matrix, classifiers.predictions
        ),
        "tree_rules": partial(
            survival_rules, classifiers.pipelines["decision_tree"], experiment.train
        ),
        "class_balance": partial(label_shares, experiment.split, "survived", "split"),
        "imbalance": lambda: rebalancing,
        "grid": partial(tuning.table, spark),
        "tuning": lambda: tuned_scores,
        "saved": lambda: roundtrip_predictions.agg(
            lit("tuned_forest").alias(metrics.MODEL), mismatch_count
        ),
        "fare_residual_profile": partial(
            metrics.residual_profile,
            _select_test_predictions(fare_reports["fare_residuals"]),
        ),
    }
    reports = fare_reports | write_reports(spark, report_builders, f"{folder}/reports")
    log.info(
        "Best classifier by F1: %s", reports["classifiers"].filter("is_best").first()
    )
    return StudyResult(
        reports, tuning, write_table(_build_summary(reports), f"{folder}/summary")
    )


def _build_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    stages = {
        "classifiers": (reports["classifiers"], CLASSIFIER_METRICS),
        "imbalance": (reports["imbalance"], CLASS_METRICS),
        "tuning": (reports["tuning"], ("cv_accuracy", "oob_accuracy", "test_accuracy")),
        "regression": (reports["fare_scores"], REGRESSION_METRICS),
        "saved": (reports["saved"], ("mismatches",)),
    }
    return union_all(
        metrics.rounded(report, metric_names)
        .withColumns({"stage": lit(stage), "subject": col(metrics.MODEL)})
        .unpivot(["stage", "subject"], list(metric_names), "metric", "amount")
        for stage, (report, metric_names) in stages.items()
    )
