"""Queries that evaluate models from their logged predictions. Rows are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.ml import metrics
from siftwell.sources.tables import read_table

FARE_FEATURE_COUNT = 7


def _read_class_scores(
    spark: SparkSession, data_dir: str, prediction_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "class_scores")
        .select("case_id", "model_name", "actual", prediction_col)
        .distinct()
    )


def _read_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_estimates").distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's predictions by actual and predicted label."""
    return metrics.confusion_matrix(_read_class_scores(spark, data_dir, "predicted"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy, and its precision, recall and F1 for the positive class."""
    return metrics.classification_metrics(
        _read_class_scores(spark, data_dir, "predicted")
    ).drop(*metrics.OUTCOMES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC curve, dropping redundant points."""
    return metrics.roc_curve(_read_class_scores(spark, data_dir, "score"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each classifier's ROC curve."""
    return metrics.roc_auc(_read_class_scores(spark, data_dir, "score"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier with the highest F1."""
    return metrics.best_by(classification_metrics(spark, data_dir), "f1").select(
        "model_name", "f1", "n"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fare model's MAE, RMSE, R-squared and adjusted R-squared."""
    return metrics.regression_metrics(
        _read_fare_estimates(spark, data_dir), FARE_FEATURE_COUNT
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual mean and standard deviation per predicted fare bin, to check for heteroscedasticity."""
    return metrics.residual_profile(_read_fare_estimates(spark, data_dir))
