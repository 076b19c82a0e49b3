"""Queries for data splitting, feature encoding and model training on the passenger table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from siftwell.ml import imbalance
from siftwell.ml.forests import ForestSettings, fit_forest
from siftwell.ml.linear import coefficient_table, fit_logistic
from siftwell.ml.out_of_bag import fit_bagged_forest
from siftwell.ml.persistence import save_and_verify, save_pipeline, score_with_artifact
from siftwell.ml.splits import assign_folds, split_rows, train_and_test
from siftwell.ml.training import predict
from siftwell.ml.trees import fit_tree
from siftwell.ml.tuning import forest_grid, tune_forest
from siftwell.operators.missing import drop_missing
from siftwell.operators.neighbours.euclidean import nearest_neighbours
from siftwell.operators.summaries import label_shares
from siftwell.plans import survival
from siftwell.plans.survival import SURVIVAL
from siftwell.runtime import literal_table, map_concurrently, scratch_path, spread
from siftwell.sources.tables import read_table

SHALLOW_FOREST = ForestSettings(max_depth=4)


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _read_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.labelled(_read_passengers(spark, data_dir))


def _build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _read_labelled_passengers(spark, data_dir)
    return SURVIVAL.examples(labelled, SURVIVAL.fit_preprocessor(labelled))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled passengers 80/20 with exact split sizes, stratified by label."""
    split = survival.split_labelled_passengers(_read_passengers(spark, data_dir))
    return split.select(
        "row_id", "survived", "split", col("test_rows").alias("class_test_rows")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the passengers with a known fare 80/20, with exact split sizes."""
    with_fare = drop_missing(_read_passengers(spark, data_dir), ["fare"])
    return split_rows(with_fare, "row_id").select("row_id", "split", "test_rows")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution overall and in the stratified training and test sets."""
    return label_shares(stratified_split(spark, data_dir), "survived", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled passengers to five unshuffled, stratified folds."""
    return assign_folds(
        _read_labelled_passengers(spark, data_dir), "row_id", "survived"
    ).select("row_id", "survived", "fold")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the labelled passengers and return each feature's imputation and scaling values."""
    return SURVIVAL.fit_preprocessor(
        _read_labelled_passengers(spark, data_dir)
    ).describe(spark)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and one-hot encode every passenger's features, using statistics from labelled rows only."""
    preprocessor = SURVIVAL.fit_preprocessor(_read_labelled_passengers(spark, data_dir))
    return _read_passengers(spark, data_dir).select(
        "row_id",
        *(preprocessor.z_score(name).alias(f"{name}_z") for name in SURVIVAL.numeric),
        *(
            preprocessor.flags(name).alias(f"{name}_flags")
            for name in SURVIVAL.categorical
        ),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a balanced class weight to each labelled passenger."""
    return imbalance.with_class_weights(
        _read_labelled_passengers(spark, data_dir), "survived"
    ).select("row_id", "survived", "weight")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class passenger's five nearest neighbours within that class."""
    minority = imbalance.minority_of(_build_training_examples(spark, data_dir))
    return nearest_neighbours(minority.points, imbalance.NEIGHBOURS).withColumnRenamed(
        "point_id", "row_id"
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic minority-class samples needed to balance the classes, using SMOTE."""
    synthetic = imbalance.synthesize(_build_training_examples(spark, data_dir))
    return synthetic.withColumn("label", col("label").cast("long")).withColumnRenamed(
        "label", "survived"
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression to predict survival and return its coefficients."""
    return coefficient_table(
        spark, SURVIVAL.fit(_read_labelled_passengers(spark, data_dir), fit_logistic)
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every passenger with a logistic regression fitted on the labelled rows."""
    model = SURVIVAL.fit(_read_labelled_passengers(spark, data_dir), fit_logistic)
    return predict(model, _read_passengers(spark, data_dir)).select(
        "row_id", "probability", "predicted"
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow decision tree to predict survival and return each node's rule and class counts."""
    labelled = _read_labelled_passengers(spark, data_dir)
    return survival.survival_rules(SURVIVAL.fit(labelled, fit_tree), labelled)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled passenger with a 200-tree random forest fitted on the training set."""
    split = survival.split_labelled_passengers(_read_passengers(spark, data_dir))
    train, _ = train_and_test(split)
    scored = predict(SURVIVAL.fit(train, fit_forest), spread(split))
    return scored.select("row_id", "survived", "split", "probability", "predicted")


def oob_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled passenger's out-of-bag prediction, with the overall out-of-bag accuracy."""
    labelled = _read_labelled_passengers(spark, data_dir)
    oob_result = survival.compute_oob_scores(
        labelled,
        SURVIVAL.fit(labelled, partial(fit_bagged_forest, settings=SHALLOW_FOREST)),
    )
    return oob_result.scores.select(
        col("key").alias("row_id"),
        col("label").alias("survived"),
        "oob_trees",
        "oob_probability",
        "oob_predicted",
        lit(oob_result.accuracy).cast("double").alias("oob_accuracy"),
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three survival classifiers on the same test set and flag the best by F1."""
    return (
        survival.Experiment.of(_read_passengers(spark, data_dir))
        .compare_classifiers()
        .ranking()
    )


def compare_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no rebalancing, class weights and oversampling on the same unmodified test set."""
    scores = survival.Experiment.of(
        _read_passengers(spark, data_dir)
    ).compare_rebalancing()
    return scores.withColumnRenamed("model_name", "strategy")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 18 forest hyperparameter combinations and add the refitted best model's test accuracy."""
    train, test = train_and_test(
        survival.split_labelled_passengers(_read_passengers(spark, data_dir))
    )
    tuning = tune_forest(train, SURVIVAL, forest_grid())
    test_accuracy = when(
        col("is_best"), survival.compute_accuracy(test, tuning.pipeline)
    )
    return tuning.table(spark).withColumn("test_accuracy", test_accuracy)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least squares fare predictions and residuals for the training and test sets."""
    return survival.run_fare_regression(
        _read_passengers(spark, data_dir), scratch_path(spark, "fares")
    )["fare_residuals"]


def fare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare regression's MAE, RMSE, R-squared and adjusted R-squared on the test set."""
    return survival.evaluate_fare_regression(
        survival.fit_fare_regression(_read_passengers(spark, data_dir))
    ).drop("model_name")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a forest's predictions for every passenger before saving and after reloading it."""
    forest = SURVIVAL.fit(
        _read_labelled_passengers(spark, data_dir),
        partial(fit_forest, settings=SHALLOW_FOREST),
    )
    roundtrip_predictions = save_and_verify(
        forest, scratch_path(spark, "model"), _read_passengers(spark, data_dir)
    )
    return roundtrip_predictions.select(
        "row_id",
        "probability",
        "predicted",
        "reloaded_probability",
        "reloaded_predicted",
        "matches",
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every passenger with saved random forest and logistic regression artifacts.

    Both models are fitted and saved first. If either class is missing, nothing is saved and the result is empty.
    """
    labelled = _read_labelled_passengers(spark, data_dir)
    model_dir = scratch_path(spark, "models")
    learners = {
        "forest": partial(fit_forest, settings=SHALLOW_FOREST),
        "logistic": fit_logistic,
    }
    score_columns_ddl = "".join(
        f", {name}_probability double, {name}_predicted long" for name in learners
    )
    empty_df = literal_table(spark, [], f"row_id long{score_columns_ddl}")
    if labelled.select("survived").distinct().count() < 2:
        return empty_df

    def fit_and_save(name: str) -> None:
        save_pipeline(SURVIVAL.fit(labelled, learners[name]), f"{model_dir}/{name}")

    map_concurrently(spark, fit_and_save, learners)
    passengers = _read_passengers(spark, data_dir).drop("survived", "alive")
    for name in learners:
        column_mapping = {
            column: f"{name}_{column}" for column in ("probability", "predicted")
        }
        passengers = score_with_artifact(
            f"{model_dir}/{name}", passengers
        ).withColumnsRenamed(column_mapping)
    return passengers.select(empty_df.columns)


def survival_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full survival study and return the metrics from every stage."""
    return survival.run_study(
        _read_passengers(spark, data_dir), scratch_path(spark, "study")
    ).summary
