from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import array, array_append, col, lit, xxhash64

from siftwell.functions.draws import bootstrap_count, random_uniform
from siftwell.ml.training import predict
from siftwell.plans.survival import (
    FARE,
    SURVIVAL,
    Experiment,
    labelled,
    run_study,
    split_labelled_passengers,
)
from siftwell.queries import modelling as queries
from siftwell.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows, encoded_passengers, sample_dir, read_table_rows


@pytest.fixture
def passengers(spark):
    return read_table(spark, sample_dir(), "passengers")


def with_female_flag(df, passengers):
    return df.join(
        passengers.select("row_id", col("sex").eqNullSafe("female").alias("female")),
        "row_id",
    )


def test_logistic_coefficients_match_reference(spark, data_dir):
    _, features, labels = encoded_passengers(spark, data_dir)
    feature_names = [
        row.feature
        for row in queries.fit_preprocessor(spark, data_dir)
        .orderBy("feature_pos")
        .collect()
    ]
    expected = dict(
        zip(
            [*feature_names, "intercept"],
            brute_force.fit_logistic_regression(
                features[labels >= 0], labels[labels >= 0]
            ),
        )
    )
    assert dict(
        queries.logistic_regression(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=1e-4, abs=2e-6)


def test_batch_predict_returns_logistic_probability_for_every_passenger(
    spark, data_dir
):
    ids, features, labels = encoded_passengers(spark, data_dir)
    *weights, intercept = brute_force.fit_logistic_regression(
        features[labels >= 0], labels[labels >= 0]
    )
    probabilities = 1 / (1 + np.exp(-(features @ weights + intercept)))
    assert_rows(
        queries.batch_predict(spark, data_dir),
        zip(ids, probabilities, probabilities > 0.5),
        tolerance=1e-4,
    )


def test_predict_supports_arbitrary_classifier(passengers):
    scored_df = predict(
        SURVIVAL.fit(labelled(passengers), GBTClassifier(maxIter=2).fit), passengers
    )
    assert scored_df.columns == [*passengers.columns, "probability", "predicted"]
    assert (
        scored_df.where(col("probability").between(0, 1)).count() == passengers.count()
    )


def test_fare_regression_matches_least_squares_solution(spark, data_dir):
    estimates_df = queries.fare_regression(spark, data_dir)
    joined_df = read_table(spark, data_dir, "passengers").join(
        estimates_df.drop("fare"), "row_id"
    )
    features = FARE.fit_preprocessor(joined_df.where("split = 'train'")).feature_array()
    fares_pdf = joined_df.withColumn("point", array_append(features, 1.0)).toPandas()
    design_matrix = np.vstack(fares_pdf.point)
    is_train = fares_pdf.split == "train"
    coefficients = np.linalg.lstsq(design_matrix[is_train], fares_pdf.fare[is_train])[0]
    assert fares_pdf.estimate.to_numpy() == pytest.approx(design_matrix @ coefficients)
    assert fares_pdf.residual.to_numpy() == pytest.approx(
        fares_pdf.fare - fares_pdf.estimate
    )

    n = (~is_train).sum()
    residuals = fares_pdf.residual[~is_train]
    r2 = 1 - (residuals**2).mean() / fares_pdf.fare[~is_train].var(ddof=0)
    expected = (
        n,
        residuals.abs().mean(),
        (residuals**2).mean() ** 0.5,
        r2,
        1 - (1 - r2) * (n - 1) / (n - 8),
    )
    assert_rows(queries.fare_scores(spark, data_dir), [expected])


def test_decision_tree_has_correct_node_counts_and_near_reference_impurity(
    spark, data_dir
):
    _, features, labels = encoded_passengers(spark, data_dir)
    features = features[labels >= 0]
    labels = labels[labels >= 0]
    feature_index = {
        row.feature: row.feature_pos - 1
        for row in queries.fit_preprocessor(spark, data_dir).collect()
    }
    node_masks = {1: np.ones(len(labels), dtype=bool)}
    impurity = 0
    for node in (
        queries.decision_tree_rules(spark, data_dir).orderBy("node_id").collect()
    ):
        mask = node_masks.pop(node.node_id)
        positive_rate = labels[mask].mean()
        assert (node.n_died, node.n_survived) == (
            (labels[mask] == 0).sum(),
            labels[mask].sum(),
        )
        assert (node.gini, node.predicted) == (
            pytest.approx(1 - positive_rate**2 - (1 - positive_rate) ** 2),
            positive_rate > 0.5,
        )
        assert mask.sum() >= 10 and node.depth == node.node_id.bit_length() - 1 <= 4
        if node.feature is None:
            impurity += mask.sum() * node.gini
        else:
            left_mask = features[:, feature_index[node.feature]] <= node.threshold
            node_masks |= {
                2 * node.node_id: mask & left_mask,
                2 * node.node_id + 1: mask & ~left_mask,
            }
    assert not node_masks
    assert impurity <= brute_force.greedy_tree_impurity(
        features, labels, 4, 10
    ) + 0.005 * len(labels)


def test_random_forest_holdout_auc_meets_baseline(spark, passengers):
    scored_pdf = with_female_flag(
        queries.random_forest(spark, sample_dir()), passengers
    ).toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    test_auc = brute_force.roc_auc(test_pdf.survived, test_pdf.probability)
    assert test_auc >= brute_force.roc_auc(test_pdf.survived, test_pdf.female)
    assert brute_force.roc_auc(train_pdf.survived, train_pdf.probability) > test_auc
    assert (
        scored_pdf.probability.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    )


def test_out_of_bag_scores_use_about_one_third_of_trees(spark, passengers):
    scored_pdf = with_female_flag(
        queries.oob_score(spark, sample_dir()), passengers
    ).toPandas()
    assert len(scored_pdf) == labelled(passengers).count()
    assert 72 < scored_pdf.oob_trees.mean() < 75 and 6 < scored_pdf.oob_trees.std() < 8
    assert (scored_pdf.oob_predicted == (scored_pdf.oob_probability > 0.5)).all()
    assert scored_pdf.oob_accuracy.to_numpy() == pytest.approx(
        (scored_pdf.oob_predicted == scored_pdf.survived).mean()
    )
    assert (
        scored_pdf.oob_accuracy[0]
        >= (scored_pdf.female == scored_pdf.survived).mean() - 0.02
    )


def assert_metrics_match_counts(row):
    assert (row.tn + row.fp + row.fn + row.tp, row.fn + row.tp) == (
        row.test_rows,
        row.test_positives,
    )
    assert row.precision == pytest.approx(row.tp / (row.tp + row.fp), abs=5.1e-5)
    assert row.recall == pytest.approx(row.tp / row.test_positives, abs=5.1e-5)
    assert row.f1 == pytest.approx(
        2 * row.tp / (2 * row.tp + row.fp + row.fn), abs=5.1e-5
    )
    assert row.tn + row.tp > max(row.test_positives, row.test_rows - row.test_positives)


def test_classifiers_are_compared_on_same_test_set(spark):
    metrics = {
        row.model_name: row
        for row in queries.compare_classifiers(spark, sample_dir()).collect()
    }
    model_names = ["logistic_regression", "decision_tree", "random_forest"]
    assert (
        len(metrics) == 3
        and len({(row.test_rows, row.test_positives) for row in metrics.values()}) == 1
    )
    assert [name for name in model_names if metrics[name].is_best] == [
        max(model_names, key=lambda name: metrics[name].f1)
    ]
    for row in metrics.values():
        assert_metrics_match_counts(row)
        assert row.auc > 0.75


def test_class_rebalancing_applies_only_to_training_set(spark):
    class_counts = {
        (row.split, row.survived): row.n
        for row in queries.class_balance(spark, sample_dir()).collect()
    }
    metrics = {
        row.strategy: row
        for row in queries.compare_imbalance(spark, sample_dir()).collect()
    }
    original_size = class_counts["train", 0] + class_counts["train", 1]
    oversampled_size = 2 * class_counts["train", 0]
    train_sizes = {strategy: row.train_rows for strategy, row in metrics.items()}
    assert train_sizes == {
        "baseline": original_size,
        "balanced": original_size,
        "smote": oversampled_size,
    }
    for row in metrics.values():
        assert (row.test_rows, row.test_positives) == (
            class_counts["test", 0] + class_counts["test", 1],
            class_counts["test", 1],
        )
        assert_metrics_match_counts(row)
    assert (
        min(metrics["balanced"].recall, metrics["smote"].recall)
        > metrics["baseline"].recall
    )


def test_reloaded_forest_predictions_match_original(spark, passengers):
    scored_pdf = (
        queries.model_roundtrip(spark, sample_dir())
        .join(passengers, "row_id")
        .toPandas()
    )
    assert len(scored_pdf) == passengers.count() and scored_pdf.matches.all()
    assert (scored_pdf.probability == scored_pdf.reloaded_probability).all()
    assert (scored_pdf.predicted == scored_pdf.survived).mean() > 0.7


def out_of_bag_accuracy(pipeline, train_df):
    """Compute OOB accuracy on the driver, scoring each row with the saved trees whose bootstrap sample excluded it."""
    preprocessor, forest = pipeline.stages
    nodes = forest.getOrDefault("nodes")
    params = forest.grown_by()
    tree_ids = range(1, params.n_trees + 1)
    count_cols = [
        bootstrap_count(
            random_uniform(xxhash64("row_id", lit(n)), params.seed, "bootstrap")
        )
        for n in tree_ids
    ]

    def predict_tree(point, node_id):
        _, positive_rate, feature, threshold, left_child = nodes[node_id]
        return (
            positive_rate
            if left_child is None
            else predict_tree(point, left_child + (point[feature] > threshold))
        )

    is_correct = []
    for label, point, sample_counts in train_df.select(
        "survived", preprocessor.feature_array(), array(*count_cols)
    ).collect():
        if probabilities := [
            predict_tree(point, root)
            for root, count in enumerate(sample_counts)
            if not count
        ]:
            is_correct.append((fmean(probabilities) > 0.5) == label)
    return fmean(is_correct)


def test_saved_model_predictions_match_original(spark):
    data_dir = sample_dir("sf0.001")
    forest_scores_df = queries.model_roundtrip(spark, data_dir).select(
        "row_id", "probability", "predicted"
    )
    expected = forest_scores_df.join(
        queries.batch_predict(spark, data_dir), "row_id"
    ).collect()
    assert len(expected) == len(read_table_rows(data_dir, "passengers"))
    assert_rows(queries.score_with_saved_model(spark, data_dir), expected)


def test_score_with_saved_model_returns_empty_for_single_class_input(
    spark, passengers, tmp_path
):
    passengers.where("survived = 1").write.parquet(str(tmp_path / "passengers.parquet"))
    assert queries.score_with_saved_model(spark, str(tmp_path)).isEmpty()
