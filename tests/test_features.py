import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, format_string, lit

from siftwell.functions.draws import bootstrap_count, random_uniform
from siftwell.ml.preprocessing import Preprocessor
from siftwell.queries import modelling as queries
from tests.brute_force import euclidean_distances
from tests.helpers import NAN, assert_rows, encoded_passengers, read_table_rows


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id * 3 AS id", f"int(id >= {n_negative}) AS y"
    )


def test_train_test_splits_have_expected_sizes(spark, data_dir):
    passengers = read_table_rows(data_dir, "passengers")
    stratified_pdf = queries.stratified_split(spark, data_dir).toPandas()
    assert sorted(stratified_pdf.row_id) == sorted(
        p["row_id"] for p in passengers if p["survived"] in (0, 1)
    )
    assert (stratified_pdf.split == "test").sum() == math.ceil(len(stratified_pdf) / 5)
    for _, class_pdf in stratified_pdf.groupby("survived"):
        assert set(class_pdf.class_test_rows) == {(class_pdf.split == "test").sum()}

    random_pdf = queries.random_split(spark, data_dir).toPandas()
    assert len(random_pdf) == sum(
        p["fare"] is not None and not math.isnan(p["fare"]) for p in passengers
    )
    assert (
        set(random_pdf.test_rows)
        == {(random_pdf.split == "test").sum()}
        == {math.ceil(len(random_pdf) / 5)}
    )


def test_bootstrap_counts_are_poisson(spark):
    sample_count = bootstrap_count(random_uniform(col("id"), 1, "test"))
    frequencies = dict(spark.range(200_000).groupBy(sample_count).count().collect())
    for k in range(5):
        assert frequencies[k] / 200_000 == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.004
        )


def test_preprocessor_uses_only_training_statistics(spark):
    schema = "x double, flat double, empty double, port string, nothing string"
    train_rows = [
        (1.0, 0.1, None, "b", None),
        (NAN, 0.1, None, "a", None),
        (3.0, None, NAN, "C", None),
    ]
    preprocessor = Preprocessor(["x", "flat", "empty"], ["port", "nothing"]).fit(
        spark.createDataFrame(train_rows, schema)
    )
    assert preprocessor.feature_names() == ["x", "flat", "port_a", "port_b"]

    test_df = spark.createDataFrame(
        [(None, 0.1, 5.0, "B", "new"), (4.0, 2.1, None, "b", None)], schema
    )
    features_df = preprocessor.transform(test_df).select(vector_to_array("features"))
    assert_rows(
        features_df, [([0.0, 0.0, 0.0, 0.0],), ([2 / math.sqrt(2 / 3), 2.0, 0.0, 1.0],)]
    )
    assert tuple(
        test_df.select(
            preprocessor.z_score("empty"), preprocessor.flags("nothing")
        ).first()
    ) == (None, [])


def test_high_cardinality_column_is_one_hot_encoded_as_sparse_vector(spark):
    df = spark.range(5_001).select(
        "id", format_string("é%04d", "id").alias("port"), lit("x").alias("sole")
    )
    preprocessor = Preprocessor(["id"], ["sole", "port"]).fit(df.where("id < 5000"))
    assert preprocessor.feature_names() == [
        "id",
        *(f"port_é{i:04d}" for i in range(1, 5_000)),
    ]
    for row in preprocessor.transform(df).collect():
        one_hot_indices = [row.id] if 0 < row.id < 5_000 else []
        assert (len(row.features), list(row.features.indices)) == (
            5_000,
            [0, *one_hot_indices],
        )
    one_hot_rows = (
        df.where("id IN (0, 7, 5000)")
        .orderBy("id")
        .select(preprocessor.flags("port"))
        .collect()
    )
    assert [row[0] for row in one_hot_rows] == [
        [0] * 4_999,
        [0] * 6 + [1] + [0] * 4_992,
        [0] * 4_999,
    ]


def minority_distances(spark, data_dir):
    ids, features, labels = encoded_passengers(spark, data_dir)
    label = int((labels == 1).sum() <= (labels == 0).sum())
    points = features[labels == label]
    return (
        label,
        {row_id: i for i, row_id in enumerate(ids[labels == label])},
        points,
        euclidean_distances(points),
    )


def test_minority_neighbours_match_brute_force_knn(spark, data_dir):
    _, index_by_id, _, distances = minority_distances(spark, data_dir)
    knn_pdf = queries.minority_neighbours(spark, data_dir).toPandas()
    row_idx = knn_pdf.row_id.map(index_by_id)
    neighbour_idx = knn_pdf.neighbour_id.map(index_by_id)
    assert (
        len(knn_pdf.drop_duplicates(["row_id", "neighbour_id"]))
        == len(knn_pdf)
        == 5 * len(index_by_id)
    )
    assert knn_pdf.distance.to_numpy() == pytest.approx(
        distances[row_idx, neighbour_idx]
    )
    assert knn_pdf.distance.to_numpy() == pytest.approx(
        np.sort(distances)[row_idx, knn_pdf.rnk - 1]
    )


def test_smote_interpolates_between_minority_neighbours(spark, data_dir):
    minority_label, index_by_id, points, distances = minority_distances(spark, data_dir)
    majority_count = sum(
        p["survived"] == 1 - minority_label
        for p in read_table_rows(data_dir, "passengers")
    )
    smote_pdf = queries.smote_oversample(spark, data_dir).toPandas()
    base_idx = smote_pdf.base_id.map(index_by_id)
    neighbour_idx = smote_pdf.neighbour_id.map(index_by_id)

    assert sorted(smote_pdf.synthetic_no) == list(
        range(1, majority_count - len(index_by_id) + 1)
    )
    assert set(smote_pdf.survived) == {minority_label}
    assert (
        distances[base_idx, neighbour_idx] <= np.sort(distances)[base_idx, 4] + 1e-12
    ).all()
    assert smote_pdf.gap.between(0, 1).all() and smote_pdf.gap.mean() == pytest.approx(
        0.5, abs=1 / math.sqrt(len(smote_pdf))
    )
    interpolated = points[base_idx] + smote_pdf.gap.to_numpy()[:, None] * (
        points[neighbour_idx] - points[base_idx]
    )
    assert np.vstack(smote_pdf.features) == pytest.approx(interpolated)
