"""Test individual model properties using few trees. `test_refresh` trains the full-size models."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, order, run_sql
from tillhouse.models import churn, evaluation, features, lifetime_value, segmentation
from tillhouse.operators.rfm import mart_rfm
from tillhouse.operators.star_schema import fact_orders
from tillhouse.queries import models, models_sql
from tillhouse.queries.shop import Shop
from tillhouse.runtime import materialize
from tillhouse.sources import tables as T

RFM_SCHEMA = (
    "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,2)"
)


@pytest.fixture(scope="module")
def examples(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    features_df = features.ltv_features(shop.mart_rfm, shop.fact_orders).withColumns(
        {"monetary": F.col("ltv"), "churned": features.churn_label()}
    )
    return materialize(features.train_test_split(features_df))


def test_churn_begins_after_365_complete_days(spark):
    orders = [
        order(1, 1, 5, "2023-01-01 01:00"),
        order(2, 2, 5, "2023-01-01"),
        order(3, 3, 5, "2024-01-02"),
    ]
    labelled_df = features.churn_features(
        mart_rfm(fact_orders(create_df(spark, T.ORDERS, orders)))
    )
    assert_rows_equal(
        labelled_df.select("customer_id", "churned"), [(1, 0), (2, 1), (3, 0)]
    )


@pytest.mark.parametrize(
    "build, sql",
    [
        (features.churn_backtest_features, models_sql.CHURN_BACKTEST_FEATURES),
        (features.early_ltv_features, models_sql.EARLY_LTV_FEATURES),
    ],
    ids=["churn", "ltv"],
)
def test_forecast_features_do_not_leak_future_data(spark, any_shop, build, sql):
    assert_rows_equal(
        build(Shop(spark, any_shop).fact_orders), run_sql(any_shop, sql)[1]
    )


@pytest.mark.parametrize("customers", [0, 1, 5, 6, 4001])
def test_split_has_exact_size_and_is_independent_of_partitioning(spark, customers):
    ids_df = spark.range(customers).toDF("customer_id")
    split = dict(features.train_test_split(ids_df).collect())
    assert len(split) == customers and sum(split.values()) == math.ceil(customers / 5)
    assert split == dict(
        features.train_test_split(
            ids_df.orderBy(F.desc("customer_id")).repartition(3)
        ).collect()
    )
    if customers > 2000:
        assert 0.17 < np.mean([split[n] for n in range(2000)]) < 0.23
        assert split != dict(features.train_test_split(ids_df, seed=1).collect())


def test_segmentation_recovers_synthetic_clusters_and_labels_them_by_spend(spark):
    rng = random.Random(9)
    centroids = [(20, 30, 9000), (600, 12, 5000), (30, 2, 900), (900, 1, 100)]
    rfm_rows = [
        (
            4 * n + cluster,
            recency + rng.randrange(10),
            frequency,
            spend + rng.randrange(50),
        )
        for cluster, (recency, frequency, spend) in enumerate(centroids)
        for n in range(25)
    ]
    scores_df = segmentation.fit_segments(
        create_df(spark, RFM_SCHEMA, [*rfm_rows, (999, None, 1, 5)]), starts=2
    ).scores
    expected = [
        (row[0], row[0] % 4, segmentation.SEGMENT_LABELS[row[0] % 4])
        for row in rfm_rows
    ]
    assert_rows_equal(
        scores_df.select("customer_id", "cluster", "segment_label"), expected
    )


@pytest.mark.parametrize(
    "spends",
    [
        [],
        [5],
        [5, 5],
        [5, 7, 5],
        [1] * 200 + [2, 3, 10**9],
        [1] * 300 + [2, 10**4, 10**8],
    ],
    ids=len,
)
def test_segment_count_matches_distinct_rfm_points_up_to_four(spark, spends):
    rfm_df = create_df(
        spark, RFM_SCHEMA, [(n, 3, 1, spend) for n, spend in enumerate(spends)]
    )
    label_by_spend = dict(
        zip(sorted(set(spends), reverse=True), segmentation.SEGMENT_LABELS)
    )
    scores_df = segmentation.fit_segments(rfm_df, starts=2).scores.select(
        "customer_id", "segment_label"
    )
    assert_rows_equal(
        scores_df, [(n, label_by_spend[spend]) for n, spend in enumerate(spends)]
    )


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_elbow_curve_has_converged_clusters_and_decreasing_inertia(
    spark, request, shop
):
    input_dir = request.getfixturevalue(shop)
    points = np.array(
        [row[1:] for row in run_sql(input_dir, models_sql.STANDARDIZE_RFM)[1]]
    )
    curve = models.segment_count_elbow(spark, input_dir).toPandas()
    inertias = curve.groupby("k").inertia.first()
    assert (
        list(inertias.index) == [1, 2, 3, 4, 5, 6] and inertias.is_monotonic_decreasing
    )
    assert inertias[1] == pytest.approx(3 * len(points))
    for k, clusters in curve.groupby("k"):
        assert sorted(clusters.cluster) == list(
            range(min(k, len(np.unique(points, axis=0))))
        )
        assert clusters.customers.sum() == len(points)
        centroids = clusters[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
        recomputed_inertia = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
        )
        assert recomputed_inertia == pytest.approx(inertias[k], rel=0.01, abs=1e-9)


@pytest.mark.parametrize(
    "fit, label, score",
    [
        (churn.fit_churn, "churned", "churn_probability"),
        (lifetime_value.fit_ltv, "ltv", "predicted_ltv"),
    ],
)
def test_model_is_independent_of_holdout_labels_and_partitioning(
    examples, fit, label, score
):
    corrupted_df = examples.withColumn(
        label, F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    )
    expected = fit(examples, trees=4).scores.select("customer_id", score).collect()
    assert_rows_equal(
        fit(corrupted_df.repartition(7), trees=4).scores.select("customer_id", score),
        expected,
    )


def test_scores_are_independent_of_parallelism(spark, monkeypatch):
    rng = random.Random(10)
    rows = [
        (n, rng.randrange(900), rng.randint(1, 9), rng.randrange(10**4))
        for n in range(12_000)
    ]
    extra_cols = {
        "held_out": F.lit(False),
        "churned": (F.col("recency") + F.col("customer_id") % 300 > 600).cast("int"),
    }

    def fit_and_score(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        rfm_df = create_df(spark, RFM_SCHEMA, rows).repartition(parallelism)
        churn_df = churn.fit_churn(
            rfm_df.withColumns(extra_cols),
            ["recency", "monetary"],
            trees=5,
            max_depth=4,
        ).scores
        return sorted(churn_df.collect()), sorted(
            segmentation.fit_segments(rfm_df, starts=2).scores.collect()
        )

    assert fit_and_score(2) == fit_and_score(16)


@pytest.mark.parametrize(
    "build, names, spends",
    [
        (
            lambda orders_df: features.ltv_features(mart_rfm(orders_df), orders_df),
            features.LTV_FEATURES,
            [10_000 + n / 2 for n in range(200)],
        ),
        (
            features.early_ltv_features,
            features.EARLY_LTV_FEATURES,
            [9900 + n / 2 for n in range(500)],
        ),
    ],
    ids=["value", "forecast"],
)
def test_gbt_distinguishes_small_spend_differences(spark, build, names, spends):
    orders_df = fact_orders(
        create_df(
            spark, T.ORDERS, [order(n, n, spend) for n, spend in enumerate(spends)]
        )
    )
    scores_df = lifetime_value.fit_ltv(
        features.train_test_split(build(orders_df)), names, trees=30
    ).scores
    train = scores_df.where("NOT held_out").toPandas().astype({"ltv": float})
    quintile_means = train.groupby(train.customer_id * 5 // len(spends)).ltv.transform(
        "mean"
    )
    assert ((train.ltv - train.predicted_ltv) ** 2).sum() < 0.2 * (
        (train.ltv - quintile_means) ** 2
    ).sum()


def test_gbt_uses_fewer_partitions_without_changing_predictions(spark, monkeypatch):
    """The data has no ties in split gain; with ties, summation order would determine the chosen split."""
    columns = [
        "id AS customer_id",
        "id % 900 AS recency",
        "id DIV 900 AS frequency",
        "false AS held_out",
    ]
    features_df = spark.range(72_000).selectExpr(
        *columns, "sqrt(id) * log(2 + id % 900) AS ltv"
    )
    original_fit = lifetime_value.GBTRegressor.fit
    partition_counts = []

    def spy_fit(estimator, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(estimator, train_df)

    def fit_and_predict():
        scores_df = lifetime_value.fit_ltv(
            features_df, ["recency", "frequency"], trees=2
        ).scores
        return scores_df.select("customer_id", "predicted_ltv").collect()

    monkeypatch.setattr(lifetime_value.GBTRegressor, "fit", spy_fit)
    baseline_predictions = fit_and_predict()
    assert partition_counts == [12]
    monkeypatch.setattr(lifetime_value, "_FEW_TASKS", 64)
    assert_rows_equal(baseline_predictions, fit_and_predict())
    assert partition_counts == [12, 24]


@pytest.mark.parametrize(
    "trained_on, answer", [("false", 0), ("churned = 0", 0), ("churned = 1", 1)]
)
def test_churn_model_is_constant_with_fewer_than_two_training_classes(
    spark, examples, trained_on, answer
):
    model, scores_df = churn.fit_churn(
        examples.withColumn("held_out", ~F.expr(trained_on))
    )
    assert scores_df.select(
        "churn_probability", "churn_prediction"
    ).distinct().collect() == [(answer, answer)]
    expected = [
        (name, 0.0, rank)
        for rank, name in enumerate(sorted(features.CHURN_FEATURES), 1)
    ]
    assert_rows_equal(churn.feature_importance(spark, model), expected)


def test_ltv_model_predicts_zero_with_empty_training_set(examples):
    scores_df = lifetime_value.fit_ltv(
        examples.withColumn("held_out", F.lit(True))
    ).scores
    assert scores_df.select("predicted_ltv").distinct().collect() == [(0.0,)]


def test_models_fit_on_minimal_training_sets(examples):
    class_samples = [
        examples.where(F.col("churned") == label).first() for label in (0, 1)
    ]
    ltv_input_df = examples.withColumn(
        "held_out", F.col("customer_id") != class_samples[0].customer_id
    )
    predictions_df = (
        lifetime_value.fit_ltv(ltv_input_df, trees=3)
        .scores.select("predicted_ltv")
        .distinct()
    )
    assert_rows_equal(predictions_df, [(class_samples[0].ltv,)])
    churn_input_df = examples.withColumn(
        "held_out",
        ~F.col("customer_id").isin([row.customer_id for row in class_samples]),
    )
    assert (
        churn.fit_churn(churn_input_df)
        .scores.where("NOT held_out AND churn_prediction != churned")
        .isEmpty()
    )


def test_churn_forecast_holdout_auc_beats_chance(spark, sample_shop):
    scores = models.churn_backtest(spark, sample_shop).toPandas()
    assert scores.churn_probability.between(
        0, 1
    ).all() and scores.held_out.sum() == math.ceil(len(scores) / 5)
    holdout = scores[scores.held_out]
    churned_probs, retained_probs = (
        holdout.churn_probability[holdout.churned == label].to_numpy()
        for label in (1, 0)
    )
    assert (churned_probs[:, None] > retained_probs).mean() > 0.6


def test_ltv_forecast_beats_mean_baseline_on_holdout(spark, sample_shop):
    scores = models.ltv_early_forecast(spark, sample_shop).toPandas()
    holdout = scores[scores.held_out]
    train_mean = scores.ltv[~scores.held_out].mean()
    assert (holdout.ltv - holdout.predicted_ltv).abs().mean() < 0.5 * (
        holdout.ltv - train_mean
    ).abs().mean()
    assert (
        scores.groupby(list(features.EARLY_LTV_FEATURES)).predicted_ltv.nunique().max()
        == 1
    )


def test_classification_report_matches_known_values(spark):
    outcomes = [(0, 0), (0, 0), (0, 1), (1, 1)]
    scored = [
        (n, actual, True, 0.5, predicted)
        for n, (actual, predicted) in enumerate(outcomes)
    ] + [(9, 1, False, 0, 0)]
    expected = [
        ("Active", 3, 2, 2, 1.0, 2 / 3, 0.8),
        ("Churned", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("accuracy", 4, 4, 3, 0.75, 0.75, 0.75),
        ("macro avg", 4, 4, 3, 0.75, 5 / 6, 11 / 15),
        ("weighted avg", 4, 4, 3, 0.875, 0.75, 23 / 30),
    ]
    assert_rows_equal(
        evaluation.classification_report(create_df(spark, T.ML_CHURN, scored)), expected
    )
    expected_for_empty = [(row[0], 0, 0, 0, 0.0, 0.0, 0.0) for row in expected]
    assert_rows_equal(
        evaluation.classification_report(create_df(spark, T.ML_CHURN, [])),
        expected_for_empty,
    )


def test_regression_metrics_match_known_values(spark):
    scored = [(1, 10, True, 12.0), (2, 20, True, 16.0), (3, 500, False, 0.0)]
    assert_rows_equal(
        evaluation.regression_metrics(create_df(spark, T.ML_LTV, scored)),
        [(1, 2, 3.0, 10.0, 25.0, 0.6)],
    )
    assert_rows_equal(
        evaluation.regression_metrics(create_df(spark, T.ML_LTV, scored[:1])),
        [(0, 1, 2.0, 4.0, 0.0, None)],
    )
    assert_rows_equal(
        evaluation.regression_metrics(create_df(spark, T.ML_LTV, [])),
        [(0, 0, None, None, None, None)],
    )
