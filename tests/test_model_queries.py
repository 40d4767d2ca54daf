"""Test the schemas, invariants and mutual consistency of the model queries on sample data."""

import math
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor

from tillhouse.models.features import CHURN_FEATURES
from tillhouse.models.segmentation import SEGMENT_LABELS
from tillhouse.queries import models

# Output schema of each query. The first column is the key, unless the query returns a single row.
EXPECTED_SCHEMAS = {
    "predict_ltv": "customer_id bigint, ltv double, held_out boolean, predicted_ltv double",
    "train_test_split": "customer_id bigint, held_out boolean",
    "segment_customers": (
        "customer_id bigint, recency bigint, frequency bigint, monetary double, cluster int, segment_label string"
    ),
    "segment_summary": (
        "segment_label string, customers bigint, share double, avg_recency double, avg_orders double, avg_spend "
        "double"
    ),
    "predict_churn": (
        "customer_id bigint, churned int, held_out boolean, churn_probability double, churn_prediction int"
    ),
    "churn_holdout_report": (
        "label string, support bigint, predicted bigint, correct bigint, precision_score double, recall_score "
        "double, f1_score double"
    ),
    "churn_feature_importance": "feature string, importance double, rank int",
    "churn_histogram": "bin int, bin_low double, bin_high double, customers bigint",
    "high_risk_customers": "customer_id bigint, churn_probability double, high_risk_count bigint",
    "full_refresh": (
        "total_revenue double, total_orders bigint, units_sold bigint, event_count bigint, scored_customers "
        "bigint, recommendations bigint, high_risk_customers bigint, avg_predicted_ltv double"
    ),
    "rescore_from_saved_models": (
        "customer_id bigint, trained_label string, trained_probability double, trained_ltv double, segment_label "
        "string, churn_probability double, predicted_ltv double"
    ),
    "ltv_holdout_metrics": "n_train bigint, n_test bigint, mae double, mse double, ltv_variance double, r2 double",
    "ltv_actual_vs_predicted": "customer_id bigint, ltv double, predicted_ltv double, axis_max double",
    "segment_intelligence": (
        "segment_label string, customers bigint, avg_churn_risk double, avg_predicted_ltv double, avg_spend double"
    ),
}


def memoize_fit(fit):
    """Cache fitted models by training data to keep these tests fast."""
    model_cache, lock = {}, Lock()

    def cached_fit(estimator, train_df):
        key = repr(
            [(row.features.toArray().tolist(), row[1:]) for row in train_df.collect()]
        )
        with lock:
            if key not in model_cache:
                model_cache[key] = fit(estimator, train_df)
            return model_cache[key].copy()

    return cached_fit


@pytest.fixture(scope="module")
def results(spark, small_shop):
    def run_query(name):
        result_df = getattr(models, name)(spark, small_shop)
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.toPandas()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for estimator in (RandomForestClassifier, GBTRegressor):
            patch.setattr(estimator, "fit", memoize_fit(estimator.fit))
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


@pytest.fixture(scope="module")
def keyed(results):
    return {
        name: pdf.set_index(pdf.columns[0], drop=False).sort_index()
        for name, (_, pdf) in results.items()
    }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_result_has_expected_schema_unique_key_and_no_nulls(results, keyed, name):
    assert results[name][0] == EXPECTED_SCHEMAS[name]
    assert (
        len(keyed[name])
        and keyed[name].index.is_unique
        and keyed[name].notna().all(axis=None)
    )


def test_models_share_customers_and_holdout_split(keyed):
    held_out = keyed["train_test_split"].held_out
    assert held_out.sum() == math.ceil(len(held_out) / 5)
    assert held_out.equals(keyed["predict_churn"].held_out) and held_out.equals(
        keyed["predict_ltv"].held_out
    )
    assert held_out.index.equals(keyed["segment_customers"].index)


def test_segment_reports_match_segment_assignments(keyed):
    segments = keyed["segment_customers"]
    summary = keyed["segment_summary"]
    insights = keyed["segment_intelligence"]
    labels = segments.segment_label
    avg_spend = segments.monetary.groupby(labels).mean()
    assert tuple(avg_spend.sort_values(ascending=False).index) == SEGMENT_LABELS
    assert (
        list(summary.customers)
        == list(insights.customers)
        == list(labels.value_counts().sort_index())
    )
    assert np.allclose(
        summary.avg_spend, avg_spend, atol=0.051, rtol=0
    ) and summary.share.sum() == pytest.approx(1)
    avg_churn_risk = keyed["predict_churn"].churn_probability.groupby(labels).mean()
    assert np.allclose(insights.avg_churn_risk, avg_churn_risk, atol=0.00051, rtol=0)


def test_churn_reports_match_predicted_probabilities(keyed):
    scores = keyed["predict_churn"]
    report = keyed["churn_holdout_report"]
    importances = keyed["churn_feature_importance"]
    probabilities = scores.churn_probability
    holdout = scores[scores.held_out]
    assert (
        probabilities.between(0, 1).all()
        and (scores.churn_prediction == (probabilities > 0.5)).all()
    )
    assert keyed["high_risk_customers"].churn_probability.equals(
        probabilities[probabilities > 0.7]
    )
    bins = (probabilities * 20).astype(int).clip(0, 19)
    assert list(keyed["churn_histogram"].customers) == list(
        np.bincount(bins, minlength=20)
    )
    assert report.support["accuracy"] == len(holdout)
    assert report.f1_score["accuracy"] == pytest.approx(
        (holdout.churned == holdout.churn_prediction).mean()
    )
    assert set(importances.index) == set(
        CHURN_FEATURES
    ) and importances.importance.sum() == pytest.approx(1, abs=0.003)


def test_ltv_reports_match_predictions(keyed):
    scores = keyed["predict_ltv"]
    chart = keyed["ltv_actual_vs_predicted"]
    metrics = keyed["ltv_holdout_metrics"].iloc[0]
    errors = (scores.ltv - scores.predicted_ltv)[scores.held_out]
    assert (metrics.n_train, metrics.n_test) == (len(scores) - len(errors), len(errors))
    assert (metrics.mae, metrics.mse) == pytest.approx(
        (errors.abs().mean(), (errors**2).mean())
    )
    assert chart.predicted_ltv.equals(scores.predicted_ltv) and chart.ltv.equals(
        scores.ltv
    )


def test_saved_models_and_full_refresh_produce_same_scores(keyed):
    rescored = keyed["rescore_from_saved_models"]
    summary = keyed["full_refresh"].iloc[0]
    for name, score_col, trained_col in [
        ("segment_customers", "segment_label", "trained_label"),
        ("predict_churn", "churn_probability", "trained_probability"),
        ("predict_ltv", "predicted_ltv", "trained_ltv"),
    ]:
        assert (
            list(rescored[score_col])
            == list(rescored[trained_col])
            == list(keyed[name][score_col])
        )
    assert (summary.scored_customers, summary.high_risk_customers) == (
        len(rescored),
        len(keyed["high_risk_customers"]),
    )
    assert summary.avg_predicted_ltv == pytest.approx(rescored.predicted_ltv.mean())
