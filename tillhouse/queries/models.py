"""Customer model queries: training sets, predictions, evaluation metrics and reports.

Each query trains the models it needs from the orders. Training is seeded, so results are consistent across queries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import churn, evaluation, features, lifetime_value, segmentation
from tillhouse.models.fitting import FitResult
from tillhouse.plans import refresh, scoring, training
from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.reports import customers, insights
from tillhouse.runtime import run_concurrently, materialize, scratch_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import (
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    MART_RFM,
    ML_CHURN,
    ML_LTV,
    ML_SEGMENTS,
)


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the churn training set."""
    return cast_decimals_to_double(
        features.churn_features(Shop(spark, folder).mart_rfm)
    )


def ltv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lifetime value (LTV) training set."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        features.ltv_features(shop.mart_rfm, shop.fact_orders)
    )


def standardize_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize recency, frequency and monetary value to z-scores."""
    return features.standardize_rfm(Shop(spark, folder).rfm_base)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split buyers into training and test sets, with a 20% holdout."""
    dated_orders = Shop(spark, folder).fact_orders.filter(
        F.col("created_at").isNotNull()
    )
    return features.train_test_split(dated_orders.select("customer_id").distinct())


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the clustering model, and return each buyer's stored segment."""
    warehouse, model_store = _create_scratch_stores(spark)
    training.train_segments(Shop(spark, folder).rfm_base, warehouse, model_store)
    training.publish(warehouse, model_store)
    return cast_decimals_to_double(warehouse.read(ML_SEGMENTS))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, share and mean RFM metrics of each customer cluster."""
    return customers.segment_summary(
        segmentation.fit_segments(Shop(spark, folder).rfm_base).scores
    )


def segment_count_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster count and inertia for k = 1 to 6, to validate k = 4 with the elbow method."""
    return segmentation.segment_count_elbow(Shop(spark, folder).rfm_base)


def predict_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the churn model, and return each buyer's stored churn probability."""
    warehouse, model_store = _create_scratch_stores(spark)
    training.train_churn(Shop(spark, folder).mart_rfm, warehouse, model_store)
    training.publish(warehouse, model_store)
    return warehouse.read(ML_CHURN)


def churn_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn model's precision, recall, F1 and accuracy on the holdout set."""
    return evaluation.classification_report(
        _fit_churn(Shop(spark, folder).mart_rfm).scores
    )


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn model's feature importances."""
    return churn.feature_importance(
        spark, _fit_churn(Shop(spark, folder).mart_rfm).model
    )


def churn_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 20-bin histogram of churn probabilities."""
    return insights.churn_histogram(_fit_churn(Shop(spark, folder).mart_rfm).scores)


def high_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyers whose churn probability is above 70%."""
    return insights.high_risk_customers(
        materialize(_fit_churn(Shop(spark, folder).mart_rfm).scores)
    )


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the churn model using features as of a year before the latest order and labels from the year since."""
    dataset = features.train_test_split(
        features.churn_backtest_features(Shop(spark, folder).fact_orders)
    )
    return cast_decimals_to_double(
        churn.fit_churn(dataset).scores.drop("churn_prediction")
    )


def predict_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the LTV model, and return each buyer's stored prediction."""
    shop = Shop(spark, folder)
    warehouse, model_store = _create_scratch_stores(spark)
    training.train_ltv(shop.mart_rfm, shop.fact_orders, warehouse, model_store)
    training.publish(warehouse, model_store)
    return cast_decimals_to_double(warehouse.read(ML_LTV))


def ltv_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the LTV model's error metrics and R-squared on the holdout set."""
    shop = Shop(spark, folder)
    return evaluation.regression_metrics(
        _fit_ltv(shop.mart_rfm, shop.fact_orders).scores
    )


def ltv_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted LTV per buyer."""
    shop = Shop(spark, folder)
    return insights.ltv_actual_vs_predicted(
        materialize(_fit_ltv(shop.mart_rfm, shop.fact_orders).scores)
    )


def ltv_early_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each buyer's total spend from the first half of their tenure."""
    dataset = features.train_test_split(
        features.early_ltv_features(Shop(spark, folder).fact_orders)
    )
    return cast_decimals_to_double(
        lifetime_value.fit_ltv(dataset, features.EARLY_LTV_FEATURES).scores
    )


def customer_risk_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's segment, churn risk and predicted LTV."""
    return cast_decimals_to_double(_risk_value(Shop(spark, folder)))


def segment_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean churn risk, predicted LTV and historical spend per customer cluster."""
    return insights.segment_intelligence(_risk_value(Shop(spark, folder)))


def rescore_from_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Join each buyer's training-time scores with the scores from the saved and reloaded models."""
    shop = Shop(spark, folder)
    rfm, orders = shop.mart_rfm, shop.fact_orders
    warehouse, model_store = _create_scratch_stores(spark)
    training_tasks = [
        partial(training.train_ltv, rfm, orders, warehouse, model_store),
        partial(training.train_segments, rfm, warehouse, model_store),
        partial(training.train_churn, rfm, warehouse, model_store),
    ]
    run_concurrently(spark, training_tasks)
    training.publish(warehouse, model_store)

    score_cols = ["customer_id", "segment_label", "churn_probability", "predicted_ltv"]
    baseline = insights.customer_risk_value(
        *map(warehouse.read, (ML_SEGMENTS, ML_CHURN, ML_LTV))
    )
    baseline = baseline.select(score_cols).toDF(
        "customer_id", "trained_label", "trained_probability", "trained_ltv"
    )
    return baseline.join(
        scoring.score_buyers(spark, model_store.location, orders).select(score_cols),
        "customer_id",
    )


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training input tables, train all four models and return counts for their output tables."""
    shop = Shop(spark, folder)
    warehouse, model_store = _create_scratch_stores(spark)
    load_tasks = [
        lambda: warehouse.replace(MART_RFM, shop.mart_rfm),
        lambda: warehouse.replace(FACT_ORDERS, shop.fact_orders),
        lambda: warehouse.replace(FACT_ORDER_ITEMS, shop.fact_order_items),
    ]
    run_concurrently(spark, load_tasks)
    warehouse.commit()
    return training.train_all_models(spark, warehouse.location, model_store.location)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and summarize the warehouse, models and reports, stopping and resuming after the warehouse stage."""
    warehouse_path = scratch_folder(spark, "warehouse")
    models_path = scratch_folder(spark, "models")
    refresh.full_refresh(
        spark, folder, warehouse_path, models_path, stop_after="warehouse"
    )
    refresh.full_refresh(spark, folder, warehouse_path, models_path)
    return cast_decimals_to_double(refresh.refresh_summary(spark, warehouse_path))


def _create_scratch_stores(spark: SparkSession) -> tuple[Store, Store]:
    return Store(spark, scratch_folder(spark, "warehouse")), Store(
        spark, scratch_folder(spark, "models")
    )


def _fit_churn(rfm: DataFrame) -> FitResult:
    return churn.fit_churn(features.train_test_split(features.churn_features(rfm)))


def _fit_ltv(rfm: DataFrame, fact_orders: DataFrame) -> FitResult:
    return lifetime_value.fit_ltv(
        features.train_test_split(features.ltv_features(rfm, fact_orders))
    )


def _risk_value(shop: Shop) -> DataFrame:
    rfm = shop.mart_rfm
    training_tasks = [
        partial(segmentation.fit_segments, rfm),
        partial(_fit_churn, rfm),
        partial(_fit_ltv, rfm, shop.fact_orders),
    ]
    return insights.customer_risk_value(
        *[result.scores for result in run_concurrently(shop.spark, training_tasks)]
    )
