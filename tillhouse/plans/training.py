"""Training jobs that fit the four models on warehouse data and save predictions, artifacts and metrics.

Each `train_*` step stages its output table in the warehouse, and its model and evaluation in the
model store. `publish` commits the staged writes.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.churn import feature_importance, fit_churn
from tillhouse.models.evaluation import classification_report, regression_metrics
from tillhouse.models.features import churn_features, ltv_features, train_test_split
from tillhouse.models.lifetime_value import fit_ltv
from tillhouse.models.segmentation import fit_segments
from tillhouse.operators.recommendations import product_recommendations
from tillhouse.operators.similarity import ProductSimilarities, customer_product_matrix
from tillhouse.reports.customers import segment_summary
from tillhouse.runtime import run_concurrently, discarding_intermediates
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store
from tillhouse.sources.tables import Table

SEGMENT_MODEL = "segment_model"
CHURN_MODEL = "churn_model"
LTV_MODEL = "ltv_model"

SEGMENT_SUMMARY = Table("segment_summary")
CHURN_HOLDOUT_REPORT = Table("churn_holdout_report")
CHURN_FEATURE_IMPORTANCE = Table("churn_feature_importance")
LTV_HOLDOUT_METRICS = Table("ltv_holdout_metrics")


def train_all_models(spark: SparkSession, warehouse: str, models: str) -> DataFrame:
    """Train all models on the data at `warehouse`, save them at `models` and return output table counts."""
    return retrain(Store(spark, warehouse), Store(spark, models))


def retrain(warehouse: Store, models: Store) -> DataFrame:
    """Train the four independent models concurrently using open stores. See `train_all_models`."""
    if warehouse.location == models.location:
        raise ValueError("The warehouse and the models need a location each.")
    rfm, orders, lines = map(
        warehouse.read, (T.MART_RFM, T.FACT_ORDERS, T.FACT_ORDER_ITEMS)
    )
    tasks = [
        partial(train_ltv, rfm, orders, warehouse, models),
        partial(train_segments, rfm, warehouse, models),
        partial(train_churn, rfm, warehouse, models),
        partial(train_recommendations, lines, warehouse, models),
    ]
    run_concurrently(warehouse.spark, tasks)
    publish(warehouse, models)
    return reduce(
        DataFrame.union,
        [_table_counts(table, warehouse.read(table)) for table in T.MODEL_TABLES],
    )


@discarding_intermediates()
def train_segments(rfm: DataFrame, warehouse: Store, models: Store) -> None:
    """Fit and stage the clustering model with its scaling and labels, segment assignments and summary."""
    model, scores = fit_segments(rfm)
    models.save_model(SEGMENT_MODEL, model)
    models.replace(
        SEGMENT_SUMMARY, segment_summary(warehouse.replace(T.ML_SEGMENTS, scores))
    )


@discarding_intermediates()
def train_churn(rfm: DataFrame, warehouse: Store, models: Store) -> None:
    """Fit and stage the churn random forest with its scores, holdout metrics and feature importances."""
    model, scores = fit_churn(train_test_split(churn_features(rfm)))
    models.save_model(CHURN_MODEL, model)
    models.replace(
        CHURN_HOLDOUT_REPORT,
        classification_report(warehouse.replace(T.ML_CHURN, scores)),
    )
    models.replace(CHURN_FEATURE_IMPORTANCE, feature_importance(models.spark, model))


@discarding_intermediates()
def train_ltv(
    rfm: DataFrame, fact_orders: DataFrame, warehouse: Store, models: Store
) -> None:
    """Fit and stage the gradient-boosted lifetime value model with its predictions and holdout metrics."""
    model, scores = fit_ltv(train_test_split(ltv_features(rfm, fact_orders)))
    models.save_model(LTV_MODEL, model)
    models.replace(
        LTV_HOLDOUT_METRICS, regression_metrics(warehouse.replace(T.ML_LTV, scores))
    )


@discarding_intermediates()
def train_recommendations(
    fact_order_items: DataFrame, warehouse: Store, models: Store
) -> None:
    """Compute and stage product similarities and the recommendations derived from them."""
    similarities = ProductSimilarities.of(customer_product_matrix(fact_order_items))
    writes = [
        lambda: warehouse.replace(
            T.ML_RECOMMENDATIONS, product_recommendations(similarities)
        ),
        lambda: models.replace(T.SIMILARITY_PRODUCTS, similarities.products),
        lambda: models.replace(T.SIMILARITY_ENTRIES, similarities.entries),
    ]
    run_concurrently(models.spark, writes)


def publish(warehouse: Store, models: Store) -> None:
    """Commit both stores, models first, so that published scores always come from a loadable model."""
    models.commit()
    warehouse.commit()


def _table_counts(table: Table, df: DataFrame) -> DataFrame:
    """Count a model table's rows and the distinct customer or product keys in its first column."""
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(df.columns[0]).alias("entity_count"),
    )
