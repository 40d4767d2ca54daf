"""Batch inference with saved models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.churn import score_churn
from tillhouse.models.features import churn_features, ltv_features
from tillhouse.models.lifetime_value import score_ltv
from tillhouse.models.segmentation import score_segments
from tillhouse.operators.rfm import mart_rfm
from tillhouse.operators.similarity import ProductSimilarities
from tillhouse.plans.training import CHURN_MODEL, LTV_MODEL, SEGMENT_MODEL
from tillhouse.reports.insights import customer_risk_value
from tillhouse.runtime import run_concurrently
from tillhouse.sources.store import Store
from tillhouse.sources.tables import SIMILARITY_ENTRIES, SIMILARITY_PRODUCTS


def score_buyers(
    spark: SparkSession, models_path: str, fact_orders: DataFrame
) -> DataFrame:
    """Predict segment, churn risk and LTV for each customer in `fact_orders` using the saved models."""
    store = Store(spark, models_path)
    segment_model, churn_model, ltv_model = run_concurrently(
        spark,
        [
            partial(store.load_model, name)
            for name in (SEGMENT_MODEL, CHURN_MODEL, LTV_MODEL)
        ],
    )
    rfm = mart_rfm(fact_orders)
    return customer_risk_value(
        score_segments(segment_model, rfm),
        score_churn(churn_model, churn_features(rfm)),
        score_ltv(ltv_model, ltv_features(rfm, fact_orders)),
    )


def load_similarities(spark: SparkSession, models_path: str) -> ProductSimilarities:
    """Load the saved product similarities for pairwise scoring or nearest-neighbour lookups."""
    store = Store(spark, models_path)
    return ProductSimilarities(
        store.read(SIMILARITY_PRODUCTS), store.read(SIMILARITY_ENTRIES)
    )
