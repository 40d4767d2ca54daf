"""Product similarity and recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import recommendations, similarity
from tillhouse.operators.similarity import ProductSimilarities
from tillhouse.plans import training
from tillhouse.queries.shop import Shop
from tillhouse.reports import products
from tillhouse.runtime import materialize
from tillhouse.sources.store import Store
from tillhouse.sources.tables import ML_RECOMMENDATIONS


def customer_product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantity purchased per customer and product."""
    return Shop(spark, folder).matrix


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity of each pair of products with buyers in common."""
    return similarity.item_similarity(Shop(spark, folder).matrix)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Save the product similarities and return the three most similar products for each sold product."""
    shop = Shop(spark, folder)
    warehouse = Store(spark, shop.new_store())
    model_store = Store(spark, shop.new_store())
    training.train_recommendations(shop.fact_order_items, warehouse, model_store)
    training.publish(warehouse, model_store)
    return warehouse.read(ML_RECOMMENDATIONS)


def approx_product_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's three approximate nearest neighbors, with exact similarity scores."""
    return recommendations.approx_product_neighbors(
        ProductSimilarities.of(Shop(spark, folder).matrix)
    )


def recommendation_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return product recommendations with the source and recommended product names."""
    shop = Shop(spark, folder)
    return products.recommendation_map(
        _recommend_products(shop.matrix), shop.dim_products
    )


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three products per buyer, excluding previous purchases."""
    matrix = materialize(Shop(spark, folder).matrix)
    return recommendations.customer_recommendations(matrix, _recommend_products(matrix))


def cross_sell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of repeat buyers with a recommendation, and the most similar product pair."""
    shop = Shop(spark, folder)
    matrix = materialize(shop.matrix)
    product_recs = _recommend_products(matrix)
    customer_recs = recommendations.customer_recommendations(matrix, product_recs)
    return recommendations.cross_sell_coverage(
        shop.fact_orders, customer_recs, product_recs
    )


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count recommendation hits per returning buyer over a one-year holdout, against a popularity baseline."""
    shop = Shop(spark, folder)
    return recommendations.recommendation_backtest(
        shop.fact_order_items, shop.fact_orders
    )


def _recommend_products(matrix: DataFrame) -> DataFrame:
    return recommendations.product_recommendations(ProductSimilarities.of(matrix))
