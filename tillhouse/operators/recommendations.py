"""Product and customer recommendations based on product similarities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.customers import backtest_cutoff
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.neighbors import approx_nearest_neighbors, nearest_neighbors
from tillhouse.operators.ordering import RangePartitionedWindow, top_per_group
from tillhouse.operators.similarity import ProductSimilarities, customer_product_matrix
from tillhouse.runtime import materialize, materialize_with_metrics

NUM_RECOMMENDATIONS = 3


def product_recommendations(
    similarities: ProductSimilarities, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each sold product's exact `k` nearest neighbors, padding short lists with zero-score products."""
    return nearest_neighbors(similarities, k)


def approx_product_neighbors(
    similarities: ProductSimilarities, k: int = NUM_RECOMMENDATIONS, reach: int = 4
) -> DataFrame:
    """Return each product's approximate `k` nearest neighbors with exact scores. A larger `reach` improves recall."""
    return approx_nearest_neighbors(similarities, k, reach)


def customer_recommendations(
    matrix: DataFrame, recommendations: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top `k` recommendations based on their purchases, excluding products already bought."""
    purchased = matrix.select("customer_id", "product_id")
    candidates = (
        lookup_join(
            purchased, recommendations.filter("similarity_score > 0"), "product_id"
        )
        .groupBy("customer_id", F.col("recommended_product_id").alias("product_id"))
        .agg(F.max("similarity_score").alias("similarity_score"))
        .join(purchased, ["customer_id", "product_id"], "left_anti")
    )
    top_k = top_per_group(
        candidates, ["customer_id"], "similarity_score", "product_id", k
    )
    return top_k.select("customer_id", "rank", "product_id", "similarity_score")


def cross_sell_coverage(
    fact_orders: DataFrame, customer_recs: DataFrame, product_recs: DataFrame
) -> DataFrame:
    """Return the share of repeat customers covered by `customer_recommendations`, and the top-scoring product pair."""
    repeat_customers = (
        fact_orders.groupBy("customer_id").count().filter(F.col("count") >= 2)
    )
    counts = repeat_customers.join(
        customer_recs.filter("rank = 1"), "customer_id", "left"
    ).agg(
        F.count("*").alias("repeat_customers"),
        F.count("rank").alias("covered_customers"),
    )
    sorted_pairs = product_recs.orderBy(
        F.desc("similarity_score"), "product_id", "recommended_product_id"
    )
    top_pair = F.struct(
        F.col("product_id").alias("top_product_id"),
        F.col("recommended_product_id").alias("top_recommended_id"),
        F.col("similarity_score").alias("top_score"),
    )
    coverage = safe_divide(F.col("covered_customers"), F.col("repeat_customers")).alias(
        "coverage"
    )
    with_top_pair = counts.withColumn(
        "top", sorted_pairs.limit(1).select(top_pair).scalar()
    )
    return with_top_pair.select(
        "repeat_customers", "covered_customers", coverage, "top.*"
    )


def recommendation_backtest(
    fact_order_items: DataFrame,
    fact_orders: DataFrame,
    days: int = 365,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Train on orders up to `days` before the latest one, and count recommendation hits among later purchases.

    Returns one row per customer who bought a product by the cutoff and a new one after it. `baseline_hits`
    scores a popularity baseline: the `k` products with the most buyers that the customer had not yet bought.
    """
    is_train = (F.col("created_at") <= backtest_cutoff(fact_orders, days)).alias(
        "is_early"
    )
    lines = lookup_join(
        fact_order_items, fact_orders.select("order_id", is_train), "order_id"
    )
    lines = materialize(
        lines.select("customer_id", "product_id", "quantity", "is_early")
    )
    train = materialize(customer_product_matrix(lines.filter("is_early")))
    join_keys = ["customer_id", "product_id"]
    holdout = (
        lines.filter("NOT is_early")
        .select(join_keys)
        .distinct()
        .join(train, join_keys, "left_anti")
    )
    holdout = lookup_join(
        holdout, train.select("customer_id").distinct(), "customer_id", "left_semi"
    )

    customer_recs = customer_recommendations(
        train, product_recommendations(ProductSimilarities.of(train), k), k
    )
    is_holdout = F.col("baseline_rank").isNotNull()
    by_customer = (
        _with_baseline_rank(holdout, train)
        .join(customer_recs, join_keys, "full")
        .groupBy("customer_id")
    )
    return by_customer.agg(
        F.count_if(is_holdout).alias("new_products"),
        F.count("rank").cast("int").alias("recommended"),
        F.count(F.when(is_holdout, F.col("rank"))).cast("int").alias("hits"),
        F.min(F.when(is_holdout, F.col("rank"))).alias("first_hit_rank"),
        F.count_if(F.col("baseline_rank").between(1, k))
        .cast("int")
        .alias("baseline_hits"),
    ).filter("new_products > 0")


def _with_baseline_rank(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add each holdout product's rank by buyer count, skipping the customer's prior purchases; 0 if not in `train`."""
    popularity, metrics = materialize_with_metrics(
        train.groupBy("product_id").agg((-F.count("*")).alias("fewer_owners"))
    )
    ranks = RangePartitionedWindow(
        popularity, ["fewer_owners", "product_id"], rows=metrics["rows"]
    ).row_numbers("place")
    combined = holdout.withColumn("own", F.lit(0)).unionByName(
        train.select(*holdout.columns, F.lit(1).alias("own"))
    )
    combined, metrics = materialize_with_metrics(
        lookup_join(combined, ranks, "product_id", "left").fillna({"place": 0})
    )
    window = RangePartitionedWindow(
        combined, ["place", "product_id"], ["customer_id"], metrics["rows"]
    )
    with_skipped = window.sums(running={"skipped": F.col("own")}).filter("own = 0")
    return with_skipped.select(
        *holdout.columns, (F.col("place") - F.col("skipped")).alias("baseline_rank")
    )
