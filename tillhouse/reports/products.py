"""Reports for the products tab: sales performance and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    chf_label,
    round_half_even,
    round_ratio,
    sum_or_zero,
    format_whole_francs,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.runtime import materialize_with_metrics


def product_kpis(product_perf: DataFrame) -> DataFrame:
    """Return total units sold, total revenue and the top product by revenue, breaking ties by lowest ID."""
    sort_key = F.struct(
        (-F.col("total_revenue")).alias("negated"),
        "product_id",
        "name",
        "total_revenue",
    )
    top_product = F.min(sort_key)
    return product_perf.agg(
        sum_or_zero("units_sold").alias("units_sold"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        top_product["product_id"].alias("best_product_id"),
        top_product["name"].alias("best_product_name"),
        top_product["total_revenue"].alias("best_product_revenue"),
    )


def product_ranking(product_perf: DataFrame) -> DataFrame:
    """Rank sold products by units and by revenue in ascending order, so the best seller comes last."""
    sales, metrics = materialize_with_metrics(
        product_perf.select("product_id", "name", "units_sold", "total_revenue")
    )
    by_units = RangePartitionedWindow(
        sales, ["units_sold", "product_id"], rows=metrics["rows"]
    )
    by_revenue = RangePartitionedWindow(
        sales, ["total_revenue", "product_id"], rows=metrics["rows"]
    )
    revenue_positions = by_revenue.row_numbers("revenue_position").select(
        "product_id", "revenue_position"
    )
    return by_units.row_numbers("units_position").join(revenue_positions, "product_id")


def product_performance_table(product_perf: DataFrame) -> DataFrame:
    """Return the product mart with amounts formatted in whole francs."""
    revenue = F.col("total_revenue")
    return product_perf.select(
        "product_id",
        "name",
        "collection",
        "units_sold",
        format_whole_francs(revenue).alias("revenue_text"),
        format_whole_francs(round_ratio(revenue, F.col("n_orders"))).alias(
            "avg_order_text"
        ),
        chf_label(revenue).alias("revenue_label"),
    )


def recommendation_map(
    recommendations: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Add both product names to each recommendation and round its score to three decimal places."""
    product_names = dim_products.select("product_id", "name")
    enriched = lookup_join(
        recommendations.join(
            product_names.toDF("product_id", "from_product"), "product_id"
        ),
        product_names.toDF("recommended_product_id", "to_product"),
        "recommended_product_id",
    )
    score = round_half_even(F.col("similarity_score"), 3).alias("similarity_score")
    return enriched.select(
        "product_id",
        "rank",
        "recommended_product_id",
        "from_product",
        "to_product",
        score,
    )
