"""Reports for the customers tab: KPIs, segmentation and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period
from tillhouse.functions.numbers import (
    mean,
    safe_divide,
    round_ratio,
    format_whole_francs,
)

_AVERAGES = {
    "avg_recency": "recency",
    "avg_orders": "frequency",
    "avg_spend": "monetary",
}


def customer_kpis(rfm: DataFrame) -> DataFrame:
    """Return the number of buyers and their average recency, order count and spend."""
    return rfm.agg(
        F.count("*").alias("total_customers"),
        mean("recency").alias("avg_recency"),
        mean("frequency").alias("avg_frequency"),
        mean("monetary").alias("avg_spend"),
    )


def new_customers_per_month(dim_customers: DataFrame) -> DataFrame:
    """Count customers by the month they were first seen, including those with no orders."""
    first_seen_at = F.col("first_seen_at")
    return (
        dim_customers.filter(first_seen_at.isNotNull())
        .groupBy(
            F.year(first_seen_at).alias("year"), F.month(first_seen_at).alias("month")
        )
        .agg(F.count("*").alias("new_customers"))
        .select(period().alias("period"), "new_customers")
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Return customer count, customer share, revenue and RFM averages per rule-based segment."""
    by_segment = rfm.filter(F.col("segment").isNotNull()).groupBy("segment")
    return by_segment.agg(
        F.count("*").alias("customers"),
        F.sum("monetary").alias("revenue"),
        *[mean(measure).alias(name) for name, measure in _AVERAGES.items()],
    ).select("segment", "customers", _share_of_customers(), "revenue", *_AVERAGES)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return customer count, customer share and RFM averages (one decimal place) per model-assigned segment."""
    averages = [
        round_ratio(F.sum(measure), F.count("*"), 1).cast("double").alias(name)
        for name, measure in _AVERAGES.items()
    ]
    summary = segments.groupBy("segment_label").agg(
        F.count("*").alias("customers"), *averages
    )
    return summary.select(
        "segment_label", "customers", _share_of_customers(), *_AVERAGES
    )


def segment_summary_table(segments: DataFrame) -> DataFrame:
    """Return `segment_summary` with average spend formatted in whole francs."""
    avg_spend_text = format_whole_francs(
        round_ratio(F.sum("monetary"), F.count("*"))
    ).alias("avg_spend_text")
    formatted_spend = segments.groupBy("segment_label").agg(avg_spend_text)
    return (
        segment_summary(segments)
        .drop("avg_spend")
        .join(formatted_spend, "segment_label")
    )


def recency_against_spend(rfm: DataFrame) -> DataFrame:
    """Return one scatter plot point per buyer, with frequency for size and RFM score for colour."""
    return rfm.select("customer_id", "recency", "monetary", "frequency", "rfm_score")


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative spend per customer for each first-order-month cohort.

    Orders with no date are ignored. Orders are pre-aggregated by customer and month, so each window partition
    has at most one row per month.
    """
    month_index = F.col("year") * 12 + F.col("month") - 1
    customer_months = fact_orders.filter(F.col("year").isNotNull()).groupBy(
        "customer_id", month_index.alias("month")
    )
    customer_months = customer_months.agg(
        F.count("*").alias("n_orders"), F.sum("total_chf").alias("revenue")
    )
    activity = (
        customer_months.withColumn(
            "joined", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("joined", "month")
        .agg(
            F.count("*").alias("active_customers"),
            *[F.sum(name).alias(name) for name in ("n_orders", "revenue")],
        )
    )
    cohort_window = Window.partitionBy("joined").orderBy("month")
    exprs = {
        "next_month": F.lead("month"),
        "cohort_size": F.first("active_customers"),
        "spent": F.sum("revenue"),
    }
    activity = activity.withColumns(
        {name: expr.over(cohort_window) for name, expr in exprs.items()}
    )
    # Fill gaps by expanding each month with orders to cover the inactive months that follow it.
    gap_end = F.coalesce(
        F.col("next_month") - 1, fact_orders.agg(F.max(month_index)).scalar()
    )
    filled = activity.withColumn("until", gap_end).withColumn(
        "quiet", F.explode(F.expr("sequence(0, until - month)"))
    )
    metrics = ("active_customers", "n_orders", "revenue")
    return filled.withColumns(
        {
            name: F.when(F.col("quiet") == 0, F.col(name)).otherwise(0)
            for name in metrics
        }
    ).select(
        period(F.floor(F.col("joined") / 12), F.col("joined") % 12 + 1).alias("cohort"),
        (F.col("month") + F.col("quiet") - F.col("joined")).alias("month_offset"),
        "cohort_size",
        *metrics,
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        safe_divide(F.col("spent"), F.col("cohort_size")).alias("cumulative_ltv"),
    )


def _share_of_customers() -> Column:
    """Return each segment's share of customers. The unpartitioned window holds only one row per segment."""
    return safe_divide(
        F.col("customers"), F.sum("customers").over(Window.partitionBy())
    ).alias("share")
