"""Reports for the model tab: churn risk and predicted lifetime value (LTV) by customer and segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    percent_label,
    round_half_even,
    round_ratio,
    format_whole_francs,
)

HIGH_RISK_THRESHOLD = 0.7


def churn_histogram(churn: DataFrame, bins: int = 20) -> DataFrame:
    """Count customers per equal-width churn probability bin, keeping empty bins. The last bin includes 1."""
    probability = F.col("churn_probability")
    # Floating-point error can push probability * bins across a bin edge, so compare with the nearest reported edge.
    edge_index = F.round(probability * bins).cast("int")
    bin_number = F.least(
        edge_index + (probability >= edge_index / bins).cast("int"), F.lit(bins)
    )
    counts = churn.groupBy(bin_number.alias("bin")).agg(F.count("*").alias("customers"))
    all_bins = churn.sparkSession.range(1, bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1) / bins).alias("bin_low"),
        (F.col("id") / bins).alias("bin_high"),
    )
    return all_bins.join(counts, "bin", "left").fillna({"customers": 0})


def high_risk_customers(
    churn: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return customers whose churn probability exceeds `threshold`, with their total count on each row."""
    at_risk = churn.filter(F.col("churn_probability") > threshold).select(
        "customer_id", "churn_probability"
    )
    return at_risk.withColumn("high_risk_count", at_risk.agg(F.count("*")).scalar())


def ltv_actual_vs_predicted(ltv: DataFrame) -> DataFrame:
    """Return actual and predicted LTV per customer, with `axis_max` as the end of the y = x reference line."""
    points = ltv.select("customer_id", F.col("ltv").cast("double"), "predicted_ltv")
    return points.withColumn(
        "axis_max", points.agg(F.max(F.greatest("ltv", "predicted_ltv"))).scalar()
    )


def customer_risk_value(
    segments: DataFrame, churn: DataFrame, ltv: DataFrame
) -> DataFrame:
    """Join RFM metrics, segment, churn risk and predicted LTV for each customer scored by all three models."""
    return (
        segments.select(
            "customer_id", "recency", "frequency", "monetary", "segment_label"
        )
        .join(churn.select("customer_id", "churn_probability"), "customer_id")
        .join(ltv.select("customer_id", "predicted_ltv"), "customer_id")
    )


def segment_intelligence(customer_scores: DataFrame) -> DataFrame:
    """Aggregate `customer_risk_value` into average churn risk, predicted LTV and historical spend per segment."""
    return customer_scores.groupBy("segment_label").agg(
        F.count("*").alias("customers"),
        round_half_even(F.avg("churn_probability"), 3).alias("avg_churn_risk"),
        round_half_even(F.avg("predicted_ltv"), 1).alias("avg_predicted_ltv"),
        round_ratio(F.sum("monetary"), F.count("*"), 1)
        .cast("double")
        .alias("avg_spend"),
    )


def segment_intelligence_table(segment_metrics: DataFrame) -> DataFrame:
    """Add display columns to `segment_intelligence`: churn risk as a percentage and amounts in whole francs."""
    return segment_metrics.select(
        "*",
        percent_label(F.col("avg_churn_risk")).alias("churn_risk_text"),
        format_whole_francs(F.col("avg_predicted_ltv")).alias("predicted_ltv_text"),
        format_whole_francs(F.col("avg_spend")).alias("spend_text"),
    )
