"""Training sets for the customer models. Customers without a dated order have no features and are excluded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean
from tillhouse.operators.customers import backtest_cutoff, customer_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import is_after, keys_at_positions
from tillhouse.operators.rfm import MEASURES, mart_rfm
from tillhouse.runtime import materialize, materialize_with_metrics

SEED = 42
TEST_PERCENT = 20
CHURN_AFTER_DAYS = 365

CHURN_FEATURES = ("recency", "frequency", "monetary", "r_score", "f_score", "m_score")
LTV_FEATURES = (
    "recency",
    "frequency",
    "first_order_value",
    "r_score",
    "f_score",
    "m_score",
)
EARLY_LTV_FEATURES = ("first_order_value", "early_orders", "early_spend")


def churn_label(days: int = CHURN_AFTER_DAYS) -> Column:
    """Return 1 if the customer's recency exceeds `days`, otherwise 0."""
    return (F.col("recency") > days).cast("int")


def churn_features(rfm: DataFrame, days: int = CHURN_AFTER_DAYS) -> DataFrame:
    """Return `CHURN_FEATURES` and the `churned` label.

    Recency is a feature and also defines the label (target leakage), so a model trained on this set only
    describes past churn. Use `churn_backtest_features` for forecasting.
    """
    return (
        rfm.select("customer_id", *CHURN_FEATURES)
        .dropna()
        .withColumn("churned", churn_label(days))
    )


def churn_backtest_features(
    fact_orders: DataFrame, days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Return `CHURN_FEATURES` as of `days` before the latest order, with `churned` = 1 if no order followed."""
    cutoff = backtest_cutoff(fact_orders, days)
    rfm_at_cutoff = mart_rfm(fact_orders.filter(F.col("created_at") <= cutoff))
    later_counts = (
        fact_orders.filter(F.col("created_at") > cutoff).groupBy("customer_id").count()
    )
    churned = F.col("count").isNull().cast("int").alias("churned")
    return rfm_at_cutoff.join(later_counts, "customer_id", "left").select(
        "customer_id", *CHURN_FEATURES, churned
    )


def ltv_features(rfm: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Return `LTV_FEATURES` and the `ltv` label, the customer's spend to date.

    `m_score` is the quintile of the label, so it leaks the target and inflates model metrics.
    `early_ltv_features` has no such feature.
    """
    first_orders = customer_totals(fact_orders).select(
        "customer_id", "first_order_value"
    )
    label = F.col("monetary").alias("ltv")
    return (
        rfm.join(first_orders, "customer_id")
        .select("customer_id", *LTV_FEATURES, label)
        .dropna()
    )


def early_ltv_features(fact_orders: DataFrame) -> DataFrame:
    """Return `EARLY_LTV_FEATURES` over the first half of each customer's tenure, and `ltv` over all of it.

    Tenure runs from the customer's first order to the latest order in the dataset. Undated orders are ignored.
    """
    dated_orders = fact_orders.filter(F.col("created_at").isNotNull())
    totals = customer_totals(dated_orders).select(
        "customer_id",
        "first_order_at",
        "first_order_value",
        F.col("monetary").alias("ltv"),
    )
    first_order_at = F.col("first_order_at")
    latest_order_at = dated_orders.agg(F.max("created_at")).scalar()
    return (
        lookup_join(dated_orders, totals, "customer_id")
        .filter(
            (F.col("created_at") - first_order_at) * 2
            <= latest_order_at - first_order_at
        )
        .groupBy("customer_id", "first_order_value", "ltv")
        .agg(
            F.count("*").alias("early_orders"), F.sum("total_chf").alias("early_spend")
        )
        .select("customer_id", *EARLY_LTV_FEATURES, "ltv")
        .dropna()
    )


def z_score_expressions(customers: DataFrame) -> list[str]:
    """Build SQL expressions that standardize each RFM measure by its mean and population standard deviation.

    SQL strings can be saved in a pipeline, and MLlib's scaler would use the sample standard deviation. The
    standard deviation is rounded to 11 significant digits because its trailing digits depend on partitioning.
    """
    stats = customers.agg(
        *[F.array(mean(m), F.stddev_pop(m)).alias(m) for m in MEASURES]
    ).first()
    return [
        (
            f"(CAST({name} AS DOUBLE) - {avg!r}D) / {stddev:.10e}D AS {name}_z"
            if stddev
            else f"0D AS {name}_z"
        )
        for name, (avg, stddev) in stats.asDict().items()
    ]


def filter_complete_rfm(rfm: DataFrame) -> DataFrame:
    """Return the customers that have all three RFM measures."""
    return rfm.select("customer_id", *MEASURES).dropna()


def standardize_rfm(rfm: DataFrame) -> DataFrame:
    """Convert the RFM measures to z-scores. A constant measure maps to 0."""
    customers = materialize(filter_complete_rfm(rfm))
    return customers.selectExpr("customer_id", *z_score_expressions(customers))


def train_test_split(
    customers: DataFrame,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Add a `held_out` flag that is true for exactly `test_percent` percent of the customers, rounded up.

    The customers with the lowest seeded ID hashes are held out, so unlike `randomSplit` the split does not
    depend on input order or partitioning. If provided, `row_count` must be exact.
    """
    if row_count is None:
        customers, metrics = materialize_with_metrics(customers)
        row_count = metrics["rows"]
    test_size = math.ceil(row_count * test_percent / 100)
    if not test_size:
        return customers.withColumn("held_out", F.lit(False))
    hashed = customers.withColumn("_draw", F.xxhash64(F.lit(seed), "customer_id"))
    sort_keys = ["_draw", "customer_id"]
    last_held_out = keys_at_positions(hashed, sort_keys, [test_size], row_count)[
        test_size
    ]
    return hashed.withColumn("held_out", ~is_after(sort_keys, last_held_out)).drop(
        "_draw"
    )
