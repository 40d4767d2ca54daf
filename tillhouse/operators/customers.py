"""Compute order totals and order sequence numbers per customer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import RangePartitionedWindow


def first_order_value() -> Column:
    """Return an aggregate expression for the total of the earliest dated order, breaking ties by lowest id."""
    dated_order = F.when(
        F.col("created_at").isNotNull(), F.struct("created_at", "order_id", "total_chf")
    )
    return F.min(dated_order)["total_chf"]


def customer_totals(fact_orders: DataFrame) -> DataFrame:
    """Aggregate order count, spend, and first and last order details per customer. Supports streaming input."""
    return fact_orders.groupBy("customer_id").agg(
        F.count("*").alias("frequency"),
        F.sum("total_chf").alias("monetary"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        first_order_value().alias("first_order_value"),
    )


def order_sequence(fact_orders: DataFrame) -> DataFrame:
    """Rank each customer's dated orders by timestamp, then id. Undated orders count only toward `total_orders`."""
    orders = fact_orders.select("order_id", "customer_id", "created_at")
    has_timestamp = F.col("created_at").isNotNull()
    orders_with_counts = RangePartitionedWindow(
        orders, ["created_at", "order_id"], ["customer_id"]
    ).sums(
        running={"order_rank": has_timestamp.cast("int")},
        overall={"total_orders": F.lit(1)},
    )
    rank = F.when(has_timestamp, F.col("order_rank")).alias("order_rank")
    return orders_with_counts.select("order_id", "customer_id", rank, "total_orders")


def backtest_cutoff(fact_orders: DataFrame, days: int) -> Column:
    """Return the timestamp `days` * 24 hours before the latest order, as a constant to allow file skipping."""
    latest_order_at = fact_orders.agg(F.max("created_at").cast("string")).first()[0]
    return F.lit(latest_order_at).cast("timestamp_ntz") - F.lit(timedelta(days=days))
