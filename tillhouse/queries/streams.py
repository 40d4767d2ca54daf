"""Queries that replay a full source table through a streaming job in several batches, with one restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.runtime import scratch_folder
from tillhouse.sources import tables as T
from tillhouse.streaming import carts, intake, marts
from tillhouse.streaming.replay import Replay, StreamJob

DELIVERIES = 3


def stream_event_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events appended by streaming ingestion, each with the `seq` of its request."""
    shop = Shop(spark, folder)
    store = shop.new_store(T.EVENTS)
    _replay(shop.read(T.EVENT_REQUESTS), intake.stream_event_intake, store)
    receipts = shop.stored(store, T.EVENT_RECEIPTS).select(
        "seq", F.col("event_id").alias("id")
    )
    new_events = shop.added_rows(store, T.EVENTS)
    return receipts.join(new_events, "id").select("seq", *new_events.columns)


def stream_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts written by streaming order ingestion."""
    shop = Shop(spark, folder)
    store = shop.new_store(*T.SHOP_TABLES)
    _replay(
        shop.read(T.ORDER_REQUESTS), intake.stream_order_intake, store, order_by="seq"
    )
    return cast_decimals_to_double(shop.stored(store, T.ORDER_RECEIPTS))


def stream_cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each open cart's line items, item count and total value from actions that may arrive out of order."""
    shop = Shop(spark, folder)
    store = shop.new_store(T.PRODUCTS)
    _replay(shop.read(T.CART_ACTIONS), carts.stream_cart_totals, store)
    return cast_decimals_to_double(shop.stored(store, T.CART_TOTALS))


def stream_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the event stream and return the resulting funnel mart."""
    return _run_mart_stream(
        Shop(spark, folder), T.EVENTS, marts.stream_funnel_counts, T.MART_FUNNEL
    )


def stream_events_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the event stream and return the resulting monthly event counts."""
    return _run_mart_stream(
        Shop(spark, folder), T.EVENTS, marts.stream_events_per_month, T.EVENTS_PER_MONTH
    )


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the order stream and return the resulting monthly revenue mart."""
    return _run_mart_stream(
        Shop(spark, folder),
        T.ORDERS,
        marts.stream_monthly_revenue,
        T.MART_MONTHLY_REVENUE,
    )


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the order stream and return the resulting totals per buyer."""
    return _run_mart_stream(
        Shop(spark, folder), T.ORDERS, marts.stream_customer_totals, T.CUSTOMER_TOTALS
    )


def _run_mart_stream(
    shop: Shop, source: T.Table, job: StreamJob, mart: T.Table
) -> DataFrame:
    store = shop.new_store()
    _replay(shop.read(source), job, store)
    return cast_decimals_to_double(shop.stored(store, mart))


def _replay(
    source_df: DataFrame, job: StreamJob, store: str, order_by: str | None = None
) -> None:
    work_dir = scratch_folder(source_df.sparkSession, "replay")
    replay = Replay(source_df, work_dir, DELIVERIES, order_by)
    replay.run(job, store, f"{work_dir}/progress", deliveries=DELIVERIES - 1)
    replay.run(job, store, f"{work_dir}/progress")
