"""Data marts maintained by streaming aggregations.

There is no watermark, so a late row always updates its month or customer. The state holds one row per
mart row. Micro-batches write full aggregate values rather than increments, so writes are idempotent.
A query's shuffle partition count is fixed on its first run; the three small marts need very few partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.customers import customer_totals
from tillhouse.operators.marts import mart_funnel, mart_monthly_revenue
from tillhouse.operators.star_schema import fact_events, fact_orders
from tillhouse.reports.funnel import events_per_month
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store
from tillhouse.sources.tables import Table
from tillhouse.streaming.feeds import StreamConfig


def stream_funnel_counts(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Update the funnel mart as events arrive."""
    counts = mart_funnel(feed.read(spark, T.EVENTS))
    return feed.start(counts, partial(_overwrite, T.MART_FUNNEL), "complete")


def stream_events_per_month(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Update the monthly counts per event type as events arrive."""
    counts = events_per_month(fact_events(feed.read(spark, T.EVENTS)))
    return feed.start(counts, partial(_overwrite, T.EVENTS_PER_MONTH), "complete")


def stream_monthly_revenue(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Update the monthly revenue mart as orders arrive."""
    revenue = mart_monthly_revenue(fact_orders(feed.read(spark, T.ORDERS)))
    return feed.start(revenue, partial(_overwrite, T.MART_MONTHLY_REVENUE), "complete")


def stream_customer_totals(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Update customer totals as orders arrive. Each micro-batch upserts only the affected customers."""
    totals = customer_totals(fact_orders(feed.read(spark, T.ORDERS)))
    return feed.start(totals, partial(_upsert, T.CUSTOMER_TOTALS), "update")


def _overwrite(table: Table, store: Store, rows: DataFrame) -> None:
    store.replace(table, rows)
    store.commit()


def _upsert(table: Table, store: Store, rows: DataFrame) -> None:
    store.upsert(table, rows)
    store.commit()
