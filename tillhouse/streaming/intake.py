"""Streaming ingestion. Deduplication uses receipts instead of a watermark, so late requests are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.intake import apply_event_requests, apply_order_requests
from tillhouse.sources.store import Store
from tillhouse.sources.tables import CUSTOMERS, EVENT_REQUESTS, ORDER_REQUESTS
from tillhouse.streaming.feeds import StreamConfig


def stream_event_intake(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Validate incoming event requests and append each accepted event to the store exactly once."""
    return feed.start(feed.read(spark, EVENT_REQUESTS), apply_event_requests)


def stream_order_intake(
    spark: SparkSession, feed: StreamConfig, require_contact: bool = False
) -> StreamingQuery:
    """Process incoming checkout requests exactly once against the store's current stock and customers.

    If files arrive in `seq` order, the result matches a single batch run. An out-of-order request is
    validated against the stock remaining after the requests already processed.
    """
    return feed.start(
        feed.read(spark, ORDER_REQUESTS), partial(_apply_checkouts, require_contact)
    )


def _apply_checkouts(require_contact: bool, store: Store, log: DataFrame) -> None:
    """Apply order requests, first bucketing a linked customers table once so later batches avoid a full scan."""
    if store.is_linked(CUSTOMERS):
        store.replace(CUSTOMERS, store.read(CUSTOMERS))
        store.commit()
    apply_order_requests(store, log, require_contact)
