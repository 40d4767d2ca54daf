"""Exactly-once ingestion of raw event and checkout request logs into a store.

Each request's receipt is committed atomically with its writes, and requests that already have a receipt
are skipped. Ingestion is therefore idempotent: it is safe to replay all or part of a log, or rerun a job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import fulfilment
from tillhouse.operators.admission import CONFIRMED, admit_orders
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.operators.requests import (
    deduplicate_requests,
    filter_unprocessed,
    parse_event_requests,
    parse_order_requests,
    rejected_event_requests,
)
from tillhouse.runtime import (
    run_concurrently,
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)
from tillhouse.sources import tables as T
from tillhouse.sources.readers import read_files
from tillhouse.sources.store import Store


def ingest_events(spark: SparkSession, log: str, store: str) -> None:
    """Ingest event requests from the Parquet files at `log` into the store at `store`."""
    apply_event_requests(Store(spark, store), read_files(spark, log, T.EVENT_REQUESTS))


def ingest_orders(
    spark: SparkSession, log: str, store: str, require_contact: bool = False
) -> None:
    """Ingest checkout requests from the Parquet files at `log` into the store at `store`."""
    apply_order_requests(
        Store(spark, store), read_files(spark, log, T.ORDER_REQUESTS), require_contact
    )


@discarding_intermediates()
def apply_event_requests(store: Store, log: DataFrame) -> None:
    """Append accepted requests as events, assigning the next IDs in `seq` order, and quarantine the rest."""
    is_accepted = F.col("reason").isNull()
    unprocessed = parse_event_requests(
        filter_unprocessed(log, store.read(T.EVENT_RECEIPTS, missing_ok=True))
    )
    requests, metrics = materialize_with_metrics(
        unprocessed.withColumn("body", F.when(~is_accepted, F.col("body"))),
        accepted=F.count_if(is_accepted),
    )
    if not metrics["rows"]:
        return
    last_id = store.last_id(T.EVENTS)
    indexed = RangePartitionedWindow(requests, ["seq"], rows=metrics["rows"]).sums(
        running={"id": is_accepted.cast("int")}
    )
    with_ids = materialize(
        indexed.withColumn("id", F.when(is_accepted, F.col("id") + last_id))
    )
    events = with_ids.filter(is_accepted).withColumnRenamed("received_at", "created_at")
    writes = [
        partial(store.append, T.EVENTS, events, last_id + metrics["accepted"]),
        partial(
            store.append, T.EVENT_RECEIPTS, with_ids.withColumnRenamed("id", "event_id")
        ),
        partial(
            store.append, T.REJECTED_EVENT_REQUESTS, rejected_event_requests(with_ids)
        ),
    ]
    run_concurrently(store.spark, writes)
    store.commit()


@discarding_intermediates()
def apply_order_requests(
    store: Store, log: DataFrame, require_contact: bool = False
) -> None:
    """Validate checkout requests against available stock and write the confirmed orders.

    Appends new customers, orders, order lines and one purchase event per order, and decrements stock.
    Rejected requests are quarantined with a reason and do not modify any shop table, including customers.
    `require_contact` applies the storefront's rule that name and email must not be blank.
    """
    products = store.read(T.PRODUCTS)
    unprocessed = parse_order_requests(
        filter_unprocessed(log, store.read(T.ORDER_RECEIPTS, missing_ok=True))
    )
    is_confirmed = F.col("outcome") == CONFIRMED
    outcomes, metrics = materialize_with_metrics(
        admit_orders(unprocessed, products, require_contact),
        orders=F.count_if(is_confirmed),
        lines=F.sum(F.when(is_confirmed, F.col("n_lines")).otherwise(0)),
    )
    if not metrics["rows"]:
        return
    confirmed = outcomes.filter(is_confirmed)
    rejected = outcomes.filter(~is_confirmed)
    last_customer_id, last_order_id, last_line_id, last_event_id = run_concurrently(
        store.spark,
        [
            partial(store.last_id, t)
            for t in (T.CUSTOMERS, T.ORDERS, T.ORDER_ITEMS, T.EVENTS)
        ],
    )
    customers = store.read(
        T.CUSTOMERS, near=confirmed.select(F.col("customer_email").alias("email"))
    )
    resolved_customers, customer_metrics = materialize_with_metrics(
        fulfilment.resolve_customers(confirmed, customers, last_customer_id),
        new=F.count_if("is_new"),
    )
    with_ids = fulfilment.with_order_ids(
        confirmed, last_order_id, last_line_id, metrics["orders"]
    )
    orders = materialize(fulfilment.with_customer_ids(with_ids, resolved_customers))

    events = fulfilment.purchase_events(orders).withColumn(
        "id", F.col("order_id") - last_order_id + last_event_id
    )
    lines = fulfilment.build_order_item_rows(orders)
    stock_updates = fulfilment.product_stock_updates(
        fulfilment.remaining_stock(products, lines)
    )
    reasons = rejected.select("seq", F.col("outcome").alias("reason"), "failed_line")
    writes = [
        partial(
            store.append,
            T.CUSTOMERS,
            resolved_customers.filter("is_new"),
            last_customer_id + customer_metrics["new"],
        ),
        partial(
            store.append,
            T.ORDERS,
            fulfilment.build_order_rows(orders),
            last_order_id + metrics["orders"],
        ),
        partial(store.append, T.ORDER_ITEMS, lines, last_line_id + metrics["lines"]),
        partial(store.append, T.EVENTS, events, last_event_id + metrics["orders"]),
        partial(store.upsert, T.PRODUCTS, stock_updates),
        partial(
            store.append,
            T.ORDER_RECEIPTS,
            orders.unionByName(rejected, allowMissingColumns=True),
        ),
        partial(
            store.append,
            T.REJECTED_ORDER_REQUESTS,
            deduplicate_requests(log.join(reasons, "seq")),
        ),
    ]
    run_concurrently(store.spark, writes)
    store.commit()
