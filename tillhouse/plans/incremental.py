"""Incremental updates to the product mart from new order lines, without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.joins import filter_by_batch_keys
from tillhouse.operators.marts import compute_product_perf_updates
from tillhouse.operators.star_schema import fact_order_items
from tillhouse.runtime import (
    run_concurrently,
    discarding_intermediates,
    materialize_with_metrics,
)
from tillhouse.sources.store import Store
from tillhouse.sources.tables import (
    FACT_ORDER_ITEMS,
    MART_PRODUCT_PERF,
    MERGED_ORDER_LINES,
)


@discarding_intermediates()
def merge_order_lines(
    store: Store, load: DataFrame, fact_orders: DataFrame, dim_products: DataFrame
) -> None:
    """Merge a batch of order lines into the product mart in `store`, which may be an existing warehouse.

    Lines already aggregated into the mart are skipped. Lines with a missing order or product are not marked
    as processed and can be retried. Fact tables are not updated until the next full build.
    """
    fact_lines = MERGED_ORDER_LINES.conform(
        store.read(FACT_ORDER_ITEMS, missing_ok=True)
    )
    processed = store.read(MERGED_ORDER_LINES, missing_ok=True).union(fact_lines)
    unprocessed = load.join(
        filter_by_batch_keys(processed, load, "id"), "id", "left_anti"
    )
    lines, metrics = materialize_with_metrics(
        fact_order_items(unprocessed, fact_orders, dim_products).select(
            "id", "order_id", "product_id", "quantity", "revenue"
        )
    )
    if not metrics["rows"]:
        return
    mart = store.read(MART_PRODUCT_PERF, missing_ok=True)
    updates = compute_product_perf_updates(
        mart, filter_by_batch_keys(processed, lines, "order_id"), lines, dim_products
    )
    run_concurrently(
        store.spark,
        [
            partial(store.upsert, MART_PRODUCT_PERF, updates),
            partial(store.append, MERGED_ORDER_LINES, lines),
        ],
    )
    store.commit()
