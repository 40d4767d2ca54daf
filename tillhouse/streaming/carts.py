"""Streaming cart totals that handle late, duplicate and out-of-order actions.

A late action changes the effect of subsequent ones, so the state holds each cart's actions since its
last checkout. It is stored in a table rather than per key in the state store: a hot key such as a kiosk's
cart would not fit in one task, and a table lets the batch operators split it across tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.carts import cart_lines, cart_totals, filter_active_actions
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import (
    run_concurrently,
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)
from tillhouse.sources.store import Store
from tillhouse.sources.tables import (
    CART_ACTIONS,
    CART_TOTALS,
    LIVE_CART_ACTIONS,
    PRODUCTS,
)
from tillhouse.streaming.feeds import StreamConfig


def stream_cart_totals(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Maintain each open cart's line count, item count and total value using the stored product prices."""
    return feed.start(feed.read(spark, CART_ACTIONS), apply_cart_actions)


@discarding_intermediates()
def apply_cart_actions(store: Store, actions: DataFrame) -> None:
    """Recompute the carts affected by `actions`, then upsert or delete their totals."""
    affected_carts = actions.select("cart_id").distinct()
    candidates = store.read(LIVE_CART_ACTIONS, missing_ok=True, near=actions)
    existing = materialize(
        lookup_join(candidates, affected_carts, "cart_id", "left_semi")
    )
    active, metrics = materialize_with_metrics(
        filter_active_actions(existing.unionByName(LIVE_CART_ACTIONS.conform(actions)))
    )

    def update_totals() -> None:
        totals = materialize(
            cart_totals(cart_lines(active, store.read(PRODUCTS), metrics["rows"]))
        )
        store.upsert(
            CART_TOTALS,
            totals,
            deleted=affected_carts.join(totals, "cart_id", "left_anti"),
        )

    inserts = active.join(existing, "seq", "left_anti")
    deletes = existing.join(active, "seq", "left_anti")
    run_concurrently(
        store.spark,
        [update_totals, partial(store.upsert, LIVE_CART_ACTIONS, inserts, deletes)],
    )
    store.commit()
