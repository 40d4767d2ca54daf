"""Attribute each order to the browsing session that led to it.

A range join of orders to events would explode for keys with many of both, such as a kiosk. Instead, orders are
unioned with the events as marker rows, and running counts give each marker's position in the event sequence.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.runtime import materialize

# Maps each output column to the event type it counts.
COUNTED_EVENTS = {
    "page_views": "page_view",
    "product_views": "product_view",
    "cart_adds": "add_to_cart",
}

# Sort order for rows with equal timestamps, so that the lookback window is inclusive at both ends.
_SPAN_START, _EVENT, _SPAN_END = -1, 0, 1

# Row offset of an event relative to its adjacent marker.
_JUST_BEFORE, _JUST_AFTER = -1, 1


def order_attribution(
    orders: DataFrame, events: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each order with its session, and that session's first event time and event counts within `lookback`.

    The session is that of the customer's latest event in the window ending at the order; the higher id wins ties.
    Counts include the session's anonymous events. Orders with no timestamp or no matching session get nulls.
    """
    events = events.filter(
        F.col("created_at").isNotNull() & (F.col("session_id") != "")
    )
    dated_orders = orders.filter(F.col("created_at").isNotNull()).select(
        "id", "customer_id", "created_at"
    )
    order_sessions = materialize(_latest_sessions(dated_orders, events, lookback))
    session_metrics = _session_metrics_in_window(order_sessions, events, lookback)
    return (
        orders.select("id", "customer_id")
        .join(session_metrics, "id", "left")
        .withColumnRenamed("id", "order_id")
    )


def _with_running_event_counts(
    markers: DataFrame,
    events: DataFrame,
    key: str,
    event_types: dict[str, str],
    offset: int,
) -> DataFrame:
    """Union markers with events and add running event counts per key: overall (`seen`) and by `event_types`.

    All events are counted, but those that cannot be at `offset` from a marker are dropped from the result.
    """
    timeline = events.withColumn("side", F.lit(_EVENT)).unionByName(
        markers, allowMissingColumns=True
    )
    flags = {
        name: F.col("event_type").eqNullSafe(event_type)
        for name, event_type in event_types.items()
    }
    flags["seen"] = F.col("side") == _EVENT
    window = RangePartitionedWindow(
        timeline, ["created_at", "side", "id"], [key], costly_to_count=True
    )
    is_marker = F.col("side") != _EVENT
    is_needed = is_marker | window.may_hold(is_marker, -offset)
    return window.sums(
        running={name: flag.cast("int") for name, flag in flags.items()},
        needed=is_needed,
    )


def _latest_sessions(
    orders: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    customer_events = events.filter(F.col("customer_id").isNotNull()).select(
        "id", "customer_id", "created_at", "session_id"
    )
    timeline = _with_running_event_counts(
        orders.withColumn("side", F.lit(_SPAN_END)),
        customer_events,
        "customer_id",
        {},
        _JUST_BEFORE,
    )
    is_event = F.col("side") == _EVENT
    latest_events = timeline.filter(is_event).select(
        "customer_id", "seen", "session_id", F.col("created_at").alias("event_at")
    )
    order_sessions = lookup_join(
        timeline.filter(~is_event).drop("session_id"),
        latest_events,
        ["customer_id", "seen"],
    )
    return order_sessions.filter(
        F.col("event_at") >= F.col("created_at") - F.lit(lookback)
    ).select("id", "session_id", "created_at")


def _session_metrics_in_window(
    order_sessions: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    side = F.col("side")
    start_markers = order_sessions.withColumns(
        {
            "created_at": F.col("created_at") - F.lit(lookback),
            "side": F.lit(_SPAN_START),
        }
    )
    markers = start_markers.union(order_sessions.withColumn("side", F.lit(_SPAN_END)))
    session_events = lookup_join(
        events,
        order_sessions.select("session_id").distinct(),
        "session_id",
        "left_semi",
    )
    session_events = materialize(
        session_events.select("id", "session_id", "created_at", "event_type")
    )
    timeline = _with_running_event_counts(
        markers, session_events, "session_id", COUNTED_EVENTS, _JUST_AFTER
    )
    count_deltas = [F.sum(side * F.col(name)).alias(name) for name in COUNTED_EVENTS]
    window_counts = (
        timeline.filter(side != _EVENT)
        .groupBy("id", "session_id")
        .agg((F.min("seen") + 1).alias("seen"), *count_deltas)
    )
    first_events = timeline.filter(side == _EVENT).select(
        "session_id", "seen", F.col("created_at").alias("first_event_at")
    )
    return lookup_join(window_counts, first_events, ["session_id", "seen"]).select(
        "id", "session_id", "first_event_at", *COUNTED_EVENTS
    )
