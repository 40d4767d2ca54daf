"""Browsing session metrics. A session is a non-empty `session_id`, with no inactivity timeout.

A kiosk session never ends and can hold a large share of all events. To handle this skew, nothing here
collects or sorts a session's events; partial aggregation does most of the work before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import FUNNEL_STAGES, stage_order
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize, materialize_with_metrics


def session_key() -> Column:
    """Return the event's session id, or null if it is missing or empty."""
    return F.nullif(F.col("session_id"), F.lit(""))


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, event count, distinct products viewed, furthest stage and latest customer."""
    events = _filter_session_events(events)
    # Aggregated separately because a struct in the buffer would force a sort-based aggregation of all events.
    latest_customers = (
        events.filter(F.col("customer_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(F.struct("created_at", "id", "customer_id"))["customer_id"].alias(
                "customer_id"
            )
        )
    )
    sessions = events.groupBy("session_id").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_distinct(
            F.when(_is_event_type("product_view"), F.col("product_id"))
        ).alias("products_viewed"),
        F.max(stage_order(F.col("event_type"))).alias("furthest_stage"),
    )
    return latest_customers.join(sessions, "session_id", "right")


def session_funnel(events: DataFrame) -> DataFrame:
    """Count, per funnel stage, the sessions that contain it and those that completed every stage up to it in order.

    The first and last timestamp of each stage resolve nearly every session in one aggregation. Unresolved
    sessions are re-aggregated after dropping the events that are too early to count. Each iteration
    determines the timestamp of at least one more stage.
    """
    stage = stage_order(F.col("event_type")).alias("stage")
    stage_events = _filter_session_events(events).filter(
        F.col("event_type").isin(*FUNNEL_STAGES)
    )
    stage_events = stage_events.select("session_id", "created_at", stage)
    outcomes, metrics = materialize_with_metrics(
        _funnel_outcomes(stage_events), open=F.count("open")
    )
    outcome_dfs = [outcomes]
    while metrics["open"]:
        cutoffs = outcomes.filter("open IS NOT NULL").select("open.*")
        is_eligible = F.col("created_at") >= F.element_at("not_before", F.col("stage"))
        stage_events = materialize(
            lookup_join(stage_events, cutoffs, "session_id")
            .filter(is_eligible)
            .drop("not_before")
        )
        outcomes, metrics = materialize_with_metrics(
            _funnel_outcomes(stage_events), open=F.count("open")
        )
        outcome_dfs.append(outcomes.withColumn("shown", F.lit(0)))

    def count_sessions(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    stages = [
        F.struct(
            F.lit(position).alias("stage_order"),
            F.lit(name).alias("event_type"),
            count_sessions(F.col("shown").bitwiseAND(1 << position) != 0).alias(
                "sessions"
            ),
            count_sessions(F.col("reached") >= position).alias("ordered_sessions"),
        )
        for position, name in enumerate(FUNNEL_STAGES, 1)
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .agg(F.array(*stages).alias("stages"))
        .select(F.inline("stages"))
    )


def abandoned_cart_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count, per product, the sessions that added it to the cart and those with no purchase since the last add."""
    events = _filter_session_events(events).filter(F.col("created_at").isNotNull())
    cart_adds = events.filter(_is_event_type("add_to_cart")).groupBy(
        "session_id", "product_id"
    )
    purchases = events.filter(_is_event_type("purchase")).groupBy("session_id")
    cart_items = lookup_join(
        cart_adds.agg(F.max("created_at").alias("added_at")),
        purchases.agg(F.max("created_at").alias("bought_at")),
        "session_id",
        "left",
    )
    return (
        cart_items.groupBy("product_id")
        .agg(
            F.count("*").alias("cart_sessions"),
            F.count_if(F.expr("bought_at IS NULL OR bought_at < added_at")).alias(
                "abandoned_sessions"
            ),
        )
        .join(
            products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
        )
        .withColumn(
            "abandonment_rate",
            safe_divide(F.col("abandoned_sessions"), F.col("cart_sessions")),
        )
    )


def product_funnel(
    products: DataFrame, events: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return engagement and sales metrics for every product: views, cart adds, purchase events and units sold."""
    engagement = (
        events.filter(
            F.col("event_type").isin("product_view", "add_to_cart", "purchase")
        )
        .groupBy("product_id")
        .agg(
            F.count_if(_is_event_type("product_view")).alias("view_events"),
            F.count_if(_is_event_type("add_to_cart")).alias("cart_events"),
            F.count_if(_is_event_type("purchase")).alias("purchase_events"),
            F.count_distinct(
                F.when(_is_event_type("product_view"), session_key())
            ).alias("viewing_sessions"),
        )
    )
    sales = order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    return (
        products.select(F.col("id").alias("product_id"))
        .join(engagement, "product_id", "left")
        .join(sales, "product_id", "left")
        .fillna(0)
        .withColumn(
            "cart_rate", safe_divide(F.col("cart_events"), F.col("view_events"))
        )
    )


def _funnel_outcomes(stage_events: DataFrame) -> DataFrame:
    """Count sessions by their bitmask of observed stages (`shown`) and the last stage `reached` in order.

    For each stage, `soonest` is a lower bound on when it was reached and `surely` a confirmed upper bound.
    If any stage has only a lower bound, the session is unresolved and `open` holds its id and lower bounds.
    """
    positions = range(1, len(FUNNEL_STAGES) + 1)
    min_max_aggs = [
        F.expr(f"{agg}(created_at) FILTER (WHERE stage = {n}) AS {agg}_{n}")
        for n in positions
        for agg in ("min", "max")
    ]
    sessions = stage_events.groupBy("session_id").agg(
        F.expr("bit_or(1 << stage) AS shown"), *min_max_aggs
    )
    sessions = sessions.selectExpr("*", "min_1 AS soonest_1", "min_1 AS surely_1")
    for n in positions[1:]:
        prev_lower = f"soonest_{n - 1}"
        prev_upper = f"surely_{n - 1}"
        sessions = sessions.selectExpr(
            "*",
            f"CASE WHEN max_{n} >= {prev_lower} THEN greatest(min_{n}, {prev_lower}) END AS soonest_{n}",
            f"CASE WHEN min_{n} >= {prev_upper} THEN min_{n} WHEN max_{n} >= {prev_upper} THEN max_{n} END AS surely_{n}",
        )
    max_stage, min_stage = (
        F.expr(" + ".join(f"int({bound}_{n} IS NOT NULL)" for n in positions))
        for bound in ("soonest", "surely")
    )
    unresolved_state = F.struct(
        "session_id", F.array(*[f"soonest_{n}" for n in positions]).alias("not_before")
    )
    is_resolved = max_stage == min_stage
    return sessions.groupBy(
        "shown",
        F.when(is_resolved, min_stage).alias("reached"),
        F.when(~is_resolved, unresolved_state).alias("open"),
    ).count()


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("session_id") != "")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type
