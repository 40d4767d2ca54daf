"""Reconstruct shopping carts from the cart action log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.operators.requests import deduplicate_requests
from tillhouse.runtime import materialize, materialize_with_metrics

CHECKOUT = "checkout"
LINE_ACTIONS = ("add", "inc", "dec", "remove")


def filter_active_actions(actions: DataFrame) -> DataFrame:
    """Return each cart's deduplicated actions, dropping those before its latest checkout."""
    actions = actions.select("seq", "cart_id", "product_id", "action")
    is_checkout = F.col("action") == CHECKOUT
    is_line_action = (
        F.col("action").isin(*LINE_ACTIONS) & F.col("product_id").isNotNull()
    )
    latest_checkouts = (
        actions.filter(is_checkout)
        .groupBy("cart_id")
        .agg(F.max("seq").alias("emptied_at"))
    )
    active_actions = lookup_join(
        actions.filter(is_checkout | is_line_action),
        latest_checkouts,
        "cart_id",
        "left",
    ).filter("emptied_at IS NULL OR seq >= emptied_at")
    return deduplicate_requests(active_actions.select(actions.columns))


def cart_lines(
    active_actions: DataFrame,
    products: DataFrame,
    row_count: int | None = None,
    cart_key: str = "cart_id",
) -> DataFrame:
    """Compute quantity, price and line total per `cart_key` and known product from `active_actions`.

    Quantities are floored at 0, so the final quantity is the maximum sum over any suffix of the line's
    actions that contains no removal. This is computed as a running sum in reverse chronological order.
    """
    action = F.col("action")
    line_actions = active_actions.filter(action != CHECKOUT).withColumn(
        "newest_first", F.bitwise_not("seq")
    )
    suffix_sums = RangePartitionedWindow(
        line_actions, ["newest_first"], [cart_key, "product_id"], row_count
    ).sums(
        running={
            "gain": F.when(action == "dec", -1).otherwise(1),
            "removals": (action == "remove").cast("int"),
        }
    )
    quantities = (
        suffix_sums.filter("removals = 0 AND gain > 0")
        .groupBy(cart_key, "product_id")
        .agg(F.max("gain").alias("quantity"))
    )
    priced_lines = lookup_join(
        quantities,
        products.select(F.col("id").alias("product_id"), "price_chf"),
        "product_id",
    )
    line_total = line_amount(F.col("price_chf"), F.col("quantity")).alias(
        "line_total_chf"
    )
    return priced_lines.select(
        cart_key,
        "product_id",
        "quantity",
        F.col("price_chf").alias("unit_price"),
        line_total,
    )


def cart_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the line count, item count and total value of each non-empty cart."""
    return lines.groupBy("cart_id").agg(
        F.count("*").alias("cart_lines"),
        F.sum("quantity").alias("cart_items"),
        F.sum("line_total_chf").alias("cart_total_chf"),
    )


def cart_rollup(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return every current cart line with its cart's item count and total value."""
    active_actions, metrics = materialize_with_metrics(filter_active_actions(actions))
    lines = materialize(
        cart_lines(active_actions, products, metrics["rows"]).drop("unit_price")
    )
    return lookup_join(lines, cart_totals(lines).drop("cart_lines"), "cart_id")


def checkout_baskets(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines submitted by each checkout, with the basket total. Empty checkouts produce no rows.

    A running count of each cart's checkouts, newest first, assigns the same `run` number to a checkout and
    the actions leading up to it. Each run is then replayed as a separate cart.
    """
    is_checkout = F.col("action") == CHECKOUT
    valid_actions = deduplicate_requests(
        actions.filter(F.col("action").isin(CHECKOUT, *LINE_ACTIONS))
    )
    valid_actions, metrics = materialize_with_metrics(
        valid_actions.withColumn("newest_first", F.bitwise_not("seq"))
    )
    window = RangePartitionedWindow(
        valid_actions, ["newest_first"], ["cart_id"], metrics["rows"]
    )
    runs = materialize(window.sums(running={"run": is_checkout.cast("int")}))
    checkouts = runs.filter(is_checkout).select(
        F.col("seq").alias("checkout_seq"),
        "cart_id",
        F.col("received_at").alias("checked_out_at"),
        "run",
    )
    basket_actions = lookup_join(
        runs.filter(F.col("product_id").isNotNull()), checkouts, ["cart_id", "run"]
    )
    lines = materialize(
        cart_lines(basket_actions, products, metrics["rows"], "checkout_seq")
    )
    totals = lines.groupBy("checkout_seq").agg(
        F.sum("line_total_chf").alias("basket_total_chf")
    )
    return lookup_join(
        lines, checkouts.join(totals, "checkout_seq"), "checkout_seq"
    ).select(
        *checkouts.drop("run").columns,
        *lines.drop("checkout_seq").columns,
        "basket_total_chf"
    )
