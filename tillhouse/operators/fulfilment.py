"""Derive customers, orders, order lines, purchase events and stock updates from confirmed checkout requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.admission import CONFIRMED
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.operators.requests import request_lines, with_request_totals
from tillhouse.runtime import materialize_with_metrics


def resolve_customers(
    confirmed_requests: DataFrame, customers: DataFrame, last_id: int
) -> DataFrame:
    """Return one customer row per request email, matched exactly, with an `is_new` flag.

    New customers take their details from their first request and are assigned sequential ids in that order.
    """
    details = F.struct(
        "seq",
        F.col("customer_name").alias("name"),
        F.col("customer_country").alias("country"),
        F.col("customer_city").alias("city"),
        F.col("received_at").alias("created_at"),
    )
    first_requests = confirmed_requests.groupBy(
        F.col("customer_email").alias("email")
    ).agg(F.min(details).alias("first"))
    # If the table has duplicate emails, assign the orders to the oldest account.
    existing_ids = (
        customers.join(first_requests, "email", "left_semi")
        .groupBy("email")
        .agg(F.min("id").alias("id"))
    )
    request_customers, metrics = materialize_with_metrics(
        first_requests.select("email", "first.*").join(existing_ids, "email", "left")
    )
    is_new = F.col("id").isNull()
    numbered = RangePartitionedWindow(
        request_customers, ["seq"], rows=metrics["rows"]
    ).sums(running={"_new": is_new.cast("int")})
    customer_id = F.coalesce("id", F.col("_new") + last_id).alias("id")
    return numbered.select(
        customer_id,
        "name",
        "email",
        "country",
        "city",
        "created_at",
        is_new.alias("is_new"),
    )


def with_customer_ids(
    confirmed_requests: DataFrame, resolved_customers: DataFrame
) -> DataFrame:
    """Add `customer_id` to each request by joining on email to the output of `resolve_customers`."""
    customer_ids = resolved_customers.select(
        F.col("email").alias("customer_email"), F.col("id").alias("customer_id")
    )
    return lookup_join(confirmed_requests, customer_ids, "customer_email")


def with_order_ids(
    confirmed_requests: DataFrame,
    last_order_id: int,
    last_line_id: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add totals, `order_id` and the line id offset `lines_after_id`. Ids are gapless and ordered by `seq`."""
    numbered = RangePartitionedWindow(confirmed_requests, ["seq"], rows=row_count).sums(
        running={"_orders": F.lit(1), "_lines": F.col("n_lines")}
    )
    id_columns = {
        "order_id": F.col("_orders") + last_order_id,
        "lines_after_id": F.col("_lines") - F.col("n_lines") + last_line_id,
    }
    return with_request_totals(
        numbered.withColumns(id_columns).drop("_orders", "_lines")
    )


def build_order_rows(placed_orders: DataFrame) -> DataFrame:
    """Build rows for the order table."""
    return placed_orders.select(
        F.col("order_id").alias("id"),
        "customer_id",
        F.lit(CONFIRMED).alias("status"),
        "total_chf",
        F.col("received_at").alias("created_at"),
    )


def build_order_item_rows(placed_orders: DataFrame) -> DataFrame:
    """Build rows for the order line table as submitted, without merging lines for the same product."""
    line_id = (F.col("lines_after_id") + F.col("line_no")).alias("id")
    lines = request_lines(placed_orders, "order_id", "lines_after_id")
    return lines.select(line_id, "order_id", "product_id", "quantity", "unit_price")


def purchase_events(placed_orders: DataFrame, per_line: bool = False) -> DataFrame:
    """Add the columns for each order's purchase event, which has a customer id but no product id (`line_no` 0).

    With `per_line`, also emit the client-side events: one per line, with a product id but no customer id.
    """
    product_ids = F.array(F.lit(None).cast("bigint"))
    if per_line:
        product_ids = F.concat(product_ids, F.col("items.product_id"))
    return placed_orders.select(
        "*", F.posexplode(product_ids).alias("line_no", "product_id")
    ).withColumns(
        {
            "event_type": F.lit("purchase"),
            "customer_id": F.when(F.col("line_no") == 0, F.col("customer_id")),
            "created_at": F.col("received_at"),
        }
    )


def remaining_stock(products: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Add each product's units sold (`units_taken`) and remaining stock (`stock_after`), which may be negative."""
    lines_by_product = sold_lines.groupBy(F.col("product_id").alias("id"))
    return (
        products.join(
            lines_by_product.agg(F.sum("quantity").alias("units_taken")), "id", "left"
        )
        .fillna({"units_taken": 0})
        .withColumn("stock_after", F.col("stock") - F.col("units_taken"))
    )


def product_stock_updates(stock_levels: DataFrame) -> DataFrame:
    """Return the rows from `remaining_stock` whose stock changed, with `stock` set to the new value."""
    return stock_levels.filter("units_taken != 0").withColumn(
        "stock", F.col("stock_after")
    )
