"""Parsing and validation of the raw JSON requests in the event and checkout logs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import strict_json
from tillhouse.functions.labels import FUNNEL_STAGES, is_blank
from tillhouse.functions.numbers import line_amount
from tillhouse.functions.once import with_pushdown_barrier
from tillhouse.operators.joins import lookup_join, filter_by_batch_keys
from tillhouse.sources.tables import MONEY, MONEY_SUM

MALFORMED = "malformed"
INVALID_EVENT_TYPE = "invalid_event_type"

# Schemas of the event and order request bodies.
EVENT_BODY = dict.fromkeys(
    ("event_type", "product_id", "customer_id", "session_id"), strict_json.SCALAR
)
ORDER_HEADER = (
    "customer_name",
    "customer_email",
    "customer_country",
    "customer_city",
    "session_id",
)
ORDER_BODY = {
    **dict.fromkeys(ORDER_HEADER, strict_json.SCALAR),
    "items": dict.fromkeys(
        ("product_id", "quantity", "unit_price"), strict_json.SCALAR
    ),
}


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log to one row per `seq`. Duplicates are identical in every column."""
    return log.distinct()


def filter_unprocessed(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have no receipt."""
    return deduplicate_requests(log).join(
        filter_by_batch_keys(receipts, log, "seq"), "seq", "left_anti"
    )


def parse_event_requests(log: DataFrame) -> DataFrame:
    """Add each request's typed fields and a rejection `reason`, which is null for accepted requests.

    Product and customer ids need not exist: tracking must not depend on the catalog being current.
    """
    body = F.col("_fields")
    typed_cols = {
        "customer_id": strict_json.as_integer(body["customer_id"], "bigint"),
        "product_id": strict_json.as_integer(body["product_id"], "bigint"),
        "event_type": strict_json.as_text(body["event_type"]),
        "session_id": strict_json.as_text(body["session_id"]),
    }
    well_formed = _fields_are_valid(body, typed_cols, required={"event_type"})
    is_known_type = F.col("event_type").isin(*FUNNEL_STAGES)
    reason = F.when(~well_formed, MALFORMED).when(~is_known_type, INVALID_EVENT_TYPE)
    parsed = strict_json.with_parsed_object(
        log, "body", EVENT_BODY, "_fields"
    ).withColumns(typed_cols)
    return parsed.select(
        *log.columns, with_pushdown_barrier(reason.alias("reason"), *typed_cols)
    )


def rejected_event_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected event requests with their rejection reason and raw body."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "seq", "received_at", "reason", "body"
    )


def parse_order_requests(log: DataFrame) -> DataFrame:
    """Add a `well_formed` flag, plus the header fields, `n_lines` and typed `items`, which are null if malformed."""
    body = F.col("_fields")
    typed_cols = {name: strict_json.as_text(body[name]) for name in ORDER_HEADER}
    header_is_valid = _fields_are_valid(
        body, typed_cols, required={"customer_name", "customer_email"}
    )
    well_formed = header_is_valid & F.forall("items", _item_is_complete).eqNullSafe(
        True
    )
    parsed = (
        strict_json.with_parsed_object(log, "body", ORDER_BODY, "_fields")
        .withColumns({**typed_cols, "items": F.transform(body["items"], _parse_item)})
        .withColumns({"well_formed": well_formed, "n_lines": F.array_size("items")})
    )
    fields = [
        F.when(F.col("well_formed"), F.col(n)).alias(n)
        for n in (*ORDER_HEADER, "n_lines", "items")
    ]
    return parsed.select(*log.columns, with_pushdown_barrier("well_formed", *fields))


def request_lines(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed checkout requests into one row per item, numbered from 1, keeping `passthrough_cols`."""
    items = requests.select(
        "seq", *passthrough_cols, F.posexplode("items").alias("index", "item")
    )
    return items.select(
        "seq", (F.col("index") + 1).alias("line_no"), "item.*", *passthrough_cols
    )


def with_request_totals(requests: DataFrame) -> DataFrame:
    """Add `units` and `total_chf` at the submitted prices. Aggregating the `items` array needs no shuffle."""

    def add_amount(acc: Column, item: Column) -> Column:
        return (acc + line_amount(item["unit_price"], item["quantity"])).cast(MONEY_SUM)

    units = F.aggregate(
        "items", F.lit(0).cast("bigint"), lambda acc, item: acc + item["quantity"]
    )
    total_chf = F.aggregate("items", F.lit(0).cast(MONEY_SUM), add_amount)
    return requests.withColumns({"units": units, "total_chf": total_chf})


def blank_contact_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a blank name or email, which the storefront's form validation would have rejected."""
    return requests.select(
        "seq",
        is_blank(F.col("customer_name")).alias("blank_name"),
        is_blank(F.col("customer_email")).alias("blank_email"),
    ).filter("blank_name OR blank_email")


def unknown_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return request lines whose product is not in the catalog."""
    unmatched = lookup_join(
        lines,
        products.select(F.col("id").alias("product_id")),
        "product_id",
        "left_anti",
    )
    return unmatched.select("seq", "line_no", "product_id", "quantity")


def insufficient_stock_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return request lines that individually exceed the stock on hand. Null stock counts as insufficient."""
    with_stock = lookup_join(
        lines, products.select(F.col("id").alias("product_id"), "stock"), "product_id"
    )
    insufficient = with_stock.filter("stock IS NULL OR stock < quantity")
    return insufficient.select("seq", "line_no", "product_id", "quantity", "stock")


def _fields_are_valid(
    body: Column, typed_cols: dict[str, Column], required: set[str]
) -> Column:
    """Check that every field either parsed to a non-null value or is optional and absent from the body."""
    checks = [
        (
            F.col(name).isNotNull()
            if name in required
            else F.col(name).isNotNull() | strict_json.is_absent(body[name])
        )
        for name in typed_cols
    ]
    return reduce(and_, checks)


def _parse_item(item: Column) -> Column:
    return F.struct(
        strict_json.as_integer(item["product_id"], "bigint").alias("product_id"),
        strict_json.as_integer(item["quantity"], "int").alias("quantity"),
        strict_json.as_number(item["unit_price"], MONEY).alias("unit_price"),
    )


def _item_is_complete(item: Column) -> Column:
    return (
        item["product_id"].isNotNull()
        & item["quantity"].isNotNull()
        & item["unit_price"].isNotNull()
    )
