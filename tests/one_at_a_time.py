"""Sequential reference implementations of the shop's business rules, used to verify the distributed versions."""

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from tillhouse.functions.labels import FUNNEL_STAGES
from tillhouse.sources import tables as T


def _require(condition):
    if not condition:
        raise ValueError("malformed")


def _parse_json_object(body):
    payload = json.loads(
        body or "",
        parse_float=Decimal,
        parse_int=Decimal,
        parse_constant=lambda _: _require(False),
    )
    _require(isinstance(payload, dict))
    return payload


def _parse_text(value, optional=False):
    _require(isinstance(value, str) or (optional and value is None))
    return value


def _parse_decimal(value):
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
    )
    _require(is_numeric_string or isinstance(value, Decimal))
    return Decimal(value)


def _parse_integer(value, bits, optional=False):
    if optional and value is None:
        return None
    number = _parse_decimal(value)
    _require(-(2 ** (bits - 1)) <= number < 2 ** (bits - 1) and number == int(number))
    return int(number)


def _parse_amount(value):
    _require(abs(_parse_decimal(value)) < 10**16)
    return _parse_decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_event(body):
    """Return an event request's (customer_id, product_id, event_type, session_id), or its rejection reason."""
    try:
        payload = _parse_json_object(body)
        ids = [
            _parse_integer(payload.get(key), 64, optional=True)
            for key in ("customer_id", "product_id")
        ]
        fields = (
            *ids,
            _parse_text(payload.get("event_type")),
            _parse_text(payload.get("session_id"), optional=True),
        )
    except ValueError:
        return "malformed"
    return fields if fields[2] in FUNNEL_STAGES else "invalid_event_type"


def parse_checkout(body):
    """Return a checkout request's (name, email, country, city, session_id, items), or None if it is malformed."""
    try:
        payload = _parse_json_object(body)
        items = payload.get("items")
        _require(
            isinstance(items, list) and all(isinstance(item, dict) for item in items)
        )
        return (
            _parse_text(payload.get("customer_name")),
            _parse_text(payload.get("customer_email")),
            *[
                _parse_text(payload.get(key), optional=True)
                for key in ("customer_country", "customer_city", "session_id")
            ],
            [
                (
                    _parse_integer(item.get("product_id"), 64),
                    _parse_integer(item.get("quantity"), 32),
                    _parse_amount(item.get("unit_price")),
                )
                for item in items
            ],
        )
    except ValueError:
        return None


def process_checkouts(tables, require_contact=False):
    """Process checkout requests sequentially and return the receipts, verdicts, remaining stock and inserted rows."""
    rows_by_table = defaultdict(list, tables)
    stock = {row[0]: row[4] for row in rows_by_table[T.PRODUCTS]}
    customer_ids_by_email = {row[2]: row[0] for row in rows_by_table[T.CUSTOMERS]}
    last_ids = {
        table: max((row[0] for row in rows_by_table[table]), default=0)
        for table in T.SHOP_TABLES
    }
    result = SimpleNamespace(
        receipts=[], verdicts=[], stock=stock, added=defaultdict(list)
    )

    def insert(table, *values):
        last_ids[table] += 1
        result.added[table].append((last_ids[table], *values))
        return last_ids[table]

    def validate_items(items):
        for line_no, (product_id, quantity, _) in enumerate(items, 1):
            if product_id not in stock:
                return "unknown_product", line_no
            if stock[product_id] is None or stock[product_id] < quantity:
                return "insufficient_stock", line_no
        return "confirmed", None

    for seq, received_at, body in sorted(set(rows_by_table[T.ORDER_REQUESTS])):
        request = parse_checkout(body)
        outcome, failed_line = (
            validate_items(request[-1]) if request else ("malformed", None)
        )
        if (
            request
            and require_contact
            and not (request[0].strip() and request[1].strip())
        ):
            outcome, failed_line = "blank_contact", None
        result.verdicts.append((seq, outcome, failed_line))
        if outcome != "confirmed":
            result.receipts.append((seq, outcome, None, None, None))
            continue
        name, email, country, city, session_id, items = request
        if email not in customer_ids_by_email:
            customer_ids_by_email[email] = insert(
                T.CUSTOMERS, name, email, country, city, received_at
            )
        total = sum((quantity * price for _, quantity, price in items), Decimal(0))
        order_id = insert(
            T.ORDERS, customer_ids_by_email[email], "confirmed", total, received_at
        )
        for item in items:
            insert(T.ORDER_ITEMS, order_id, *item)
            stock[item[0]] -= item[1]
        insert(
            T.EVENTS,
            customer_ids_by_email[email],
            None,
            "purchase",
            session_id,
            received_at,
        )
        result.receipts.append(
            (seq, outcome, order_id, customer_ids_by_email[email], total)
        )
    return result


def replay_cart_actions(actions, product_ids):
    """Replay deduplicated cart actions in order and return the quantity of each remaining cart line."""
    carts = defaultdict(Counter)
    for _, _, cart_id, product_id, action in sorted(
        set(actions), key=lambda row: row[0]
    ):
        cart = carts[cart_id]
        if action == "checkout":
            cart.clear()
        elif product_id in product_ids:
            current_qty = cart[product_id]
            cart[product_id] = {
                "add": current_qty + 1,
                "inc": current_qty + 1,
                "dec": max(current_qty - 1, 0),
                "remove": 0,
            }.get(action, current_qty)
    return {
        (cart_id, p): quantity
        for cart_id, cart in carts.items()
        for p, quantity in (+cart).items()
    }
