"""A small shop dataset in which nearly every row is an edge case. All personal data and malformed text is synthetic."""

from tests.support import NOON, make_checkout_request
from tillhouse.sources import tables as T

LARGE_INT = 2**62
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00"

EDGE_CASE_ROWS = {
    T.PRODUCTS: [
        (-3, 'Twin "A", é', "classic", 100, 3, None, None),
        (0, 'Twin "A", é', "sport", 0, 0, "word " * 5000, NOON),
        (2, "⌚" * 101, "Sport ", 1234.5, None, "", NOON),
        (3, "𝒜" * 100, "all", 19.99, -1, "line\nbreak", NOON),
        (4, "Never sold", "ladies", 5, 2**31 - 1, None, NOON),
        (5, "Only returned", "grand", 5, 1, None, NOON),
        (LARGE_INT, "Far id", "grand", 7, 2, None, NOON),
    ],
    T.CUSTOMERS: [
        (-1, " Ana ", "a@shop.example", "CH", "Bern", "2023-12-31 23:59:59.999999"),
        (0, "Ana", "A@shop.example", None, None, None),
        (2, "B" * 101, "b@shop.example", "Unknown", "", DST_GAP_TIMESTAMP),
        (3, "ミ", "c@shop.example", "", "x" * 61, DST_GAP_TIMESTAMP),
        (4, "D", "d@shop.example", "ch", "Bern", "2024-01-01 00:00:00"),
        (LARGE_INT, "Never orders", "e@shop.example", "Ａ", None, NOON),
    ],
    T.ORDERS: [
        (1, -1, "confirmed", 30, "2022-01-01 22:00:00"),
        (2, -1, "cancelled", 70, "2022-01-01 22:00:00"),
        (3, -1, None, -5.5, None),
        (4, 0, "Shipped", 0, "2024-02-29 23:59:59.999999"),
        (5, 2, "pending", 94.5, DST_GAP_TIMESTAMP),
        (6, 3, "delivered", 94.5, None),
        (7, 99, "confirmed", 1234.5, "2025-03-11 02:29:59.999999"),
        (-8, 4, "confirmed", 100, "2024-03-10 02:29:59.999999"),
        (LARGE_INT, 99, "confirmed", 0.01, "2024-11-03 01:30:00"),
    ],
    T.ORDER_ITEMS: [
        (1, 1, -3, 1, 10),
        (2, 1, -3, 2, 10),
        (3, 2, 0, 1, 69.99),
        (4, 3, 5, -1, 0.4),
        (5, 4, 3, None, 19.99),
        (6, 5, -3, 1, 0),
        (7, 5, 404, 1, 94.5),
        (8, 404, -3, 1, 10),
        (9, 7, 2, 1, 1234.5),
        (10, 6, 0, 2, 5),
        (11, 6, 0, -2, 5),
        (12, LARGE_INT, LARGE_INT, 1, 1235.5),
        (13, 2, LARGE_INT, 0, 7),
        (LARGE_INT, 1, -3, 1, 0),
    ],
    T.EVENTS: [
        (1, None, None, "page_view", "s", "2024-01-01 10:00:00"),
        (2, 2, -3, "product_view", "s", "2024-01-01 10:00:00"),
        (3, 3, -3, "product_view", "s", "2024-01-01 10:00:00"),
        (4, None, -3, "add_to_cart", "s", "2024-01-01 10:01:00"),
        (5, None, None, "checkout_start", "s", "2024-01-01 10:02:00"),
        (6, None, None, "purchase", "s", "2024-01-01 10:03:00"),
        (7, None, 0, "add_to_cart", "s", "2024-01-01 10:04:00"),
        (8, 4, 0, "product_view", "s", None),
        (9, None, 404, "product_view", "S", "2021-06-01 09:00:00"),
        (10, None, None, "page_view", "S", "2021-06-01 09:01:00"),
        (11, None, 404, "add_to_cart", "S", "2021-06-01 09:02:00"),
        (12, 99, 2, "add_to_cart", "", DST_GAP_TIMESTAMP),
        (13, None, 2, "product_view", None, "2023-07-01 00:00:00"),
        (14, 0, None, "WISH_list 2go", "undated", None),
        (15, None, None, "Purchase", "x" * 65, NOON),
        (16, None, 2, "add_to_cart", " ", NOON),
        (17, None, None, "add_to_cart", " ", NOON),
        (LARGE_INT, None, 2, "purchase", " ", NOON),
    ],
    T.EVENT_REQUESTS: [
        (5, NOON, '{"event_type": "page_view"}'),
        (5, NOON, '{"event_type": "page_view"}'),
        (-1, DST_GAP_TIMESTAMP, '{"event_type": "page_view"}'),
        (
            LARGE_INT,
            NOON,
            '{"event_type": "purchase", "product_id": "999", "customer_id": 3.0, "session_id": " s"}',
        ),
        (6, NOON, '{"event_type": "Purchase"}'),
        (6, NOON, '{"event_type": "Purchase"}'),
        (7, NOON, '{"event_type": "page_view", "session_id": 5}'),
        (8, NOON, '{"event_type": "page_vi'),
        (9, NOON, None),
    ],
    T.ORDER_REQUESTS: [
        make_checkout_request(
            30,
            (-3, 1),
            email="new@shop.example",
            customer_name="Second",
            customer_city="Chur",
        ),
        make_checkout_request(10, (-3, 2), session_id="s"),
        make_checkout_request(10, (-3, 2), session_id="s"),
        make_checkout_request(20, (-3, 2), email="refused@shop.example"),
        make_checkout_request(
            25, email="new@shop.example", customer_name="First", customer_country="LI"
        ),
        make_checkout_request(
            40,
            (LARGE_INT, 2),
            (LARGE_INT, 2, "0.1"),
            email="",
            customer_name="\u3000\n",
        ),
        make_checkout_request(
            50, (4, 1), (404, 1), (0, 1), email="refused@shop.example"
        ),
        make_checkout_request(60, (2, 0), (404, 1)),
        make_checkout_request(70, (3, -1), email=" a@shop.example"),
        make_checkout_request(80, (3, 0), (0, 0), email="A@shop.example"),
        make_checkout_request(90, (4, 1.5)),
        (-5, NOON, None),
        (
            LARGE_INT,
            NOON,
            '{"customer_name": "A", "customer_email": "a@shop.example", "items": [',
        ),
    ],
    T.CART_ACTIONS: [
        (3, NOON, "c", -3, "add"),
        (1, NOON, "c", -3, "dec"),
        (2, NOON, "c", -3, "inc"),
        (2, NOON, "c", -3, "inc"),
        (4, NOON, "c", 0, "add"),
        (5, NOON, "c", 404, "add"),
        (6, NOON, "c", None, "remove"),
        (7, NOON, "c", -3, "ADD"),
        (-(2**63), NOON, "C", 2, "add"),
        (9, NOON, "C", 404, "checkout"),
        (10, NOON, "", 2, "add"),
        (11, NOON, "", 2, "remove"),
        (2**63 - 1, NOON, "", 2, "add"),
    ],
    T.ORDER_DUMP: [
        (order_id, 1, None, 1, raw_timestamp)
        for order_id, raw_timestamp in enumerate(
            [
                None,
                "",
                "n/a",
                "2024-02-29",
                "2023-02-29",
                f" {DST_GAP_TIMESTAMP}.5 ",
                "2024-01-02T03:04:05",
                "2024",
            ]
        )
    ],
    T.STARTER_CATALOG: [
        (30, "Same", "sport", 2, None, None),
        (-10, "Same", "classic", 1, 0, "first"),
        (20, "Other", "grand", 3.5, -1, ""),
    ],
}
