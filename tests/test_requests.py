"""Tests for request parsing. All request bodies, including the deliberately corrupted ones, are synthetic."""

import random
from hashlib import sha256

from tests.one_at_a_time import parse_checkout, parse_event
from tests.support import NOON, create_df
from tillhouse.operators.requests import (
    ORDER_HEADER,
    parse_event_requests,
    parse_order_requests,
)
from tillhouse.sources.tables import EVENT_REQUESTS

EVENT_BODY = '{"event_type":"page_view","product_id":12,"session_id":"s\\u00e9","extra":[1,{"a":null}]}'
CHECKOUT_BODY = (
    '{"customer_name":"N","customer_email":"n@shop.example","customer_city":null,'
    '"items":[{"product_id":1,"quantity":"2","unit_price":3.5},{"product_id":4,"quantity":5,"unit_price":6}]}'
)
FIELD_VALUES = r"""
    3 -3 0 -0 3.0 3.5 3e2 30E-1 1e-30 1e999 0.005 0.015 -2.675 03 +3 .5 3. NaN Infinity 0x10
    2147483647 2147483648 -2147483648 9223372036854775807 9223372036854775808 -9223372036854775808
    9007199254740993.0 9999999999999999.99 10000000000000000 1e18 9.223372036854775807e18
    9007199254740993e0 3.00000000000000000000001 3.00000000000000000000000 0e99 1e-9999 01e1 1e 1e2e3 {1e2:3}
    "3" "-3" "3.0" "3.5" "1e2" "03" "3\n" "3f" "٣" "" "x" "null" "NaN" "\u0033" "\q" 'x'
    null true [] [3] [null] [[]] [{}] {} {"a":1,"a":2} "[]" "page_view" "Page_view" "page\u005fview"
""".split()


def make_duplicate_field_variants(body, name, value):
    """Return the body with the field appended and with it prepended; the last duplicate key takes precedence."""
    return [f'{body[:-1]},"{name}":{value}}}', f'{{"{name}":{value},{body[1:]}']


def make_body_variants(body):
    suffixes = [
        "x",
        "}",
        "]",
        ",",
        ",{}",
        body,
        "]}",
        ',"a":1',
        " // note",
        "\x00",
        "\u00a0",
        '],"a":[1',
    ]
    digest = sha256(body.encode()).hexdigest()
    suffixes += [
        ',{"__end":true}]}',
        ',{"__end":true}]} garbage',
        f',{{"__end":"{digest}"}}]}}',
    ]
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "3",
        '"text"',
        "{}",
        f"[{body}]",
        f"\ufeff{body}",
        f"{body[:-1]},}}",
    ]
    padded_body = f" \n\t{body.replace(':', ' : ').replace(',', ' , ')}\r\n"
    return [
        body,
        padded_body,
        body.replace('"', "'"),
        *edge_cases,
        *[body + suffix for suffix in suffixes],
    ]


def generate_corrupted_bodies(body):
    rng = random.Random(3)
    for position in range(len(body)):
        yield body[:position]
        yield body[position:]
        yield body[:position] + body[position + 1 :]
        for character in rng.sample("{}[],:\"\\ \t0.-en'", 4):
            yield body[:position] + character + body[position:]


def parse_bodies(spark, parse, bodies):
    return parse(
        create_df(
            spark, EVENT_REQUESTS, [(n, NOON, body) for n, body in enumerate(bodies)]
        )
    ).collect()


def test_event_parsing_matches_strict_reference_parser(spark):
    fields = (
        "event_type",
        "product_id",
        "customer_id",
        "session_id",
        "Event_Type",
        r"event\u005ftype",
        "other",
    )
    fields += ("__end", "__enclosed", "__corrupt")
    bodies = [
        body
        for name in fields
        for value in FIELD_VALUES
        for body in make_duplicate_field_variants(EVENT_BODY, name, value)
    ]
    bodies += [
        *make_body_variants(EVENT_BODY),
        *generate_corrupted_bodies(EVENT_BODY),
        *make_duplicate_field_variants(EVENT_BODY, "session_id", r'"1e5, \" 2e5}"'),
    ]
    bodies += [
        *make_duplicate_field_variants(EVENT_BODY, "other", "9" * 1200),
        *make_duplicate_field_variants(EVENT_BODY, "other", f"[{'1,1e1,' * 50_000}1]"),
    ]
    actual = {
        row.body: row.reason
        or (row.customer_id, row.product_id, row.event_type, row.session_id)
        for row in parse_bodies(spark, parse_event_requests, bodies)
    }
    assert [
        (body, actual[body]) for body in bodies if actual[body] != parse_event(body)
    ] == []
    assert actual[EVENT_BODY] == (None, 12, "page_view", "sé")


def test_pathological_bodies_are_rejected_without_failing_job(spark):
    values = [
        "[" * 50_000,
        "9" * 5000,
        '"1e-999999999"',
        f'"{"9" * 100_000}"',
        "1e-999999999",
        "[" * 900 + "]" * 900,
    ]
    bodies = [
        make_duplicate_field_variants(
            EVENT_BODY, "session_id" if value[0] == "1" else "product_id", value
        )[0]
        for value in values
    ]
    assert {
        row.reason for row in parse_bodies(spark, parse_event_requests, bodies)
    } == {"malformed"}
    (large_request,) = parse_bodies(
        spark,
        parse_event_requests,
        make_duplicate_field_variants(EVENT_BODY, "session_id", f'"{"é" * 1_000_000}"')[
            :1
        ],
    )
    assert large_request.reason is None and len(large_request.session_id) == 1_000_000


def test_checkout_parsing_matches_strict_reference_parser(spark):
    item = '{"product_id":4,"quantity":5,"unit_price":6}'
    fields = (*ORDER_HEADER, "items", "__end")
    bodies = [
        body
        for name in fields
        for value in FIELD_VALUES
        for body in make_duplicate_field_variants(CHECKOUT_BODY, name, value)
    ]
    bodies += [
        CHECKOUT_BODY.replace(item, item_variant)
        for name in ("product_id", "quantity", "unit_price", "strap")
        for value in FIELD_VALUES
        for item_variant in make_duplicate_field_variants(item, name, value)
    ]
    bodies += [
        *make_body_variants(CHECKOUT_BODY),
        *generate_corrupted_bodies(CHECKOUT_BODY),
        *make_duplicate_field_variants(CHECKOUT_BODY, "items", item),
    ]
    rows = parse_bodies(spark, parse_order_requests, bodies)
    actual = {
        row.body: (
            (*[row[name] for name in ORDER_HEADER], row["items"])
            if row.well_formed
            else None
        )
        for row in rows
    }
    assert [
        (body, actual[body]) for body in bodies if actual[body] != parse_checkout(body)
    ] == []
    assert actual[CHECKOUT_BODY] == (
        "N",
        "n@shop.example",
        None,
        None,
        None,
        [(1, 2, 3.5), (4, 5, 6)],
    )
    for row in rows:
        assert (
            row.n_lines == len(row["items"])
            if row.well_formed
            else set(row[4:]) == {None}
        )
