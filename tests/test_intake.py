from collections import Counter

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.one_at_a_time import parse_checkout, parse_event, process_checkouts
from tests.support import (
    INPUT_TABLES,
    NOON,
    assert_rows_equal,
    make_checkout_request,
    read_parquet_rows,
    create_df,
    make_product,
)
from tillhouse.plans import setup
from tillhouse.plans.intake import apply_event_requests, apply_order_requests
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.queries import intake
from tillhouse.queries.shop import Shop
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store


def read_input_tables(input_dir):
    return {table: read_parquet_rows(input_dir, table) for table in INPUT_TABLES}


def assert_orders_applied(store, input_dir):
    before = read_input_tables(input_dir)
    served = process_checkouts(before)
    assert_rows_equal(store.read(T.ORDER_RECEIPTS, missing_ok=True), served.receipts)
    for table in (T.CUSTOMERS, T.ORDERS, T.ORDER_ITEMS, T.EVENTS):
        assert_rows_equal(store.read(table), before[table] + served.added[table])
    assert_rows_equal(
        store.read(T.PRODUCTS),
        [(*p[:4], served.stock[p[0]], *p[5:]) for p in before[T.PRODUCTS]],
    )
    assert_rows_equal(
        store.read(T.REJECTED_ORDER_REQUESTS, missing_ok=True),
        quarantined(before, served),
    )


def quarantined(before, served):
    requests = {
        seq: (received_at, body) for seq, received_at, body in before[T.ORDER_REQUESTS]
    }
    return [
        (seq, requests[seq][0], *result, requests[seq][1])
        for seq, *result in served.verdicts
        if result[0] != "confirmed"
    ]


def test_order_intake_matches_sequential_processing(spark, any_shop):
    shop = Shop(spark, any_shop)
    store_path = shop.new_store(*T.SHOP_TABLES)
    apply_order_requests(Store(spark, store_path), shop.read(T.ORDER_REQUESTS))
    assert_orders_applied(Store(spark, store_path), any_shop)


def test_order_intake_is_idempotent_across_overlapping_batches(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    store_path = shop.new_store(*T.SHOP_TABLES)
    requests_df = shop.read(T.ORDER_REQUESTS)
    for batch_df in (requests_df.filter("seq <= 25"), requests_df):
        apply_order_requests(Store(spark, store_path), batch_df)
    version = Store(spark, store_path).version
    apply_order_requests(Store(spark, store_path), requests_df)
    assert Store(spark, store_path).version == version
    assert_orders_applied(Store(spark, store_path), odd_shop)


def test_failed_order_intake_commits_nothing_and_can_be_retried(
    spark, odd_shop, monkeypatch
):
    shop = Shop(spark, odd_shop)
    store_path = shop.new_store(*T.SHOP_TABLES)
    requests_df = shop.read(T.ORDER_REQUESTS)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "upsert", raise_disk_full)
        apply_order_requests(Store(spark, store_path), requests_df)
    for table in T.SHOP_TABLES:
        assert_rows_equal(
            shop.stored(store_path, table), read_parquet_rows(odd_shop, table)
        )
    apply_order_requests(Store(spark, store_path), requests_df)
    assert_orders_applied(Store(spark, store_path), odd_shop)


def test_order_intake_handles_extreme_prices_and_quantities(spark, tmp_path):
    setup.init_store(spark, tmp_path)
    store = Store(spark, tmp_path)
    store.replace(
        T.PRODUCTS, create_df(spark, T.PRODUCTS, [make_product(1), make_product(2)])
    )
    requests = [
        make_checkout_request(1, (1, 5, 9 * 10**15)),
        make_checkout_request(2, (2, -(2**31))),
        make_checkout_request(3, (1, 1)),
    ]
    apply_order_requests(store, create_df(spark, T.ORDER_REQUESTS, requests))
    totals_df = store.read(T.ORDER_RECEIPTS).select(
        "order_id", "customer_id", "total_chf"
    )
    assert_rows_equal(totals_df, [(1, 1, 4.5e16), (2, 1, -10.0 * 2**31), (3, 1, 10.0)])
    assert_rows_equal(
        store.read(T.PRODUCTS).select("id", "stock"), [(1, 4), (2, 10 + 2**31)]
    )
    assert_rows_equal(
        store.read(T.ORDERS).select("id", "customer_id", "total_chf"),
        totals_df.collect(),
    )

    apply_order_requests(
        store,
        create_df(
            spark, T.ORDER_REQUESTS, [make_checkout_request(4, (2, 2**31 - 1, 0))]
        ),
    )
    assert_rows_equal(store.read(T.PRODUCTS).select("id", "stock"), [(1, 4), (2, 11)])
    amounts = {
        row.table_name: row.amount_chf
        for row in build_warehouse(spark, tmp_path, tmp_path / "built").collect()
    }
    assert amounts["fact_orders"] == 45 * 10**15 - 10 * 2**31 + 10


def test_blank_contact_is_rejected_without_consuming_stock_or_ids(spark, tmp_path):
    setup.init_store(spark, tmp_path)
    store = Store(spark, tmp_path)
    store.replace(T.PRODUCTS, create_df(spark, T.PRODUCTS, [make_product(1, stock=1)]))
    requests = [
        make_checkout_request(1, (1, 1), customer_name=" "),
        make_checkout_request(2, (404, 1), email=""),
        make_checkout_request(3, (1, 1)),
    ]
    apply_order_requests(
        store, create_df(spark, T.ORDER_REQUESTS, requests), require_contact=True
    )
    rejected_receipts = [(seq, "blank_contact", None, None, None) for seq in (1, 2)]
    assert_rows_equal(
        store.read(T.ORDER_RECEIPTS), [*rejected_receipts, (3, "confirmed", 1, 1, 10.0)]
    )
    quarantine_df = store.read(T.REJECTED_ORDER_REQUESTS).select("reason", "body")
    assert_rows_equal(
        quarantine_df, [("blank_contact", body) for *_, body in requests[:2]]
    )


def test_event_intake_applies_late_requests_and_skips_duplicates(spark, tmp_path):
    setup.init_store(spark, tmp_path)
    requests_df = create_df(spark, T.EVENT_REQUESTS, EDGE_CASE_ROWS[T.EVENT_REQUESTS])
    for batch_df in (
        requests_df.filter("seq BETWEEN 5 AND 7"),
        requests_df,
        requests_df,
    ):
        apply_event_requests(Store(spark, tmp_path), batch_df)
    apply_order_requests(
        Store(spark, tmp_path),
        create_df(spark, T.ORDER_REQUESTS, [make_checkout_request(5)]),
    )
    late_df = create_df(
        spark, T.EVENT_REQUESTS, [(0, NOON, '{"event_type": "add_to_cart"}')]
    )
    apply_event_requests(Store(spark, tmp_path), late_df)

    store = Store(spark, tmp_path)
    expected_types = ["page_view", "page_view", "purchase", "purchase", "add_to_cart"]
    assert_rows_equal(
        store.read(T.EVENTS).select("id", "event_type"), enumerate(expected_types, 1)
    )
    expected_reasons = [
        (6, "invalid_event_type"),
        (7, "malformed"),
        (8, "malformed"),
        (9, "malformed"),
    ]
    assert_rows_equal(
        store.read(T.REJECTED_EVENT_REQUESTS).select("seq", "reason"), expected_reasons
    )


def customers_after(before, served):
    return [(*row, False) for row in before[T.CUSTOMERS]] + [
        (*row, True) for row in served.added[T.CUSTOMERS]
    ]


def lines_with_orders(_, served):
    orders_by_id = {row[0]: row[1:] for row in served.added[T.ORDERS]}
    return [(*line, *orders_by_id[line[1]]) for line in served.added[T.ORDER_ITEMS]]


def stock_movements(before, served):
    stock_levels = [
        (row[0], row[4], served.stock[row[0]]) for row in before[T.PRODUCTS]
    ]
    return [
        (product_id, old, 0 if old is None else old - new, new)
        for product_id, old, new in stock_levels
    ]


def both_kinds_of_purchase_event(before, served):
    customer_ids = {
        seq: customer_id
        for seq, outcome, _, customer_id, _ in served.receipts
        if outcome == "confirmed"
    }
    for seq, received_at, body in set(before[T.ORDER_REQUESTS]):
        if seq in customer_ids:
            *_, session_id, items = parse_checkout(body)
            yield seq, 0, "purchase", customer_ids[seq], None, session_id, received_at
            for line_no, item in enumerate(items, 1):
                yield seq, line_no, "purchase", None, item[0], session_id, received_at


def monthly_figures(before, served):
    order_counts = Counter()
    revenue = Counter()
    event_counts = Counter()
    for *_, total, created_at in before[T.ORDERS] + served.added[T.ORDERS]:
        if created_at:
            order_counts[f"{created_at:%Y-%m}"] += 1
            revenue[f"{created_at:%Y-%m}"] += total
    event_times = [row[-1] for row in before[T.EVENTS] + served.added[T.EVENTS]]
    event_times += [
        ts
        for _, ts, body in set(before[T.EVENT_REQUESTS])
        if isinstance(parse_event(body), tuple)
    ]
    event_counts.update(
        f"{event_time:%Y-%m}" for event_time in event_times if event_time
    )
    return [
        (month, order_counts[month], float(revenue[month]), event_counts[month])
        for month in {*order_counts, *event_counts}
    ]


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
@pytest.mark.parametrize(
    "query, expected",
    [
        (intake.admit_orders, lambda _, served: served.verdicts),
        (intake.ingest_orders, lambda _, served: served.receipts),
        (intake.rejected_order_requests, quarantined),
        (intake.upsert_customers, customers_after),
        (intake.materialize_order_lines, lines_with_orders),
        (intake.remaining_stock, stock_movements),
        (intake.purchase_events, both_kinds_of_purchase_event),
        (intake.requests_to_warehouse, monthly_figures),
    ],
)
def test_query_matches_sequential_processing(spark, request, shop, query, expected):
    input_dir = request.getfixturevalue(shop)
    before = read_input_tables(input_dir)
    assert_rows_equal(
        query(spark, input_dir), expected(before, process_checkouts(before))
    )


def test_intake_with_required_contact_matches_sequential_processing(spark, any_shop):
    served = process_checkouts(read_input_tables(any_shop), require_contact=True)
    assert_rows_equal(intake.storefront_order_intake(spark, any_shop), served.receipts)
