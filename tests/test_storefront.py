import random
from datetime import datetime, timedelta

from tests.one_at_a_time import replay_cart_actions
from tests.support import (
    assert_rows_equal,
    create_df,
    order,
    make_product,
    random_cart_actions,
    run_sql,
    write_shop_tables,
)
from tillhouse.functions.labels import FUNNEL_STAGES
from tillhouse.operators import carts, catalog, sessions
from tillhouse.queries import storefront, storefront_sql
from tillhouse.sources.readers import read_table
from tillhouse.sources.tables import CART_ACTIONS, EVENTS, ORDERS, PRODUCTS


def test_cart_rollup_matches_sequential_replay(spark):
    actions = random_cart_actions(3000)
    prices = {1: 10.0, 2: 0.25}
    products_df = create_df(
        spark,
        PRODUCTS,
        [make_product(product_id, price=price) for product_id, price in prices.items()],
    )
    cart_lines = replay_cart_actions(actions, prices)
    expected = []
    for (cart_id, product_id), quantity in cart_lines.items():
        cart = {p: q for (c, p), q in cart_lines.items() if c == cart_id}
        cart_total = sum(q * prices[p] for p, q in cart.items())
        expected.append(
            (
                cart_id,
                product_id,
                quantity,
                quantity * prices[product_id],
                sum(cart.values()),
                cart_total,
            )
        )
    assert_rows_equal(
        carts.cart_rollup(create_df(spark, CART_ACTIONS, actions), products_df),
        expected,
    )


def test_checkout_baskets_match_cart_state_before_checkout(spark):
    actions = random_cart_actions(900)
    products_df = create_df(spark, PRODUCTS, [make_product(1), make_product(2)])
    expected = [
        (seq, cart_id, product_id, quantity)
        for seq, _, cart_id, _, action in set(actions)
        if action == "checkout"
        for (line_cart_id, product_id), quantity in replay_cart_actions(
            [row for row in actions if row[0] < seq], {1, 2}
        ).items()
        if line_cart_id == cart_id
    ]
    baskets_df = carts.checkout_baskets(
        create_df(spark, CART_ACTIONS, actions), products_df
    )
    assert expected
    assert_rows_equal(
        baskets_df.select("checkout_seq", "cart_id", "product_id", "quantity"), expected
    )


def random_events():
    rng = random.Random(6)
    start = datetime(2024, 1, 1)
    return [
        (
            event_id,
            rng.choice([None, None, 1, 2]),
            rng.choice([None, 1, 2, 3]),
            rng.choice([*FUNNEL_STAGES, "retired"]),
            rng.choice(["kiosk", "", None, *[f"s{rng.randrange(150)}"] * 5]),
            rng.choice([None, *[start + timedelta(minutes=rng.randrange(12))] * 9]),
        )
        for event_id in range(3000)
    ]


def test_session_funnel_matches_sequential_replay(spark):
    events, completed_stages = random_events(), {}
    funnel_events = [
        (ts, FUNNEL_STAGES.index(event_type), s)
        for *_, event_type, s, ts in events
        if s and event_type in FUNNEL_STAGES
    ]
    for _, stage, session_id in sorted(event for event in funnel_events if event[0]):
        if completed_stages.get(session_id, 0) == stage:
            completed_stages[session_id] = stage + 1
    expected = [
        (
            n + 1,
            name,
            len({s for _, stage, s in funnel_events if stage == n}),
            sum(count > n for count in completed_stages.values()),
        )
        for n, name in enumerate(FUNNEL_STAGES)
    ]
    assert_rows_equal(
        sessions.session_funnel(create_df(spark, EVENTS, events)), expected
    )


def test_session_reports_handle_duplicate_timestamps(spark, tmp_path):
    source_path = write_shop_tables(
        tmp_path,
        {EVENTS: random_events(), PRODUCTS: [make_product(1), make_product(2)]},
    )
    assert_rows_equal(
        storefront.session_summary(spark, source_path),
        run_sql(source_path, storefront_sql.SESSION_SUMMARY)[1],
    )
    expected_abandoned = run_sql(source_path, storefront_sql.ABANDONED_CART_PRODUCTS)[1]
    assert_rows_equal(
        storefront.abandoned_cart_products(spark, source_path), expected_abandoned
    )


def test_attribution_window_bounds_are_inclusive(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, day) + timedelta(minutes=minute)
        for day in (1, 2)
        for minute in range(-1, 14)
    ]
    orders = [
        order(order_id, order_id % 4, 1, ts)
        for order_id, ts in enumerate([None, *timestamps] * 4)
    ]
    source_path = write_shop_tables(tmp_path, {EVENTS: random_events(), ORDERS: orders})
    assert_rows_equal(
        storefront.order_attribution(spark, source_path),
        run_sql(source_path, storefront_sql.ORDER_ATTRIBUTION)[1],
    )


def test_attribution_handles_nulls_and_duplicate_rows(spark, tmp_path):
    earlier_ts = datetime(2025, 12, 20, 10)
    later_ts = datetime(2025, 12, 20, 11)
    events = [
        *[(1, 1, None, "page_view", "a", later_ts)] * 2,
        (2, None, None, "add_to_cart", "a", earlier_ts),
        (3, 1, None, "page_view", None, later_ts),
        (4, 1, None, "page_view", "b", None),
        (5, 2, None, None, "c", earlier_ts),
        (6, 3, None, "product_view", "d", later_ts),
    ]
    orders = [
        order(1, 1, 1),
        order(2, 2, 1),
        *[order(3, 3, 1)] * 2,
        order(4, None, 1),
        order(None, 1, 1),
    ]
    expected = [
        (1, 1, "a", earlier_ts, 2, 0, 1),
        (2, 2, "c", earlier_ts, 0, 0, 0),
        *[(3, 3, "d", later_ts, 0, 2, 0)] * 2,
        (4, None, *[None] * 5),
        (None, 1, *[None] * 5),
    ]
    assert_rows_equal(
        storefront.order_attribution(
            spark, write_shop_tables(tmp_path, {EVENTS: events, ORDERS: orders})
        ),
        expected,
    )


def test_audience_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark, any_shop
):
    exact_by_period = {
        row[0]: row
        for row in run_sql(any_shop, storefront_sql.EXACT_MONTHLY_AUDIENCE)[1]
    }
    approx_rows = storefront.approx_monthly_audience(spark, any_shop).collect()
    assert_rows_equal(
        [row[:3] for row in approx_rows], [row[:3] for row in exact_by_period.values()]
    )
    for row in approx_rows:
        for approx_count, exact_count in zip(
            row[3:], exact_by_period[row.period][3:], strict=True
        ):
            assert abs(approx_count - exact_count) <= 0.03 * exact_count


def test_catalog_filters_by_collection_and_id(spark, odd_shop):
    products_df = read_table(spark, odd_shop, PRODUCTS)
    assert [
        row.product_id
        for row in catalog.product_catalog(products_df, "sport").collect()
    ] == [0]
    assert catalog.product_catalog(products_df).count() == products_df.count()
    assert [row.name for row in catalog.product_by_id(products_df, 4).collect()] == [
        "Never sold"
    ]
    assert catalog.product_by_id(products_df, 404).isEmpty()
