import os
import random
from collections import Counter

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.one_at_a_time import replay_cart_actions, parse_event, process_checkouts
from tests.support import (
    INPUT_TABLES,
    NOON,
    assert_rows_equal,
    make_checkout_request,
    read_parquet_rows,
    create_df,
    order,
    get_query_plan,
    make_product,
    random_cart_actions,
    write_parquet_file,
)
from tillhouse.plans.setup import init_store
from tillhouse.queries import streams
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store
from tillhouse.streaming import carts, intake, marts
from tillhouse.streaming.feeds import StreamConfig


@pytest.fixture
def feed(spark, tmp_path):
    """Return a stream config whose store is seeded with products 1 and 2."""
    config = StreamConfig(
        *(str(tmp_path / name) for name in ("landing", "store", "progress"))
    )
    os.makedirs(config.source)
    store = Store(spark, config.store)
    store.replace(
        T.PRODUCTS,
        create_df(
            spark,
            T.PRODUCTS,
            [make_product(1, stock=3, price=10), make_product(2, price=1)],
        ),
    )
    store.commit()
    init_store(spark, config.store)
    return config


def run_stream_with_rows(spark, job, config, table, rows):
    write_parquet_file(config.source, table, rows)
    job(spark, config).awaitTermination()
    return Store(spark, config.store)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_streaming_intake_matches_sequential_reference(spark, request, shop):
    folder = request.getfixturevalue(shop)
    inputs = {table: read_parquet_rows(folder, table) for table in INPUT_TABLES}
    assert_rows_equal(
        streams.stream_order_intake(spark, folder), process_checkouts(inputs).receipts
    )

    events = streams.stream_event_intake(spark, folder)
    parsed = [
        (seq, parse_event(body), received_at)
        for seq, received_at, body in set(inputs[T.EVENT_REQUESTS])
    ]
    assert_rows_equal(
        events.drop("id"),
        [(seq, *fields, ts) for seq, fields, ts in parsed if isinstance(fields, tuple)],
    )
    ids = sorted(row.id for row in events.collect())
    last_id = max((r[0] for r in inputs[T.EVENTS]), default=0)
    assert ids == list(range(last_id + 1, last_id + 1 + len(ids)))


@pytest.mark.parametrize(
    "job, source, rows, target, column, expected",
    [
        (
            intake.stream_order_intake,
            T.ORDER_REQUESTS,
            [make_checkout_request(1, (1, 1))],
            T.PRODUCTS,
            "stock",
            [2, 10],
        ),
        (
            intake.stream_event_intake,
            T.EVENT_REQUESTS,
            EDGE_CASE_ROWS[T.EVENT_REQUESTS],
            T.EVENTS,
            "id",
            [1, 2, 3],
        ),
        (
            carts.stream_cart_totals,
            T.CART_ACTIONS,
            [(1, NOON, "c", 1, "add")],
            T.CART_TOTALS,
            "cart_items",
            [1],
        ),
        (
            marts.stream_customer_totals,
            T.ORDERS,
            [order(1, 1, 5)],
            T.CUSTOMER_TOTALS,
            "frequency",
            [1],
        ),
        (
            marts.stream_monthly_revenue,
            T.ORDERS,
            [order(1, 1, 5)],
            T.MART_MONTHLY_REVENUE,
            "n_orders",
            [1],
        ),
    ],
    ids=["orders", "events", "carts", "customers", "revenue"],
)
def test_replay_is_idempotent_after_crash_between_commit_and_checkpoint(
    spark, feed, monkeypatch, job, source, rows, target, column, expected
):
    original_commit = Store.commit

    def commit_then_crash(store):
        original_commit(store)
        raise OSError("lost after the commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost after the commit"
    ):
        patch.setattr(Store, "commit", commit_then_crash)
        run_stream_with_rows(spark, job, feed, source, rows)
    job(spark, feed).awaitTermination()
    assert (
        sorted(row[column] for row in Store(spark, feed.store).read(target).collect())
        == expected
    )


def test_both_intake_streams_can_share_a_store(spark, feed, tmp_path):
    write_parquet_file(
        feed.source, T.ORDER_REQUESTS, [make_checkout_request(1, (1, 1))]
    )
    event_requests = write_parquet_file(
        tmp_path / "events", T.EVENT_REQUESTS, EDGE_CASE_ROWS[T.EVENT_REQUESTS]
    )
    event_config = StreamConfig(
        event_requests, feed.store, str(tmp_path / "event progress")
    )
    for query in [
        intake.stream_order_intake(spark, feed),
        intake.stream_event_intake(spark, event_config),
    ]:
        query.awaitTermination()
    assert sorted(
        row.id for row in Store(spark, feed.store).read(T.EVENTS).collect()
    ) == [1, 2, 3, 4]


def test_micro_batches_use_adaptive_execution_to_handle_skew(spark, feed):
    plans = []

    def capture_plan(_, batch_df):
        plans.append(get_query_plan(batch_df.distinct()))

    run_stream_with_rows(
        spark,
        lambda *_: feed.start(feed.read(spark, T.ORDERS), capture_plan),
        feed,
        T.ORDERS,
        [order(1, 1, 5)],
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_late_arriving_order_updates_first_order_value(spark, feed):
    initial_orders = [order(5, 1, 50, "2024-06-01"), order(6, 2, 1, None)]
    run_stream_with_rows(
        spark, marts.stream_customer_totals, feed, T.ORDERS, initial_orders
    )
    store = run_stream_with_rows(
        spark,
        marts.stream_customer_totals,
        feed,
        T.ORDERS,
        [order(7, 1, 20, "2020-01-01")],
    )
    totals = store.read(T.CUSTOMER_TOTALS).select(
        "customer_id", "frequency", "monetary", "first_order_value"
    )
    assert_rows_equal(totals, [(1, 2, 70.0, 20.0), (2, 1, 1.0, None)])


def test_cart_totals_match_reference_after_each_out_of_order_batch(spark, feed):
    actions = random_cart_actions(900)
    random.Random(10).shuffle(actions)
    for start in range(0, len(actions), 330):
        store = run_stream_with_rows(
            spark,
            carts.stream_cart_totals,
            feed,
            T.CART_ACTIONS,
            actions[start : start + 330],
        )
        lines, items, value = Counter(), Counter(), Counter()
        for (cart_id, product_id), quantity in replay_cart_actions(
            actions[: start + 330], {1, 2}
        ).items():
            lines[cart_id] += 1
            items[cart_id] += quantity
            value[cart_id] += quantity * {1: 10.0, 2: 1.0}[product_id]
        assert_rows_equal(
            store.read(T.CART_TOTALS),
            [(cart, lines[cart], items[cart], value[cart]) for cart in lines],
        )


def test_checkout_deletes_cart_and_keeps_only_tombstone_in_state(spark, feed):
    def stream_actions(*actions):
        rows = [(seq, NOON, "c", 1, action) for seq, action in actions]
        return run_stream_with_rows(
            spark, carts.stream_cart_totals, feed, T.CART_ACTIONS, rows
        )

    assert_rows_equal(
        stream_actions((1, "add"), (3, "inc")).read(T.CART_TOTALS), [("c", 1, 2, 20.0)]
    )
    stream_actions((4, "checkout"))
    store = stream_actions((2, "add"), (3, "inc"))
    assert store.read(T.CART_TOTALS).isEmpty()
    assert [row.seq for row in store.read(T.LIVE_CART_ACTIONS).collect()] == [4]
