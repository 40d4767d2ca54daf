import logging
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.one_at_a_time import process_checkouts
from tests.support import (
    assert_rows_equal,
    make_checkout_request,
    read_parquet_rows,
    create_df,
    make_product,
)
from tillhouse.operators.admission import admit_orders
from tillhouse.operators.requests import deduplicate_requests, parse_order_requests
from tillhouse.sources.tables import ORDER_REQUESTS, PRODUCTS


def verdicts(spark, products, requests, **options):
    parsed_df = parse_order_requests(
        deduplicate_requests(create_df(spark, ORDER_REQUESTS, requests))
    )
    outcomes_df = admit_orders(
        parsed_df, create_df(spark, PRODUCTS, products), **options
    )
    return sorted(outcomes_df.select("seq", "outcome", "failed_line").collect())


def assert_matches_sequential(spark, products, requests, lines_per_chunk):
    expected = process_checkouts(
        {PRODUCTS: products, ORDER_REQUESTS: requests}
    ).verdicts
    assert_rows_equal(
        verdicts(spark, products, requests, lines_per_stretch=lines_per_chunk), expected
    )


def test_admission_rules_produce_expected_outcomes(spark):
    products = [
        make_product(1, stock=3),
        make_product(2, stock=3),
        make_product(3, stock=None),
    ]
    cases = [
        ([(1, 2)], "confirmed", None),
        ([(1, 2)], "insufficient_stock", 1),
        ([(1, 1), (9, 1), (1, 5)], "unknown_product", 2),
        ([(1, 1)], "confirmed", None),
        ([(1, 1), (9, 1)], "insufficient_stock", 1),
        ([(2, 2), (2, 2)], "confirmed", None),
        ([(1, 0), (2, 0)], "insufficient_stock", 2),
        ([(2, -3)], "confirmed", None),
        ([(2, 2)], "confirmed", None),
        ([(3, -1)], "insufficient_stock", 1),
        ([], "confirmed", None),
    ]
    requests = [
        make_checkout_request(seq, *items) for seq, (items, _, _) in enumerate(cases)
    ]
    assert verdicts(spark, products, requests[::-1]) == [
        (seq, *case[1:]) for seq, case in enumerate(cases)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    stocks=st.lists(st.none() | st.integers(-1, 9), min_size=4, max_size=4),
    baskets=st.lists(
        st.lists(st.tuples(st.integers(0, 4), st.integers(-2, 3)), max_size=3),
        min_size=20,
        max_size=40,
    ),
)
def test_random_logs_match_sequential_processing(spark, stocks, baskets):
    products = [
        make_product(product_id, stock) for product_id, stock in enumerate(stocks)
    ]
    assert_matches_sequential(
        spark,
        products,
        [make_checkout_request(n, *items) for n, items in enumerate(baskets)],
        10,
    )


def test_request_dependency_chain_has_bounded_write_amplification(
    spark, caplog, monkeypatch
):
    """Each pass rewrites the chunks it scans. A small initial scan budget lets a short chain exercise the bound."""
    monkeypatch.setattr("tillhouse.operators.admission._LOOKS_AT_FIRST", 1)
    products = [make_product(product_id, stock=1) for product_id in range(37)]
    with caplog.at_level(logging.INFO, "tillhouse.operators.admission"):
        assert_matches_sequential(
            spark,
            products,
            [make_checkout_request(n, (n, 1), (n + 1, 1)) for n in range(36)],
            6,
        )
    scanned_ranges = [record.args[1:] for record in caplog.records]
    num_chunks = scanned_ranges[0][1]
    assert (
        num_chunks >= 12
        and sum(last - first + 1 for first, last in scanned_ranges) <= 5 * num_chunks
    )
    assert [first for first, _ in scanned_ranges] == sorted(
        first for first, _ in scanned_ranges
    )


def test_hot_product_with_returns_converges_in_far_fewer_passes_than_chunks(
    spark, caplog
):
    rng = random.Random(4)
    products = [
        make_product(0, stock=600),
        *[make_product(n, stock=rng.randint(0, 40)) for n in range(1, 300)],
    ]

    def make_random_item():
        return (
            rng.choice([0, rng.randrange(300)]),
            rng.choices([1, 2, 5, -1], [80, 12, 4, 4])[0],
        )

    requests = [
        make_checkout_request(
            7 * n, *[make_random_item() for _ in range(rng.choice([1, 1, 2]))]
        )
        for n in range(4000)
    ]
    with caplog.at_level(logging.INFO, "tillhouse.operators.admission"):
        assert_matches_sequential(spark, products, requests, 40)
    assert len(caplog.records) <= 15


def test_chunked_sample_log_matches_sequential_processing(spark, sample_shop):
    assert_matches_sequential(
        spark,
        read_parquet_rows(sample_shop, PRODUCTS),
        read_parquet_rows(sample_shop, ORDER_REQUESTS),
        200,
    )
