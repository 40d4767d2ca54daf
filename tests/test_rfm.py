import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests.support import assert_rows_equal, create_df, order
from tillhouse.operators.rfm import approx_rfm_scores, mart_rfm
from tillhouse.operators.star_schema import fact_orders
from tillhouse.queries import warehouse
from tillhouse.sources.tables import ORDERS


def build_order_facts(spark, orders):
    return fact_orders(create_df(spark, ORDERS, orders))


def random_orders(num_buyers):
    rng = random.Random(num_buyers)
    start = datetime(2022, 1, 1)
    day_offsets = rng.sample(range(5000), 2 * num_buyers)
    customer_ids = [*range(num_buyers), *rng.choices(range(num_buyers), k=num_buyers)]
    return [
        order(
            i, customer_id, rng.choice([10, 20, 35]), start + timedelta(day_offsets[i])
        )
        for i, customer_id in enumerate(customer_ids)
    ]


@pytest.mark.parametrize("buyers", [2, 7, 13, 404])
def test_scores_match_pandas_qcut(spark, buyers):
    scores = (
        mart_rfm(build_order_facts(spark, random_orders(buyers)))
        .orderBy("customer_id")
        .toPandas()
    )
    assert list(scores.r_score) == list(5 - pd.qcut(scores.recency, 5, labels=False))
    for score_col, metric_col in (("f_score", "frequency"), ("m_score", "monetary")):
        ranks = scores[metric_col].astype(float).rank(method="first")
        assert list(scores[score_col]) == list(1 + pd.qcut(ranks, 5, labels=False))


def test_recency_ties_share_score_and_other_ties_break_by_customer_id(spark):
    scores = (
        mart_rfm(build_order_facts(spark, [order(n, n, 10) for n in range(7)]))
        .orderBy("customer_id")
        .collect()
    )
    assert [row.r_score for row in scores] == [5] * 7
    assert (
        [row.f_score for row in scores]
        == [row.m_score for row in scores]
        == [1, 1, 2, 3, 4, 5, 5]
    )


@pytest.mark.parametrize("score", [mart_rfm, approx_rfm_scores])
def test_scores_single_buyer(spark, score):
    assert_rows_equal(
        score(build_order_facts(spark, [order(1, 9, 10)])),
        [(9, 0, 1, 10.0, 5, 1, 1, 7, "Potential")],
    )
    assert_rows_equal(
        score(build_order_facts(spark, [order(1, 9, 10, None)])),
        [(9, None, 1, 10.0, None, 1, 1, None, None)],
    )


def assert_scores_near_quintiles(rfm_rows):
    for metric_col, score_col in (
        ("recency", "r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ):
        scored_values = sorted(
            (row[metric_col], row[score_col])
            for row in rfm_rows
            if row[metric_col] is not None
        )
        values, n = [value for value, _ in scored_values], len(scored_values)
        quintiles = [max(1, math.ceil(5 * index / max(n - 1, 1))) for index in range(n)]
        for value, actual_score in scored_values:
            allowed_quintiles = quintiles[
                max(bisect_left(values, value) - 1, 0) : bisect_right(values, value) + 1
            ]
            assert (
                6 - actual_score if metric_col == "recency" else actual_score
            ) in allowed_quintiles


def test_approx_scores_are_within_one_rank_of_exact_scores(spark, any_shop):
    approx_scores = warehouse.approx_rfm_scores(spark, any_shop).collect()
    assert_scores_near_quintiles(approx_scores)
    assert_rows_equal(
        [row[:4] for row in approx_scores],
        [r[:4] for r in warehouse.mart_rfm(spark, any_shop).collect()],
    )


@pytest.mark.parametrize("buyers", [2, 3, 4])
def test_approx_scores_with_fewer_buyers_than_quintiles(spark, buyers):
    assert_scores_near_quintiles(
        approx_rfm_scores(build_order_facts(spark, random_orders(buyers))).collect()
    )
