import pytest

from tests.support import assert_rows_equal, create_df
from tillhouse.queries.shop import Shop
from tillhouse.reports import customers, funnel, insights, overview
from tillhouse.sources import tables as T


@pytest.fixture(scope="module")
def scores(spark):
    segments = [
        (1, 0, 1, 1234.25, 0, "High Value"),
        (2, 1, 2, 1234.25, 0, "High Value"),
        (3, 9, 1, 1, 1, "Mid Tier"),
    ]
    churn = [
        (1, 0, False, 0.12, 0),
        (2, 0, True, 0.16, 0),
        (3, 1, False, 0.7, 1),
        (4, 1, False, 1.0, 1),
    ]
    ltv = [(1, 1234.25, False, 1000.0), (2, 1234.25, True, 2001.0), (3, 1, False, -5.0)]
    return (
        create_df(spark, T.ML_SEGMENTS, segments),
        create_df(spark, T.ML_CHURN, churn),
        create_df(spark, T.ML_LTV, ltv),
    )


def test_overview_filters_by_year(spark, odd_shop):
    orders_df = Shop(spark, odd_shop).fact_orders
    assert overview.year_choices(orders_df) == [2022, 2024, 2025]
    assert_rows_equal(overview.overview_kpis(orders_df, [2022]), [(100.0, 2, 50.0, 1)])
    assert_rows_equal(
        overview.orders_by_status(orders_df, [2022, 2023]),
        [("confirmed", 1), ("cancelled", 1)],
    )
    assert_rows_equal(overview.overview_kpis(orders_df, []), [(0.0, 0, None, 0)])


def test_conversion_skips_missing_stages_and_rounds_half_to_even(spark):
    funnel_rows = [
        ("purchase", 2, 5),
        ("zz", 3, None),
        ("page_view", 16, 1),
        ("add_to_cart", 1, 3),
        ("Z_Z", 2, None),
    ]
    expected = [
        ("page_view", 1, "Page View", 16, 100.0, None),
        ("add_to_cart", 2, "Add To Cart", 1, 6.2, 6.2),
        ("purchase", 3, "Purchase", 2, 12.5, 200.0),
        ("Z_Z", 4, "Z Z", 2, 12.5, 100.0),
        ("zz", 5, "Zz", 3, 18.8, 150.0),
    ]
    assert_rows_equal(
        funnel.funnel_conversion(create_df(spark, T.MART_FUNNEL, funnel_rows)), expected
    )


def test_churn_histogram_counts_match_bin_edges(spark):
    probabilities = [n / 100 for n in range(101)] + [
        0.44999999999999996,
        0.8999999999999999,
        0.15000000000000002,
    ]
    bins = insights.churn_histogram(
        create_df(spark, "churn_probability double", [(p,) for p in probabilities])
    ).collect()
    assert sorted(row.bin for row in bins) == list(range(1, 21))
    for bin_number, low, high, count in bins:
        assert (low, high) == ((bin_number - 1) / 20, bin_number / 20)
        assert count == sum(low <= p < high or p == high == 1 for p in probabilities)


def test_high_risk_threshold_is_exclusive(scores):
    assert_rows_equal(insights.high_risk_customers(scores[1]), [(4, 1.0, 1)])


def test_axis_max_is_largest_actual_or_predicted_ltv(scores):
    assert {
        row.axis_max for row in insights.ltv_actual_vs_predicted(scores[2]).collect()
    } == {2001.0}


def test_segment_reports(scores):
    expected_summary = [
        ("High Value", 2, 2 / 3, 0.5, 1.5, 1234.2),
        ("Mid Tier", 1, 1 / 3, 9.0, 1.0, 1.0),
    ]
    assert_rows_equal(customers.segment_summary(scores[0]), expected_summary)
    intelligence_df = insights.segment_intelligence(
        insights.customer_risk_value(*scores)
    )
    expected = [
        ("High Value", 2, 0.14, 1500.5, 1234.2, "14.0%", "1,500", "1,234"),
        ("Mid Tier", 1, 0.7, -5.0, 1.0, "70.0%", "-5", "1"),
    ]
    assert_rows_equal(insights.segment_intelligence_table(intelligence_df), expected)
