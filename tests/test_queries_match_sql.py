"""Compare each query with its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, run_sql
from tillhouse.queries import (
    intake,
    intake_sql,
    models,
    models_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    storefront,
    storefront_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

QUERY_SQL_PAIRS = [
    (warehouse.dim_customers, warehouse_sql.DIM_CUSTOMERS),
    (warehouse.dim_products, warehouse_sql.DIM_PRODUCTS),
    (warehouse.dim_date, warehouse_sql.DIM_DATE),
    (warehouse.fact_orders, warehouse_sql.FACT_ORDERS),
    (warehouse.fact_order_items, warehouse_sql.FACT_ORDER_ITEMS),
    (warehouse.fact_events, warehouse_sql.FACT_EVENTS),
    (warehouse.coerce_order_times, warehouse_sql.COERCE_ORDER_TIMES),
    (warehouse.mart_rfm, warehouse_sql.MART_RFM),
    (warehouse.mart_funnel, warehouse_sql.MART_FUNNEL),
    (warehouse.mart_monthly_revenue, warehouse_sql.MART_MONTHLY_REVENUE),
    (warehouse.mart_product_perf, warehouse_sql.MART_PRODUCT_PERF),
    (warehouse.customer_totals, warehouse_sql.CUSTOMER_TOTALS),
    (warehouse.order_sequence, warehouse_sql.ORDER_SEQUENCE),
    (warehouse.source_control_totals, warehouse_sql.SOURCE_CONTROL_TOTALS),
    (warehouse.source_integrity_audit, warehouse_sql.SOURCE_INTEGRITY_AUDIT),
    (warehouse.order_total_mismatches, warehouse_sql.ORDER_TOTAL_MISMATCHES),
    (warehouse.build_warehouse, warehouse_sql.BUILD_WAREHOUSE),
    (reports.order_years, reports_sql.ORDER_YEARS),
    (reports.overview_kpis, reports_sql.OVERVIEW_KPIS),
    (reports.monthly_revenue_series, reports_sql.MONTHLY_REVENUE_SERIES),
    (reports.revenue_by_collection, reports_sql.REVENUE_BY_COLLECTION),
    (reports.orders_by_status, reports_sql.ORDERS_BY_STATUS),
    (reports.orders_with_country, reports_sql.ORDERS_WITH_COUNTRY),
    (reports.top_countries, reports_sql.TOP_COUNTRIES),
    (reports.product_kpis, reports_sql.PRODUCT_KPIS),
    (reports.product_ranking, reports_sql.PRODUCT_RANKING),
    (reports.product_performance_table, reports_sql.PRODUCT_PERFORMANCE_TABLE),
    (reports.customer_kpis, reports_sql.CUSTOMER_KPIS),
    (reports.new_customers_per_month, reports_sql.NEW_CUSTOMERS_PER_MONTH),
    (reports.rfm_segment_summary, reports_sql.RFM_SEGMENT_SUMMARY),
    (reports.funnel_conversion, reports_sql.FUNNEL_CONVERSION),
    (reports.events_per_month, reports_sql.EVENTS_PER_MONTH),
    (reports.refresh_dashboard, reports_sql.REFRESH_DASHBOARD),
    (reports.dashboard_display, reports_sql.DASHBOARD_DISPLAY),
    (reports.cohort_retention, reports_sql.COHORT_RETENTION),
    (storefront.product_catalog, storefront_sql.PRODUCT_CATALOG),
    (storefront.product_lookup, storefront_sql.PRODUCT_LOOKUP),
    (storefront.cart_rollup, storefront_sql.CART_ROLLUP),
    (storefront.checkout_baskets, storefront_sql.CHECKOUT_BASKETS),
    (storefront.order_attribution, storefront_sql.ORDER_ATTRIBUTION),
    (storefront.session_summary, storefront_sql.SESSION_SUMMARY),
    (storefront.session_funnel, storefront_sql.SESSION_FUNNEL),
    (storefront.product_funnel, storefront_sql.PRODUCT_FUNNEL),
    (storefront.abandoned_cart_products, storefront_sql.ABANDONED_CART_PRODUCTS),
    (intake.init_store, intake_sql.INIT_STORE),
    (intake.rejected_event_requests, intake_sql.REJECTED_EVENT_REQUESTS),
    (intake.ingest_events, intake_sql.INGEST_EVENTS),
    (intake.parse_order_requests, intake_sql.PARSE_ORDER_REQUESTS),
    (intake.order_request_lines, intake_sql.ORDER_REQUEST_LINES),
    (intake.order_request_totals, intake_sql.ORDER_REQUEST_TOTALS),
    (intake.blank_contact_requests, intake_sql.BLANK_CONTACT_REQUESTS),
    (intake.unknown_product_lines, intake_sql.UNKNOWN_PRODUCT_LINES),
    (intake.insufficient_stock_lines, intake_sql.INSUFFICIENT_STOCK_LINES),
    (
        recommendations.customer_product_matrix,
        recommendations_sql.CUSTOMER_PRODUCT_MATRIX,
    ),
    (recommendations.item_similarity, recommendations_sql.ITEM_SIMILARITY),
    (
        recommendations.product_recommendations,
        recommendations_sql.PRODUCT_RECOMMENDATIONS,
    ),
    (recommendations.recommendation_map, recommendations_sql.RECOMMENDATION_MAP),
    (
        recommendations.customer_recommendations,
        recommendations_sql.CUSTOMER_RECOMMENDATIONS,
    ),
    (recommendations.cross_sell_coverage, recommendations_sql.CROSS_SELL_COVERAGE),
    (
        recommendations.recommendation_backtest,
        recommendations_sql.RECOMMENDATION_BACKTEST,
    ),
    (models.churn_features, models_sql.CHURN_FEATURES),
    (models.ltv_features, models_sql.LTV_FEATURES),
    (models.standardize_rfm, models_sql.STANDARDIZE_RFM),
    (models.train_all_models, models_sql.TRAIN_ALL_MODELS),
    (streams.stream_cart_totals, streams_sql.CART_TOTALS),
    (streams.stream_funnel_counts, warehouse_sql.MART_FUNNEL),
    (streams.stream_events_per_month, streams_sql.EVENTS_PER_MONTH_IN_ALL_YEARS),
    (streams.stream_monthly_revenue, warehouse_sql.MART_MONTHLY_REVENUE),
    (streams.stream_customer_totals, warehouse_sql.CUSTOMER_TOTALS),
]


@pytest.fixture(scope="module")
def results(spark, any_shop):
    """Submit all queries up front to run concurrently, as they are independent and too small to saturate the cores."""

    def run_query(query):
        result_df = query(spark, any_shop)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query, _ in QUERY_SQL_PAIRS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(results, any_shop, query, sql):
    columns, rows = results[query].result()
    expected_columns, expected_rows = run_sql(any_shop, sql)
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)
