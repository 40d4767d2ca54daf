"""Test the physical plan properties that jobs rely on to scale to much larger datasets."""

import re
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_rows_equal,
    make_checkout_request,
    create_df,
    order,
    get_query_plan,
    make_product,
    write_parquet_file,
    write_shop_tables,
)
from tillhouse.operators import catalog, joins, requests
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.similarity import aggregate_pairs
from tillhouse.plans.setup import init_store
from tillhouse.queries import (
    intake,
    models,
    recommendations,
    reports,
    storefront,
    warehouse,
)
from tillhouse.queries.shop import Shop
from tillhouse.reports.overview import overview_kpis
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store
from tillhouse.streaming.carts import apply_cart_actions
from tillhouse.streaming.feeds import StreamConfig
from tillhouse.streaming.intake import stream_order_intake


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.mark.parametrize(
    "query",
    [
        warehouse.mart_rfm,
        warehouse.order_sequence,
        warehouse.source_integrity_audit,
        reports.customer_kpis,
        reports.product_ranking,
        storefront.cart_rollup,
        storefront.checkout_baskets,
        storefront.order_attribution,
        storefront.session_funnel,
        intake.purchase_events,
        recommendations.item_similarity,
        recommendations.cross_sell_coverage,
        models.standardize_rfm,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, small_shop, monkeypatch, query
):
    plans, df_class = [], type(spark.range(1))
    original_write = df_class.write.fget

    def spy_write(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    plans.append(get_query_plan(query(spark, small_shop)))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", "".join(plans)
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS v"
    )
    max_df = df.groupBy("key").agg(F.max("v").alias("highest"))
    counts_df = (
        joins.lookup_join(df, max_df, "key")
        .filter("v < highest")
        .groupBy("key")
        .count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert counts_df.collect() == [(0, 19_999)]
        assert "SortMergeJoin(skew=true)" in get_query_plan(counts_df)


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(3).selectExpr("int(id) AS key")
    assert (
        joins.lookup_join(int_keys_df, spark.range(5).toDF("key"), "key").count() == 3
    )
    assert (
        joins.lookup_join(spark.range(5).toDF("key"), int_keys_df, "key").count() == 3
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS shelf", "id % 7 AS score")
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(top_per_group(df, ["shelf"], "score", "id", 3)),
    )


def test_scans_use_column_pruning_predicate_pushdown_and_partition_pruning(
    spark, small_shop, tmp_path
):
    shop = Shop(spark, small_shop)
    assert "ReadSchema: struct<event_type:string>" in get_query_plan(
        warehouse.mart_funnel(spark, small_shop)
    )
    assert "EqualTo(id,7)" in get_query_plan(
        catalog.product_by_id(shop.read(T.PRODUCTS), 7)
    )

    store = Store(spark, tmp_path)
    single_year_plan = get_query_plan(
        overview_kpis(store.replace(T.FACT_ORDERS, shop.fact_orders), [2024]),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024", single_year_plan)


def count_scanned_rows(node):
    """Return the number of rows output by the file scans in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_scanned_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_scanned_rows(node.plan())
    if node.nodeName().startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def count_shuffled_rows(node):
    """Return the number of rows written by the shuffles in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_aggregate_pairs_shuffles_small_baskets_once(spark):
    items_df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "id div 3 AS customer_id", "id % 3 AS product_id"
    )
    pairs_df = aggregate_pairs(items_df.withColumn("quantity", F.lit(1.0)))
    assert_rows_equal(
        pairs_df, [(0, 1, 2000, 2000.0), (0, 2, 2000, 2000.0), (1, 2, 2000, 2000.0)]
    )
    assert 0 < count_shuffled_rows(pairs_df._jdf.queryExecution().executedPlan()) < 6100


def test_attribution_limits_event_scans_and_materialized_running_counts(
    spark, tmp_path, monkeypatch
):
    start = datetime(2025, 1, 1)
    events = [
        (n, 1, None, "page_view", "kiosk", start + timedelta(seconds=n))
        for n in range(3000)
    ]
    orders = [order(n, 1, 1, start + timedelta(seconds=n)) for n in (0, 1000, 2999)]
    input_dir = write_shop_tables(tmp_path, {T.EVENTS: events, T.ORDERS: orders})
    written_dfs = []
    collected_dfs = []
    df_class = type(spark.range(1))
    original_write = df_class.write.fget
    original_collect = df_class.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: written_dfs.append(df) or original_write(df)),
        )
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        patch.setattr(df_class, "count", lambda df: len(df.collect()))
        result = storefront.order_attribution(spark, input_dir).collect()
    assert_rows_equal(
        result, [(n, 1, "kiosk", start, n + 1, 0, 0) for n in (0, 1000, 2999)]
    )
    plans = "".join(
        get_query_plan(df, "formatted") for df in written_dfs + collected_dfs
    )
    assert 0 < plans.count("shop_events.parquet") <= 3
    assert (
        0
        < sum(df.count() for df in written_dfs if "seen" in df.columns)
        < len(events) / 10
    )


def test_filter_unprocessed_skips_receipts_older_than_batch(spark, tmp_path):
    history_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id AS seq", "id AS event_id"
    )
    receipts_df = Store(spark, tmp_path).replace(T.EVENT_RECEIPTS, history_df)
    unprocessed_df = requests.filter_unprocessed(
        spark.range(7998, 8002).toDF("seq"), receipts_df
    )
    assert sorted(unprocessed_df.collect()) == [(8000,), (8001,)]
    assert (
        0
        < count_scanned_rows(unprocessed_df._jdf.queryExecution().executedPlan())
        <= 1000
    )


def test_late_duplicate_scans_only_nearby_receipts(spark, tmp_path):
    history_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "id AS seq", "id AS event_id"
    )
    receipts_df = Store(spark, tmp_path).replace(T.EVENT_RECEIPTS, history_df)
    unprocessed_df = requests.filter_unprocessed(
        spark.range(15_998, 16_001).union(spark.range(5, 6)).toDF("seq"), receipts_df
    )
    assert unprocessed_df.collect() == [(16_000,)]
    assert (
        0
        < count_scanned_rows(unprocessed_df._jdf.queryExecution().executedPlan())
        <= 2000
    )


@contextmanager
def counting_reads(table):
    """Yield a list that records the number of rows scanned by each `Store.read` of `table`."""
    row_counts, original_read = [], Store.read

    def spy_read(store, requested_table, *args, **kwargs):
        df = original_read(store, requested_table, *args, **kwargs)
        if requested_table == table:
            df.collect()
            row_counts.append(
                count_scanned_rows(df._jdf.queryExecution().executedPlan())
            )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "read", spy_read)
        yield row_counts


def test_small_batch_with_late_duplicate_prunes_cart_state_scan(spark, tmp_path):
    history = [(seq, NOON, f"cart {seq}", 1, "add") for seq in range(4000)]
    store = Store(spark, tmp_path)
    store.replace(T.PRODUCTS, create_df(spark, T.PRODUCTS, [make_product(1)]))
    apply_cart_actions(store, create_df(spark, T.CART_ACTIONS, history))
    with counting_reads(T.LIVE_CART_ACTIONS) as row_counts:
        apply_cart_actions(
            store,
            create_df(
                spark, T.CART_ACTIONS, [history[5], (4000, NOON, "cart 9", 1, "inc")]
            ),
        )
    assert 0 < sum(row_counts) <= 200
    assert_rows_equal(
        store.read(T.CART_TOTALS).groupBy("cart_items").count(), [(1, 3999), (2, 1)]
    )


def test_small_checkout_batch_prunes_scan_of_imported_customers(spark, tmp_path):
    config = StreamConfig(
        *(str(tmp_path / name) for name in ("landing", "store", "progress"))
    )
    # These accounts are synthetic test data.
    accounts = [
        (customer_id, "Name", f"{customer_id}@example.org", None, None, None)
        for customer_id in range(4000)
    ]
    store = Store(spark, config.store)
    store.link(
        T.CUSTOMERS, write_parquet_file(tmp_path / "export", T.CUSTOMERS, accounts)
    )
    store.replace(T.PRODUCTS, create_df(spark, T.PRODUCTS, [make_product(1)]))
    store.commit()
    init_store(spark, config.store)

    first_request, second_request = (
        make_checkout_request(seq, (1, 1), email=f"{seq}@example.org")
        for seq in (7, 3000)
    )
    write_parquet_file(config.source, T.ORDER_REQUESTS, [first_request])
    stream_order_intake(spark, config).awaitTermination()
    write_parquet_file(config.source, T.ORDER_REQUESTS, [first_request, second_request])
    with counting_reads(T.CUSTOMERS) as row_counts:
        stream_order_intake(spark, config).awaitTermination()
    assert 0 < sum(row_counts) <= 100
    assert_rows_equal(
        Store(spark, config.store).read(T.ORDERS).select("customer_id"), [(7,), (3000,)]
    )
    assert_rows_equal(Store(spark, config.store).read(T.CUSTOMERS), accounts)


def test_filtering_parsed_requests_does_not_reparse_json(spark, small_shop):
    parsed_df = requests.parse_event_requests(
        Shop(spark, small_shop).read(T.EVENT_REQUESTS)
    )
    filtered_df = parsed_df.filter("reason IS NULL AND product_id > 0")
    assert get_query_plan(filtered_df).count("from_json") == get_query_plan(
        parsed_df
    ).count("from_json")
