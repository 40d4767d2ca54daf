import pytest

from tests.support import assert_rows_equal, run_sql
from tillhouse.plans.incremental import merge_order_lines
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.queries import warehouse_sql
from tillhouse.queries.shop import Shop
from tillhouse.sources.readers import read_sources
from tillhouse.sources.store import Store
from tillhouse.sources.tables import MART_PRODUCT_PERF, ORDER_ITEMS


@pytest.fixture
def merge(spark, odd_shop, tmp_path):
    shop = Shop(spark, odd_shop)

    def merge_lines(predicate):
        batch_df = shop.read(ORDER_ITEMS).filter(predicate)
        merge_order_lines(
            Store(spark, tmp_path), batch_df, shop.fact_orders, shop.dim_products
        )
        return shop.stored(tmp_path, MART_PRODUCT_PERF).collect()

    return merge_lines


def test_merge_handles_split_orders_and_replayed_or_overlapping_batches(
    merge, odd_shop
):
    merge("id <= 1")
    assert_rows_equal(merge("id BETWEEN 2 AND 10"), merge("id BETWEEN 2 AND 10"))
    assert_rows_equal(
        merge("id >= 6"), run_sql(odd_shop, warehouse_sql.MART_PRODUCT_PERF)[1]
    )


def test_merge_resumes_from_full_load_and_resets_on_rebuild(
    spark, merge, odd_shop, tmp_path
):
    sources = read_sources(spark, odd_shop)
    sources[ORDER_ITEMS] = sources[ORDER_ITEMS].filter("id <= 1")
    for _ in range(2):
        load_warehouse(sources, Store(spark, tmp_path))
        assert_rows_equal(
            merge("true"), run_sql(odd_shop, warehouse_sql.MART_PRODUCT_PERF)[1]
        )


def test_failed_merge_preserves_previous_mart(
    spark, merge, odd_shop, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    rows_before = merge("id <= 3")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "append", raise_disk_full)
        merge("id > 3")
    assert_rows_equal(Store(spark, tmp_path).read(MART_PRODUCT_PERF), rows_before)
    assert_rows_equal(
        merge("id > 3"), run_sql(odd_shop, warehouse_sql.MART_PRODUCT_PERF)[1]
    )
