import os

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.one_at_a_time import process_checkouts
from tests.support import (
    INPUT_TABLES,
    assert_rows_equal,
    read_parquet_rows,
    run_sql,
    write_parquet_file,
)
from tillhouse.cli import main
from tillhouse.queries import reports_sql, warehouse_sql
from tillhouse.runtime import checkpoint_root
from tillhouse.sources import tables as T
from tillhouse.sources.readers import table_path


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_end_to_end_from_exports_and_request_logs_to_reports(
    odd_shop, tmp_path, result_of, capsys
):
    store_dir = str(tmp_path / "store")
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "init-store",
            store_dir,
            "--adopt",
            odd_shop,
            "--catalog",
            table_path(odd_shop, T.STARTER_CATALOG),
        ]
    )
    main(["ingest-orders", table_path(odd_shop, T.ORDER_REQUESTS), store_dir])
    expected = process_checkouts(
        {table: read_parquet_rows(odd_shop, table) for table in INPUT_TABLES}
    )
    assert_rows_equal(result_of("show", store_dir, "order_receipts"), expected.receipts)

    row_counts = {
        row.table_name: row.row_count
        for row in result_of("build-warehouse", store_dir, warehouse_dir).collect()
    }
    assert row_counts["fact_orders"] == len(EDGE_CASE_ROWS[T.ORDERS]) + len(
        expected.added[T.ORDERS]
    )
    assert ("overview", "total_orders", 2.0) in result_of(
        "dashboard", warehouse_dir, "--years", "2022"
    ).collect()
    main(["show", warehouse_dir])
    assert "report_overview_kpis" in capsys.readouterr().out.split()


def test_stream_without_interval_processes_available_data_and_stops(
    odd_shop, tmp_path, result_of
):
    landing_dir, store_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "store", "progress")
    )
    for rows in (EDGE_CASE_ROWS[T.EVENTS][:5], EDGE_CASE_ROWS[T.EVENTS][5:]):
        write_parquet_file(landing_dir, T.EVENTS, rows)
    main(
        [
            "stream",
            "funnel-counts",
            landing_dir,
            store_dir,
            checkpoint_dir,
            "--max-files-per-batch",
            "1",
        ]
    )
    assert_rows_equal(
        result_of("show", store_dir, "mart_funnel"),
        run_sql(odd_shop, warehouse_sql.MART_FUNNEL)[1],
    )


def test_runs_query_by_name(odd_shop, result_of):
    assert_rows_equal(
        result_of("query", "top_countries", odd_shop),
        run_sql(odd_shop, reports_sql.TOP_COUNTRIES)[1],
    )


def test_query_cleans_up_temporary_data(spark, odd_shop, result_of):
    entries_before = set(os.listdir(checkpoint_root(spark)))
    assert (
        result_of("query", "mart_rfm", odd_shop).count()
        and result_of("query", "init_store", odd_shop).count()
    )
    assert set(os.listdir(checkpoint_root(spark))) == entries_before


def test_missing_table_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not hold mart_rfm"):
        main(["train", str(tmp_path / "warehouse"), str(tmp_path / "models")])
