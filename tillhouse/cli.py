"""Command-line interface with one subcommand per job. Subcommand arguments map to the job's parameters by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.quality import source_integrity_audit
from tillhouse.operators.star_schema import dim_products, fact_orders
from tillhouse.plans import (
    dashboard,
    incremental,
    intake,
    refresh,
    scoring,
    setup,
    training,
)
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.queries.index import all_queries
from tillhouse.runtime import discarding_intermediates
from tillhouse.session import build_session
from tillhouse.sources import tables as T
from tillhouse.sources.database import read_database
from tillhouse.sources.readers import FORMAT_OPTIONS, read_files, read_sources
from tillhouse.sources.store import ConcurrentWriteError, MissingTableError, Store
from tillhouse.streaming import carts, marts
from tillhouse.streaming.feeds import StreamConfig
from tillhouse.streaming.intake import stream_event_intake, stream_order_intake

STREAM_JOBS = {
    "event-intake": stream_event_intake,
    "order-intake": stream_order_intake,
    "cart-totals": carts.stream_cart_totals,
    "funnel-counts": marts.stream_funnel_counts,
    "events-per-month": marts.stream_events_per_month,
    "monthly-revenue": marts.stream_monthly_revenue,
    "customer-totals": marts.stream_customer_totals,
}

LOCATION_HELP = {
    "source": "a store, or a folder of exported tables",
    "store": "the store to work on",
    "warehouse": "where the warehouse is kept",
    "models": "where the fitted models are kept",
    "log": "Parquet files of raw requests",
    "event_log": "Parquet files of raw event requests",
    "order_log": "Parquet files of raw checkout requests",
    "load": "Parquet files of new order lines",
    "landing": "the folder in which new Parquet files arrive",
    "progress": "where the stream records how far it has got",
    "folder": "a folder of Parquet exports",
}


@discarding_intermediates()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a subcommand, print its result or write it to `--output`, then clean up intermediate data."""
    options = vars(_parser().parse_args(arguments))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **options)
    except (MissingTableError, ConcurrentWriteError) as error:
        raise SystemExit(f"tillhouse: {error}") from None
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=60)


def _init_store(
    spark: SparkSession, store: str, adopt: str | None, catalog: str | None
) -> None:
    """Create a store's missing tables, and load a starter catalog if it has no products."""
    if adopt:
        setup.register_tables(spark, adopt, store)
    setup.init_store(
        spark, store, read_files(spark, catalog, T.STARTER_CATALOG) if catalog else None
    )


def _audit(spark: SparkSession, source: str) -> DataFrame:
    """Count schema constraint violations in the source tables."""
    return source_integrity_audit(read_sources(spark, source))


def _build_warehouse(
    spark: SparkSession, source: str, warehouse: str, file_format: str
) -> DataFrame:
    """Rebuild the star schema and the marts. The source may also be a JDBC URL."""
    is_database = source.startswith("jdbc:")
    sources = (
        read_database(spark, source)
        if is_database
        else read_sources(spark, source, file_format)
    )
    return load_warehouse(sources, Store(spark, warehouse))


def _merge_order_lines(spark: SparkSession, load: str, source: str, store: str) -> None:
    """Merge new order lines into a stored product mart."""
    sources = read_sources(spark, source)
    lines = read_files(spark, load, T.ORDER_ITEMS)
    orders = fact_orders(sources[T.ORDERS])
    products = dim_products(sources[T.PRODUCTS])
    incremental.merge_order_lines(Store(spark, store), lines, orders, products)


def _score_buyers(spark: SparkSession, models: str, source: str) -> DataFrame:
    """Score every buyer with the saved models."""
    return scoring.score_buyers(
        spark, models, fact_orders(read_sources(spark, source)[T.ORDERS])
    )


def _refresh(
    spark: SparkSession, source: str, warehouse: str, models: str, stop_after: str
) -> DataFrame | None:
    """Rebuild the warehouse, retrain the models and publish the reports, resuming any unfinished run."""
    refresh.full_refresh(spark, source, warehouse, models, stop_after)
    return (
        refresh.refresh_summary(spark, warehouse)
        if stop_after == refresh.STAGES[-1]
        else None
    )


def _run_stream(spark: SparkSession, name: str, landing: str, **feed: object) -> None:
    """Run a streaming job: continuously with --interval, otherwise until all available data is processed."""
    STREAM_JOBS[name](spark, StreamConfig(landing, **feed)).awaitTermination()


def _run_query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a predefined query directly on exported tables."""
    return all_queries()[name](spark, folder)


def _show_table(spark: SparkSession, store: str, table: str | None) -> DataFrame | None:
    """Read a table from a store, warehouse or model location, or list its contents."""
    table_store = Store(spark, store)
    if table is None:
        print("\n".join(table_store.names()))
        return None
    return table_store.read(T.get_table(table))


def _list_unused_folders(spark: SparkSession, store: str) -> None:
    """List the folders referenced only by old versions and aborted runs."""
    print("\n".join(Store(spark, store).unused_folders()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Web shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *locations: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        if names:
            subparser.add_argument(
                "name",
                choices=names,
                metavar="name",
                help=f"one of: {', '.join(names)}",
            )
        for location in locations:
            subparser.add_argument(location, help=LOCATION_HELP[location])
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows of the result to print"
        )
        return subparser

    subparser = add_command("init-store", _init_store, "store")
    subparser.add_argument(
        "--adopt",
        help="a folder of Parquet exports to start from, without copying them",
    )
    subparser.add_argument("--catalog", help="Parquet files of the starter catalog")
    add_command("ingest-events", intake.ingest_events, "log", "store")
    subparser = add_command("ingest-orders", intake.ingest_orders, "log", "store")
    subparser.add_argument(
        "--require-contact",
        action="store_true",
        help="refuse requests with a blank name or email",
    )
    add_command("audit", _audit, "source")
    subparser = add_command("build-warehouse", _build_warehouse, "source", "warehouse")
    subparser.add_argument(
        "--format", dest="file_format", choices=FORMAT_OPTIONS, default="parquet"
    )
    add_command(
        "apply-requests",
        refresh.requests_to_warehouse,
        "event_log",
        "order_log",
        "store",
        "warehouse",
    )
    add_command("merge-lines", _merge_order_lines, "load", "source", "store")
    add_command("train", training.train_all_models, "warehouse", "models")
    add_command("score", _score_buyers, "models", "source")
    subparser = add_command("dashboard", dashboard.refresh_dashboard, "warehouse")
    subparser.add_argument(
        "--years", type=int, nargs="*", help="by default, every year with an order"
    )
    subparser = add_command("refresh", _refresh, "source", "warehouse", "models")
    subparser.add_argument(
        "--stop-after", choices=refresh.STAGES, default=refresh.STAGES[-1]
    )
    subparser = add_command(
        "stream", _run_stream, "landing", "store", "progress", names=list(STREAM_JOBS)
    )
    subparser.add_argument(
        "--interval", help='time between batches, such as "5 minutes"'
    )
    subparser.add_argument("--max-files-per-batch", type=int)
    add_command("query", _run_query, "folder", names=sorted(all_queries()))
    add_command("show", _show_table, "store").add_argument("table", nargs="?")
    add_command("unused", _list_unused_folders, "store")
    return parser
