"""Pipelines that orchestrate the other batch jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.star_schema import filter_years
from tillhouse.plans.dashboard import deliver_reports
from tillhouse.plans.intake import ingest_events, ingest_orders
from tillhouse.plans.training import retrain
from tillhouse.plans.warehouse import build_warehouse, load_warehouse
from tillhouse.reports.insights import HIGH_RISK_THRESHOLD, customer_risk_value
from tillhouse.sources import tables as T
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.readers import read_sources
from tillhouse.sources.store import Store

STAGES = ("warehouse", "models", "reports")
_NEXT_STAGE = "full_refresh.next_stage"
_LOCATIONS = "full_refresh.locations"

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    models: str,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Rebuild the warehouse, retrain the models and publish the reports. Return the stages that ran.

    Each stage checkpoints its progress in the same commit as its tables. After a failure or an early
    `stop_after`, the next run resumes after the last completed stage. It restarts from the first stage if
    the previous refresh completed or the source or model location changed.
    """
    store = Store(spark, warehouse)
    locations = " ".join(
        FileSystem(spark, str(path)).absolute(str(path)) for path in (source, models)
    )
    if store.marks.get(_LOCATIONS) != locations:
        store.marks |= {_LOCATIONS: locations, _NEXT_STAGE: STAGES[0]}
    stage_tasks = {
        "warehouse": lambda: load_warehouse(read_sources(spark, source), store),
        "models": lambda: retrain(store, Store(spark, models)),
        "reports": lambda: deliver_reports(store),
    }
    first = STAGES.index(store.marks.get(_NEXT_STAGE, STAGES[0]))
    last = STAGES.index(stop_after)
    for stage_index in range(first, last + 1):
        log.info("Refreshing the %s", STAGES[stage_index])
        store.marks[_NEXT_STAGE] = STAGES[(stage_index + 1) % len(STAGES)]
        stage_tasks[STAGES[stage_index]]()
    return list(STAGES[first : last + 1])


def refresh_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row of summary metrics from the stored tables, for validating a completed refresh."""
    read = Store(spark, warehouse).read
    churn, ltv = read(T.ML_CHURN), read(T.ML_LTV)
    metrics = {
        "units_sold": read(T.MART_PRODUCT_PERF).agg(sum_or_zero("units_sold")),
        "event_count": read(T.MART_FUNNEL).agg(sum_or_zero("event_count")),
        "scored_customers": customer_risk_value(read(T.ML_SEGMENTS), churn, ltv).agg(
            F.count("*")
        ),
        "recommendations": read(T.ML_RECOMMENDATIONS).agg(F.count("*")),
        "high_risk_customers": churn.agg(
            F.count_if(F.col("churn_probability") > HIGH_RISK_THRESHOLD)
        ),
        "avg_predicted_ltv": ltv.agg(F.avg("predicted_ltv")),
    }
    sales = read(T.MART_MONTHLY_REVENUE).agg(
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("n_orders").alias("total_orders"),
    )
    return sales.withColumns(
        {name: metric.scalar() for name, metric in metrics.items()}
    )


def requests_to_warehouse(
    spark: SparkSession, event_log: str, order_log: str, store: str, warehouse: str
) -> DataFrame:
    """Ingest both request logs into a store and rebuild the warehouse from it. Safe to rerun if interrupted.

    Returns the rebuilt warehouse's orders, revenue and events per month.
    """
    ingest_events(spark, event_log, store)
    ingest_orders(spark, order_log, store)
    build_warehouse(spark, store, warehouse)

    read = Store(spark, warehouse).read
    events_by_month = filter_years(read(T.FACT_EVENTS), None).groupBy("year", "month")
    return (
        read(T.MART_MONTHLY_REVENUE)
        .join(
            events_by_month.agg(F.count("*").alias("event_count")),
            ["year", "month"],
            "full",
        )
        .select(period().alias("period"), "n_orders", "revenue", "event_count")
        .fillna(0)
    )
