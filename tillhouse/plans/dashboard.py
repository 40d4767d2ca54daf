"""Dashboard refresh job. Writes the reports for all five tabs as tables for a BI tool."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.reports import customers, funnel, insights, overview, products
from tillhouse.reports.headlines import headline_texts
from tillhouse.runtime import run_concurrently, discarding_intermediates
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store
from tillhouse.sources.tables import Table

INPUTS = tuple(
    table for table in T.WAREHOUSE_TABLES + T.MODEL_TABLES if table != T.DIM_DATE
)
HEADLINES = Table("report_headlines", "tab string, metric string, metric_value double")
HEADLINE_TEXTS = Table(
    "report_headline_texts", "tab string, metric string, display_text string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition: its dashboard tab, name, build function and input tables."""

    tab: str
    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[Table]

    @property
    def table(self) -> Table:
        return Table(f"report_{self.tab}_{self.name}")


def dashboard_reports(years: Sequence[int]) -> list[Report]:
    """Return all report definitions. The `years` filter applies to the overview and to monthly events."""
    score_tables = [T.ML_SEGMENTS, T.ML_CHURN, T.ML_LTV]

    def bind_years(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        return partial(build, years=years)

    def build_segment_intelligence(*tables: DataFrame) -> DataFrame:
        summary = insights.segment_intelligence(insights.customer_risk_value(*tables))
        return insights.segment_intelligence_table(summary)

    return [
        Report("overview", "years", overview.order_years, [T.FACT_ORDERS]),
        Report("overview", "kpis", bind_years(overview.overview_kpis), [T.FACT_ORDERS]),
        Report(
            "overview",
            "revenue",
            bind_years(overview.monthly_revenue_series),
            [T.MART_MONTHLY_REVENUE],
        ),
        Report(
            "overview",
            "collections",
            bind_years(overview.revenue_by_collection),
            [T.FACT_ORDER_ITEMS],
        ),
        Report(
            "overview",
            "statuses",
            bind_years(overview.orders_by_status),
            [T.FACT_ORDERS],
        ),
        Report(
            "overview",
            "countries",
            bind_years(overview.top_countries),
            [T.FACT_ORDERS, T.DIM_CUSTOMERS],
        ),
        Report("products", "kpis", products.product_kpis, [T.MART_PRODUCT_PERF]),
        Report("products", "ranking", products.product_ranking, [T.MART_PRODUCT_PERF]),
        Report(
            "products",
            "performance",
            products.product_performance_table,
            [T.MART_PRODUCT_PERF],
        ),
        Report(
            "products",
            "pairings",
            products.recommendation_map,
            [T.ML_RECOMMENDATIONS, T.DIM_PRODUCTS],
        ),
        Report("customers", "kpis", customers.customer_kpis, [T.MART_RFM]),
        Report(
            "customers", "rfm_segments", customers.rfm_segment_summary, [T.MART_RFM]
        ),
        Report("customers", "segments", customers.segment_summary, [T.ML_SEGMENTS]),
        Report(
            "customers",
            "segment_table",
            customers.segment_summary_table,
            [T.ML_SEGMENTS],
        ),
        Report(
            "customers",
            "recency_against_spend",
            customers.recency_against_spend,
            [T.MART_RFM],
        ),
        Report("customers", "cohorts", customers.cohort_retention, [T.FACT_ORDERS]),
        Report(
            "customers",
            "new_per_month",
            customers.new_customers_per_month,
            [T.DIM_CUSTOMERS],
        ),
        Report("funnel", "conversion", funnel.funnel_conversion, [T.MART_FUNNEL]),
        Report(
            "funnel",
            "events_per_month",
            bind_years(funnel.events_per_month),
            [T.FACT_EVENTS],
        ),
        Report("ml", "churn_histogram", insights.churn_histogram, [T.ML_CHURN]),
        Report("ml", "high_risk_customers", insights.high_risk_customers, [T.ML_CHURN]),
        Report(
            "ml",
            "ltv_actual_vs_predicted",
            insights.ltv_actual_vs_predicted,
            [T.ML_LTV],
        ),
        Report("ml", "customer_risk_value", insights.customer_risk_value, score_tables),
        Report("ml", "segment_intelligence", build_segment_intelligence, score_tables),
    ]


def refresh_dashboard(
    spark: SparkSession, warehouse: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Overwrite the report tables at `warehouse` and return the headline metrics.

    `years` defaults to every year with an order. Reports with a missing input table are skipped.
    """
    return deliver_reports(Store(spark, warehouse), years)


@discarding_intermediates()
def deliver_reports(warehouse: Store, years: Sequence[int] | None = None) -> DataFrame:
    """Refresh the dashboard in an open store, publishing all reports in one commit. See `refresh_dashboard`."""
    inputs = {table: warehouse.read(table, missing_ok=True) for table in INPUTS}
    if years is None:
        years = overview.year_choices(inputs[T.FACT_ORDERS])

    def refresh_report(report: Report) -> None:
        if all(table in warehouse for table in report.inputs):
            warehouse.replace(
                report.table, report.build(*[inputs[table] for table in report.inputs])
            )
        else:
            log.info("Skipping %s: a table that it needs is missing", report.table.name)
            warehouse.withdraw(report.table)

    display_texts = headline_texts(
        inputs[T.FACT_ORDERS], inputs[T.MART_PRODUCT_PERF], inputs[T.MART_RFM], years
    )
    writes = [
        partial(warehouse.replace, HEADLINES, _build_headlines(inputs, years)),
        partial(warehouse.replace, HEADLINE_TEXTS, display_texts),
        *[partial(refresh_report, report) for report in dashboard_reports(years)],
    ]
    run_concurrently(warehouse.spark, writes)
    warehouse.commit()
    return warehouse.read(HEADLINES)


def _build_headlines(
    inputs: Mapping[Table, DataFrame], years: Sequence[int]
) -> DataFrame:
    """Compute the headline metrics per tab. A metric with no input rows is null rather than 0."""
    sales = inputs[T.MART_PRODUCT_PERF].agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    is_high_risk = (F.col("churn_probability") > insights.HIGH_RISK_THRESHOLD).cast(
        "int"
    )
    tab_metrics = [
        _unpivot_metrics(
            "overview",
            overview.overview_kpis(inputs[T.FACT_ORDERS], years),
            F.col("total_orders") > 0,
        ),
        _unpivot_metrics("products", sales, F.lit(True)),
        _unpivot_metrics(
            "customers",
            customers.customer_kpis(inputs[T.MART_RFM]),
            F.col("total_customers") > 0,
        ),
        _unpivot_metrics(
            "ml",
            inputs[T.ML_CHURN].agg(F.sum(is_high_risk).alias("high_risk_customers")),
            F.lit(True),
        ),
    ]
    return reduce(DataFrame.union, tab_metrics)


def _unpivot_metrics(tab: str, metrics: DataFrame, has_input: Column) -> DataFrame:
    metric_cols = [
        F.when(has_input, F.col(name).cast("double")).alias(name)
        for name in metrics.columns
    ]
    return metrics.select(F.lit(tab).alias("tab"), *metric_cols).unpivot(
        "tab", None, "metric", "metric_value"
    )
