"""Reports for the funnel tab: stage conversion rates and traffic over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period
from tillhouse.functions.labels import stage_title
from tillhouse.functions.numbers import round_ratio
from tillhouse.operators.star_schema import filter_years


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Compute each funnel stage's conversion rate from the first stage and from the previous stage.

    Event types outside the funnel sort last. Rates are percentages of event counts, so they can exceed 100.
    """
    stage_window = Window.orderBy(F.asc_nulls_last("stage_order"), "event_type")
    ranked_stages = funnel.withColumns(
        {
            "sort_order": F.row_number().over(stage_window),
            "top": F.first("event_count").over(stage_window),
            "previous": F.lag("event_count").over(stage_window),
        }
    )

    def percent_of(base_column: str) -> Column:
        return round_ratio(F.col("event_count") * 100, F.col(base_column), 1).cast(
            "double"
        )

    return ranked_stages.select(
        "event_type",
        "sort_order",
        stage_title(F.col("event_type")).alias("stage"),
        "event_count",
        percent_of("top").alias("conversion_from_top"),
        percent_of("previous").alias("step_conversion"),
    )


def events_per_month(
    fact_events: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Count events by month and type for the selected years (all by default). Supports streaming DataFrames."""
    return (
        filter_years(fact_events, years)
        .groupBy("year", "month", "event_type")
        .agg(F.count("*").alias("event_count"))
        .select(period().alias("period"), "event_type", "event_count")
    )
