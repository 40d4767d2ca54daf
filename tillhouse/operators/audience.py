"""Estimate audience sizes with mergeable sketches to avoid shuffling session or customer ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.sessions import session_key
from tillhouse.operators.star_schema import filter_years
from tillhouse.runtime import literal_dataframe

ALL_TIME = "all"


def approx_monthly_audience(
    fact_events: DataFrame, fact_orders: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate distinct sessions, signed-in visitors and buyers per month and for `all` months. Row counts are exact.

    The HyperLogLog sketches have 2 ** `precision` registers; the default has a relative error of about 0.6%.
    """

    def build_sketch(id_col: Column | str, name: str) -> Column:
        return F.hll_sketch_agg(id_col, precision).alias(name)

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)

    events_by_month = filter_years(fact_events, None).groupBy("year", "month")
    orders_by_month = filter_years(fact_orders, None).groupBy("year", "month")
    monthly_sketches = events_by_month.agg(
        F.count("*").alias("event_count"),
        build_sketch(session_key(), "sessions"),
        build_sketch("customer_id", "visitors"),
    ).unionByName(
        orders_by_month.agg(
            F.count("*").alias("n_orders"), build_sketch("customer_id", "buyers")
        ),
        allowMissingColumns=True,
    )
    all_time_placeholder = literal_dataframe(
        fact_events.sparkSession, "period string", [(ALL_TIME,)]
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(period(), F.lit(ALL_TIME)))
        )
        .unionByName(all_time_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            sum_or_zero("event_count").alias("event_count"),
            sum_or_zero("n_orders").alias("n_orders"),
            *map(estimate_distinct, ("sessions", "visitors", "buyers")),
        )
    )
