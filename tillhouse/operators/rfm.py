"""Recency, frequency and monetary (RFM) quintile scores for every customer with an order.

Scoring needs only the four quintile boundary keys, not a full ranking. The boundaries are computed
first and scoring is then a plain projection, which avoids a global sort of the customers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import elapsed_days
from tillhouse.functions.labels import rfm_segment
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.once import with_pushdown_barrier
from tillhouse.operators.ordering import is_after, keys_at_positions
from tillhouse.runtime import run_concurrently, materialize_with_metrics

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
QUINTILES = 5


def rfm_base(fact_orders: DataFrame) -> DataFrame:
    """Return the unscored RFM measures for each customer.

    Recency is the number of full days before the latest order overall, so it does not depend on the
    current date. It is null for a customer without a dated order.
    """
    latest_order_at = fact_orders.agg(F.max("created_at")).scalar()
    return _select_rfm_measures(_aggregate_by_customer(fact_orders), latest_order_at)


def mart_rfm(fact_orders: DataFrame) -> DataFrame:
    """Return `rfm_base` with exact scores from 1 to 5, their sum and the resulting segment.

    Equal recencies share a score. Ties in frequency or monetary value are broken by customer id, so those
    quintiles are equally sized even though most customers order once.
    """
    rfm, counts = _materialize_rfm_with_counts(fact_orders)

    def compute_quintile(measure: str) -> Column:
        sort_key = [measure, "customer_id"]
        positions = _quintile_ends(counts[measure])
        boundaries = keys_at_positions(
            rfm.dropna(subset=measure), sort_key, positions, counts[measure]
        )
        comparison_key = sort_key[:1] if measure == "recency" else sort_key
        return _quintile_score(
            [is_after(comparison_key, boundaries[position]) for position in positions]
        )

    return _with_rfm_scores(
        rfm,
        run_concurrently(
            rfm.sparkSession, [partial(compute_quintile, m) for m in MEASURES]
        ),
    )


def approx_rfm_scores(fact_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate `mart_rfm` by estimating the quintile boundaries in a single pass.

    The relative rank error is at most 1 / `accuracy`. Equal values share a score in all three measures.
    """
    rfm, counts = _materialize_rfm_with_counts(fact_orders)

    def estimate_boundaries(measure: str) -> Column:
        customer_count = max(counts[measure], 1)
        percentiles = [
            (position - 0.5) / customer_count
            for position in _quintile_ends(customer_count)
        ]
        return F.percentile_approx(
            F.col(measure).cast("double"), percentiles, accuracy
        ).alias(measure)

    boundaries = rfm.agg(*map(estimate_boundaries, MEASURES)).first()
    boundary_checks = [
        [F.col(m).cast("double") > boundary for boundary in boundaries[m] or []]
        for m in MEASURES
    ]
    return _with_rfm_scores(
        rfm, [_quintile_score(checks) for checks in boundary_checks]
    )


def _aggregate_by_customer(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count("*").alias("frequency"),
        sum_or_zero("total_chf").alias("monetary"),
    )


def _select_rfm_measures(per_customer: DataFrame, latest_order_at: Column) -> DataFrame:
    recency = elapsed_days(F.col("last_order_at"), latest_order_at).alias("recency")
    return per_customer.select("customer_id", recency, "frequency", "monetary")


def _materialize_rfm_with_counts(
    fact_orders: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    """Compute `rfm_base` once and return it with the non-null count of each measure."""
    per_customer, metrics = materialize_with_metrics(
        _aggregate_by_customer(fact_orders),
        dated=F.count("last_order_at"),
        newest=F.max("last_order_at").cast("string"),
    )
    counts = {
        "recency": metrics["dated"],
        "frequency": metrics["rows"],
        "monetary": metrics["rows"],
    }
    return (
        _select_rfm_measures(
            per_customer, F.lit(metrics["newest"]).cast("timestamp_ntz")
        ),
        counts,
    )


def _quintile_ends(count: int) -> list[int]:
    """Return the last position of each of the first four quintiles, using right-closed bins with interpolated edges.

    `ntile` would differ whenever `count` modulo 5 is 2, 3 or 4.
    """
    return [
        quintile * (count - 1) // QUINTILES + 1
        for quintile in range(1, QUINTILES)
        if count
    ]


def _quintile_score(exceeds_boundaries: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in exceeds_boundaries), F.lit(1))


def _with_rfm_scores(rfm: DataFrame, quintiles: Sequence[Column]) -> DataFrame:
    recency, frequency, monetary = quintiles
    scores = [
        F.when(F.col("recency").isNotNull(), QUINTILES + 1 - recency),
        frequency,
        monetary,
    ]
    return (
        rfm.select(
            "*",
            with_pushdown_barrier(
                *[score.alias(name) for name, score in zip(SCORES, scores)]
            ),
        )
        .withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score"))
        .withColumn("segment", rfm_segment(F.col("rfm_score")))
    )
