"""Candidate pair generation that avoids scoring every pair of products in a basket.

Both strategies take entries from `ProductSimilarities.weighted`. A product's weights form a unit vector, and a
pair's score is the dot product of the two vectors over their shared customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow, top_per_group
from tillhouse.operators.similarity import PAIR, canonicalize_pairs
from tillhouse.runtime import materialize, materialize_with_metrics

_CUSTOMER_CLASSES = 3
_SIGN_BITS = 48
_GRID_STEPS = 24

# Floating-point tolerance, needed because bounds and scores are computed differently.
_ROUNDING = 1e-9


def approx_candidate_pairs(entries: DataFrame, reach: int) -> DataFrame:
    """Return at most 2 * `reach` candidate pairs per entry, covering most products' nearest neighbors.

    Within a basket, each product is paired with the `reach` highest-weight products, whose scores this customer
    contributes most to, and with the next `reach` products in a locality-sensitive order. That order clusters
    products with other shared customers: it sorts by a weighted MinHash over a different customer hash bucket,
    then by the signs of random projections (SimHash).
    """
    weight = F.col("weight")
    customer_hash = F.xxhash64("customer_id")
    bucket = F.pmod(F.hash("customer_id"), F.lit(_CUSTOMER_CLASSES))
    exp_variate = -F.log((F.shiftrightunsigned(customer_hash, 11) + 1) / 2**53) / (
        weight * weight
    )
    minhashes = [
        F.min_by("customer_id", F.when(bucket == n, exp_variate))
        for n in range(_CUSTOMER_CLASSES)
    ]
    # Integer-valued terms keep the signs independent of summation order.
    terms = [
        F.col("quantity") * F.shiftright(F.hash("customer_id", F.lit(bit)), 20)
        for bit in range(_SIGN_BITS)
    ]
    sign_bits = F.concat(
        *[(F.sum(term) > 0).cast("int").cast("string") for term in terms]
    )
    sketches = entries.groupBy("product_id").agg(
        F.array(*minhashes).alias("champions"),
        F.conv(sign_bits, 2, 10).cast("bigint").alias("signs"),
    )
    minhash = F.hash(F.col("champions")[(bucket + 1) % _CUSTOMER_CLASSES]).alias(
        "champion"
    )
    rotation = F.pmod(customer_hash, F.lit(_SIGN_BITS)).cast("int")
    rotated = F.call_function("shiftleft", F.col("signs"), 63 - rotation).bitwiseOR(
        F.call_function("shiftright", F.col("signs"), rotation + 1)
    )
    keyed = lookup_join(entries, sketches, "product_id").select(
        "customer_id", "product_id", minhash, rotated.alias("signs")
    )
    keyed, metrics = materialize_with_metrics(keyed)
    window = RangePartitionedWindow(
        keyed, ["champion", "signs", "product_id"], ["customer_id"], metrics["rows"]
    )
    ranked = materialize(
        window.row_numbers("place").select("customer_id", "product_id", "place")
    )
    shifted = ranked.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, F.col("place") + reach))
    )
    nearby_pairs = shifted.join(
        ranked.withColumnRenamed(*PAIR), ["customer_id", "place"]
    )
    top_entries = top_per_group(entries, ["customer_id"], "weight", "product_id", reach)
    top_pairs = lookup_join(
        ranked,
        top_entries.select("customer_id", F.col(PAIR[0]).alias(PAIR[1])),
        "customer_id",
    )
    return canonicalize_pairs(nearby_pairs).union(canonicalize_pairs(top_pairs))


def exact_candidate_pairs(
    entries: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Return every pair that could be in a product's top `k` and shares no customer outside `entries`.

    `thresholds` holds a lower bound (`floor`) on each product's k-th best score. A product without one is not
    pruned by score.

    Customers have a fixed order. If c is a pair's first shared customer, its score is at most the product of its
    weights at c plus the product of its suffix norms (`rest`), the norms of its weights after c. Each basket's
    products are bucketed into grid cells by weight and suffix norm, and a product is joined only to the cells
    whose upper bound meets its threshold.
    """
    points = _with_suffixes(entries)
    # Without returns, a product dominates any other with the same suffix and an equal or lower weight.
    without_returns = points.filter(~F.col("has_returns"))
    dominant = top_per_group(
        without_returns, ["customer_id", "rest_id"], "weight", "product_id", k + 1
    )
    ranked = points.join(
        dominant.select("customer_id", "product_id", "rank"),
        ["customer_id", "product_id"],
        "left",
    )
    is_dominated = (F.col("rank").isNull() & ~F.col("has_returns")).alias("is_outdone")
    grid_coords = [
        F.floor(F.col(name) * _GRID_STEPS).alias(name) for name in ("weight", "rest")
    ]
    points = materialize(
        ranked.withColumn("cell", F.struct(is_dominated, *grid_coords)).drop(
            "rank", "rest_id"
        )
    )

    cells = points.groupBy("customer_id", "cell").agg(
        F.min("weight").alias("lightest"),
        F.max("weight").alias("heaviest"),
        F.max("rest").alias("most_rest"),
    )
    weight = F.col("weight")
    threshold = F.coalesce(F.col("floor") - _ROUNDING, F.lit(-2.0))
    max_score = F.greatest(
        weight * F.col("lightest"), weight * F.col("heaviest")
    ) + F.col("rest") * F.col("most_rest")
    probes = lookup_join(
        lookup_join(points.drop("cell"), thresholds, "product_id", "left"),
        cells,
        "customer_id",
    ).filter(
        (max_score >= threshold) & (F.col("has_returns") | ~F.col("cell.is_outdone"))
    )
    join_keys = ["customer_id", "cell"]
    others = points.withColumnsRenamed(
        {name: f"other_{name}" for name in points.columns if name not in join_keys}
    )
    return canonicalize_pairs(
        lookup_join(probes, others, join_keys).filter(_score_upper_bound() >= threshold)
    )


def _with_suffixes(entries: DataFrame) -> DataFrame:
    """Add the suffix norm (`rest`), suffix hash (`rest_id`) and the next entry's customer, weight and suffix norm."""
    square = F.col("quantity") * F.col("quantity")
    fingerprint = F.xxhash64(
        "customer_id", F.signum("quantity") * square / F.col("norm2")
    ).cast("decimal(20,0)")
    # Customers are ordered by descending id, so a running sum over ascending ids covers an entry and its suffix.
    cumulative = RangePartitionedWindow(entries, ["customer_id"], ["product_id"]).sums(
        running={"place": F.lit(1), "squares": square, "fingerprints": fingerprint}
    )
    suffix_norm = F.sqrt((F.col("squares") - square) / F.col("norm2")).alias("rest")
    suffix_hash = (F.col("fingerprints") - fingerprint).alias("rest_id")
    points = materialize(
        cumulative.select(
            "customer_id",
            "product_id",
            "has_returns",
            "place",
            "weight",
            suffix_norm,
            suffix_hash,
        )
    )
    next_cols = [
        F.col(name).alias(f"next_{name}") for name in ("customer_id", "weight", "rest")
    ]
    next_points = points.select(
        "product_id", (F.col("place") + 1).alias("place"), *next_cols
    )
    return points.join(next_points, ["product_id", "place"], "left").drop("place")


def _score_upper_bound() -> Column:
    """Return a score upper bound for two entries of a basket, looking one customer ahead in both suffixes."""

    def multiply(left_col: str, right_col: str) -> Column:
        return F.col(left_col) * F.col(f"other_{right_col}")

    next_id = F.col("next_customer_id")
    other_next_id = F.col("other_next_customer_id")
    suffix_bound = (
        F.when(
            next_id == other_next_id,
            multiply("next_weight", "next_weight") + multiply("next_rest", "next_rest"),
        )
        .when(next_id > other_next_id, multiply("next_rest", "rest"))
        .when(next_id < other_next_id, multiply("rest", "next_rest"))
    )
    return multiply("weight", "weight") + F.zeroifnull(suffix_bound)
