"""Find each product's nearest neighbors without generating all product pairs in large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.pairing import approx_candidate_pairs, exact_candidate_pairs
from tillhouse.operators.similarity import (
    PAIR,
    ProductSimilarities,
    symmetrize_pairs,
    cosine_similarity,
    large_baskets,
    aggregate_pairs,
    join_pair_products,
)
from tillhouse.runtime import materialize, materialize_with_metrics


def nearest_neighbors(similarities: ProductSimilarities, k: int) -> DataFrame:
    """Return each product's exact top `k` neighbors, lower id first on ties. Zero and negative scores are eligible."""
    scored_pairs = symmetrize_pairs(score_candidate_pairs(similarities, k))
    return materialize(
        _top_k_neighbors(
            scored_pairs.unionByName(
                _zero_score_pairs(similarities.products, scored_pairs, k)
            ),
            k,
        )
    )


def approx_nearest_neighbors(
    similarities: ProductSimilarities, k: int, search_width: int
) -> DataFrame:
    """Return up to `k` approximate neighbors with exact, positive scores. The candidate count is linear in sales."""
    scored_pairs = similarities.scores(
        approx_candidate_pairs(
            similarities.weighted(similarities.entries), search_width
        )
    )
    return _top_k_neighbors(
        symmetrize_pairs(scored_pairs.filter("similarity_score > 0")), k
    )


def score_candidate_pairs(similarities: ProductSimilarities, k: int) -> DataFrame:
    """Return distinct scored pairs that include each product's top `k`, or else all of its non-zero scores.

    Small baskets contribute all their pairs, a bounded number per entry. For large baskets, approximate candidates
    give a lower bound on each product's k-th score, and only pairs that could reach that bound are added.
    """
    entries = similarities.entries
    if large_baskets(entries).isEmpty():
        pairs = join_pair_products(aggregate_pairs(entries), similarities.products)
        return materialize(pairs.select(*PAIR, cosine_similarity(F.col("dot"))))
    baskets = similarities.by_basket_size()
    large_entries = materialize(similarities.weighted(baskets.large_entries))
    initial_scores = materialize(
        baskets.scores(
            baskets.small_dots.select(*PAIR).union(
                approx_candidate_pairs(large_entries, k + 1)
            )
        )
    )
    kth_neighbors = _top_k_neighbors(symmetrize_pairs(initial_scores), k).filter(
        (F.col("rank") == k) & (F.col("similarity_score") > 0)
    )
    lower_bounds = kth_neighbors.select(
        "product_id", F.col("similarity_score").alias("floor")
    )
    additional_pairs = (
        exact_candidate_pairs(large_entries, lower_bounds, k)
        .distinct()
        .join(initial_scores, PAIR, "left_anti")
    )
    return initial_scores.union(materialize(baskets.scores(additional_pairs)))


def _zero_score_pairs(
    products: DataFrame, scored_pairs: DataFrame, k: int
) -> DataFrame:
    """Return zero-score padding for products with under `k` positive scores: the lowest ids with no shared customer."""
    neighbor_counts = scored_pairs.groupBy("product_id").agg(
        F.count("*").alias("partners"),
        F.count_if(F.col("similarity_score") > 0).alias("positive"),
    )
    products_to_pad = products.join(neighbor_counts, "product_id", "left").filter(
        F.zeroifnull("positive") < k
    )
    products_to_pad, metrics = materialize_with_metrics(
        products_to_pad.select(
            "product_id", (F.zeroifnull("partners") + k + 1).alias("depth")
        ),
        depth=F.max("depth"),
    )
    candidate_ids = products.select(
        F.col("product_id").alias(PAIR[1]), F.lit(0.0).alias("similarity_score")
    )
    lowest_ids = top_per_group(
        candidate_ids, [], "similarity_score", PAIR[1], metrics["depth"] or 1, "place"
    )
    positions = products_to_pad.select(
        "product_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place")
    )
    candidate_pairs = lookup_join(positions, lowest_ids, "place").filter(
        "product_id != other_product_id"
    )
    return candidate_pairs.drop("place").join(
        lookup_join(scored_pairs, products_to_pad, "product_id", "left_semi"),
        PAIR,
        "left_anti",
    )


def _top_k_neighbors(scored_pairs: DataFrame, k: int) -> DataFrame:
    top_pairs = top_per_group(
        scored_pairs, ["product_id"], "similarity_score", PAIR[1], k
    )
    return top_pairs.select(
        "product_id",
        "rank",
        F.col(PAIR[1]).alias("recommended_product_id"),
        "similarity_score",
    )
