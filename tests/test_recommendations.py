import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df, run_sql
from tillhouse.operators import similarity
from tillhouse.operators.neighbors import score_candidate_pairs
from tillhouse.operators.pairing import approx_candidate_pairs
from tillhouse.operators.recommendations import (
    approx_product_neighbors,
    product_recommendations,
)
from tillhouse.operators.similarity import (
    ProductSimilarities,
    item_similarity,
    pivot_matrix,
)
from tillhouse.queries import recommendations, recommendations_sql

MATRIX_SCHEMA = "customer_id bigint, product_id bigint, quantity bigint"


def signed_squared_cosines(entries):
    """Return each distinct product pair's signed squared cosine, an exact fraction that sorts like the cosine."""
    vectors = defaultdict(dict)
    for customer_id, product_id, quantity in entries:
        vectors[product_id][customer_id] = quantity

    def dot(a, b):
        return sum(
            quantity * vectors[b].get(customer_id, 0)
            for customer_id, quantity in vectors[a].items()
        )

    squared_norms = {a: dot(a, a) or 1 for a in vectors}
    return {
        (a, b): Fraction(
            dot(a, b) * abs(dot(a, b)), squared_norms[a] * squared_norms[b]
        )
        for a, b in permutations(vectors, 2)
    }


def cosine_from_signed_square(signed_square):
    return math.copysign(math.sqrt(abs(signed_square)), signed_square)


def brute_force_top_k(entries, k=3):
    neighbors = defaultdict(list)
    for (a, b), score in signed_squared_cosines(entries).items():
        neighbors[a].append((-score, b))
    return [
        (a, rank, b, cosine_from_signed_square(-negated_score))
        for a, candidates in neighbors.items()
        for rank, (negated_score, b) in enumerate(sorted(candidates)[:k], 1)
    ]


def random_matrix(seed, large_baskets):
    """Generate small baskets plus a few that span most of the catalog, with many ties, zeros and returns."""
    rng = random.Random(seed)
    basket_sizes = [rng.randint(40, 70) for _ in range(large_baskets)] + [
        rng.randint(1, 3) for _ in range(50)
    ]
    return [
        (customer_id, product_id, rng.choice([1, 1, 1, 1, 2, 3, 0, -1]))
        for customer_id, size in enumerate(basket_sizes)
        for product_id in rng.sample(range(-5, 75), size)
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 8)


def compute_recommendations(spark, entries):
    return product_recommendations(
        ProductSimilarities.of(create_df(spark, MATRIX_SCHEMA, entries))
    )


def test_short_recommendation_lists_are_padded_with_zero_scores(spark):
    entries = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 3, 1), (4, 4, 1)]
    expected = [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, 0.0), (1, 3, 4, 0.0)]
    assert_rows_equal(
        compute_recommendations(spark, entries).filter("product_id = 1"), expected
    )


@pytest.mark.parametrize(
    "entries",
    [
        pytest.param([(1, 1, 1)], id="one product"),
        pytest.param([(1, 1, 1), (1, 2, -1)], id="only a negative score"),
        pytest.param(
            [(1, 99, -1), *[(1, n, 1) for n in range(45)], (2, 50, 1), (3, 60, 0)],
            id="zeros far back",
        ),
        pytest.param(
            [(c, n, n * c) for c in (1, 2, 3) for n in range(1, 30)],
            id="all scores equal",
        ),
    ],
)
def test_edge_cases_match_brute_force(spark, small_tiles, entries):
    assert_rows_equal(
        compute_recommendations(spark, entries), brute_force_top_k(entries)
    )


@pytest.mark.parametrize("large_baskets", [0, 1, 3, 5])
def test_recommendations_match_brute_force(spark, small_tiles, large_baskets):
    entries = random_matrix(large_baskets, large_baskets)
    assert_rows_equal(
        compute_recommendations(spark, entries), brute_force_top_k(entries)
    )


def test_full_catalog_basket_avoids_pair_explosion(spark):
    full_catalog_df = spark.range(20_000).selectExpr(
        "0L AS customer_id", "id AS product_id", "1 + id % 7 AS quantity"
    )
    similarities = ProductSimilarities.of(full_catalog_df)
    assert score_candidate_pairs(similarities, 3).count() <= 10 * 20_000
    recommendations_df = product_recommendations(similarities)
    assert recommendations_df.count() == 60_000
    assert_rows_equal(
        recommendations_df.filter("product_id = 1"),
        [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)],
    )


def make_full_catalog_entries():
    rng = random.Random(1)
    return [
        (customer_id, product_id, rng.randint(1, 20))
        for customer_id in range(4)
        for product_id in range(2000)
    ]


def make_dealer_entries(num_dealers, basket_size, catalog_size):
    """Generate entries where each dealer buys a random half of several 20-item product lines."""
    rng = random.Random(2)
    return [
        (dealer_id, 20 * product_line + offset, rng.randint(1, 5))
        for dealer_id in range(num_dealers)
        for product_line in rng.sample(range(catalog_size // 20), basket_size // 10)
        for offset in rng.sample(range(20), 10)
    ]


def compute_cosine_matrix(entries):
    customer_ids, product_ids, quantities = np.array(entries).T
    vectors = np.zeros((product_ids.max() + 1, customer_ids.max() + 1))
    vectors[product_ids, customer_ids] = quantities
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors @ vectors.T * (1 - np.eye(len(vectors)))


@pytest.mark.parametrize(
    "entries, share",
    [(make_full_catalog_entries(), 0.1), (make_dealer_entries(100, 300, 4000), 0.25)],
    ids=["showrooms", "dealers"],
)
def test_prunes_candidate_pairs_for_overlapping_large_baskets(spark, entries, share):
    scored_pairs = score_candidate_pairs(
        ProductSimilarities.of(create_df(spark, MATRIX_SCHEMA, entries)), 3
    ).toArrow()
    left_ids, right_ids, scores = map(np.asarray, scored_pairs.columns)
    expected = compute_cosine_matrix(entries)
    assert len(scores) <= share * len(expected) ** 2 / 2
    actual = np.zeros_like(expected)
    actual[left_ids, right_ids] = actual[right_ids, left_ids] = scores
    assert np.allclose(np.sort(actual)[:, -3:], np.sort(expected)[:, -3:], rtol=1e-12)


def test_approx_neighbors_prune_candidate_pairs_for_many_medium_baskets(spark):
    entries = make_dealer_entries(300, 100, 3000)
    similarities = ProductSimilarities.of(create_df(spark, MATRIX_SCHEMA, entries))
    exact_scores = compute_cosine_matrix(entries)
    approx_neighbors = approx_product_neighbors(similarities).collect()
    candidate_count = (
        approx_candidate_pairs(similarities.weighted(similarities.entries), reach=4)
        .distinct()
        .count()
    )
    assert (
        sum(row.similarity_score for row in approx_neighbors)
        >= 0.9 * np.sort(exact_scores)[:, -3:].sum()
    )
    assert (
        len({row.product_id for row in approx_neighbors})
        >= 0.9 * exact_scores.any(axis=1).sum()
    )
    assert candidate_count <= 0.25 * np.count_nonzero(exact_scores) / 2


def test_pair_scoring_avoids_join_fan_out_on_buyers(spark, monkeypatch):
    rng = random.Random(3)
    entries = [
        (customer_id, product_id, rng.randint(1, 3))
        for customer_id in range(3000)
        for product_id in rng.sample(range(40), 2)
    ]
    entries += [(3000, product_id, 1) for product_id in range(20, 200)]
    matrix_df = create_df(spark, MATRIX_SCHEMA, entries)
    joined_dfs = []
    original_join = type(matrix_df).join
    pairs = [(a, b) for b in range(40) for a in range(b)]

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(matrix_df), "join", record_join)
    scores_df = ProductSimilarities.of(matrix_df).scores(
        create_df(spark, "product_id bigint, other_product_id bigint", pairs)
    )
    exact_scores = compute_cosine_matrix(entries)
    assert_rows_equal(scores_df, [(*pair, float(exact_scores[pair])) for pair in pairs])
    assert max(df.count() for df in joined_dfs) <= 2 * len(entries)


def test_tiled_baskets_produce_all_pairs(spark, small_tiles):
    entries = random_matrix(7, large_baskets=4)
    buyers_by_product = defaultdict(set)
    for customer_id, product_id, quantity in entries:
        buyers_by_product[product_id] |= {customer_id} if quantity else set()
    scores = {
        pair: cosine_from_signed_square(score)
        for pair, score in signed_squared_cosines(entries).items()
        if pair[0] < pair[1]
    }
    matrix_df = create_df(spark, MATRIX_SCHEMA, entries)
    expected = [
        (a, b, len(buyers_by_product[a] & buyers_by_product[b]), score)
        for (a, b), score in scores.items()
        if score
    ]
    assert_rows_equal(item_similarity(matrix_df), expected)

    pairs_df = create_df(
        spark, "other_product_id bigint, product_id bigint", list(scores)
    )
    assert_rows_equal(
        ProductSimilarities.of(matrix_df).scores(pairs_df),
        [(*pair, s) for pair, s in scores.items()],
    )


@pytest.mark.parametrize("tile_size", [1, 3, 128])
def test_null_keys_are_not_paired_and_duplicate_entries_are_counted(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(similarity, "TILE_SIZE", tile_size)
    entries = [(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, None, 5), (1, 3, 0), (1, 4, None)]
    entries += [(2, 1, 1), (2, 2, 1), (None, 1, 1), (None, 2, 2)]
    assert_rows_equal(
        item_similarity(create_df(spark, MATRIX_SCHEMA, entries)), [(1, 2, 3, 5 / 6)]
    )


def test_approx_neighbors_have_exact_scores_and_match_brute_force_with_large_reach(
    spark,
):
    entries = random_matrix(8, large_baskets=3)
    similarities = ProductSimilarities.of(create_df(spark, MATRIX_SCHEMA, entries))
    scores = signed_squared_cosines(entries)
    exact_neighbors = [row for row in brute_force_top_k(entries) if row[3] > 0]
    approx_neighbors = approx_product_neighbors(similarities).collect()
    assert_rows_equal(
        approx_neighbors,
        [
            (a, rank, b, cosine_from_signed_square(scores[a, b]))
            for a, rank, b, _ in approx_neighbors
        ],
    )
    assert {row[:2] for row in approx_neighbors} <= {row[:2] for row in exact_neighbors}
    assert sum(row[3] for row in approx_neighbors) >= 0.9 * sum(
        row[3] for row in exact_neighbors
    )
    assert_rows_equal(approx_product_neighbors(similarities, reach=70), exact_neighbors)


def test_approx_neighbors_are_close_to_reference_sql(spark, any_shop):
    exact_neighbors = [
        row
        for row in run_sql(any_shop, recommendations_sql.PRODUCT_RECOMMENDATIONS)[1]
        if row[3] > 0
    ]
    approx_neighbors = recommendations.approx_product_neighbors(
        spark, any_shop
    ).collect()
    assert len({row[0] for row in approx_neighbors}) >= 0.9 * len(
        {row[0] for row in exact_neighbors}
    )
    assert sum(row[3] for row in approx_neighbors) >= 0.9 * sum(
        row[3] for row in exact_neighbors
    )


def test_pivot_matrix_fills_missing_values_with_zero(spark):
    matrix_df = create_df(spark, MATRIX_SCHEMA, [(1, 7, 2), (2, 8, -1), (3, 9, 1)])
    assert_rows_equal(
        pivot_matrix(matrix_df, [7, 8]), [(1, 2, 0), (2, 0, -1), (3, 0, 0)]
    )
