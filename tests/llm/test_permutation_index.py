import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import read_corpus_rows
from tillhouse.llm.permutation_index import (
    PermutationIndex,
    _footrule_distances,
    _build_inverted_files,
    _compute_prefixes,
)
from tillhouse.llm.queries import nearest_embeddings


def rank_by_brute_force(folder):
    """For each query, return all other valid vectors as (vec_id, score), sorted by descending inner product."""
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in read_corpus_rows(folder, "embeddings")
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    return {
        query_id: sorted(
            (
                (vec_id, sum(a * b for a, b in zip(valid_vectors[query_id], vector)))
                for vec_id, vector in valid_vectors.items()
                if vec_id != query_id
            ),
            key=lambda pair: (-pair[1], pair[0]),
        )
        for query_id in valid_vectors
        if query_id % 20 == 0
    }


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def test_search_returns_exact_scores_with_high_recall(spark, sample_corpus):
    ground_truth = rank_by_brute_force(sample_corpus)
    rows = sorted(nearest_embeddings(spark, sample_corpus).collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in sorted(ground_truth) for rank in range(1, 21)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.score for row in rows] == pytest.approx(
        [dict(ground_truth[row.query_id])[row.vec_id] for row in rows], abs=1e-12
    )
    assert (
        np.mean([row.vec_id in dict(ground_truth[row.query_id][:20]) for row in rows])
        >= 0.9
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(
    spark, request, corpus
):
    folder = request.getfixturevalue(corpus)
    ground_truth = rank_by_brute_force(folder)
    expected = [
        (query_id, rank, vec_id)
        for query_id in sorted(ground_truth)
        for rank, (vec_id, _) in enumerate(ground_truth[query_id][:20], 1)
    ]
    assert (
        sorted(row[:3] for row in nearest_embeddings(spark, folder).collect())
        == expected
    )


@pytest.mark.parametrize("lengths_vary", [False, True])
def test_recall_when_scoring_five_percent_of_full_shards(spark, lengths_vary):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(16_000, 64)) + 0.5 * lengths_vary
    vectors *= rng.lognormal(0, 0.3 * lengths_vary, (16_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings = create_embeddings_df(spark, vectors)
    index = PermutationIndex.build(embeddings)
    queries = embeddings.filter("vec_id < 60")
    scores = vectors[:60] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores, axis=1)[:, :20]
    recall = np.mean(
        [
            row.vec_id in ground_truth[row.query_id]
            for row in index.search(queries).collect()
        ]
    )
    assert recall >= 0.9 and index.recall(queries) == pytest.approx(recall)


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    embeddings = create_embeddings_df(
        spark, np.array([[1.0, 0.0], [-1.0, 0.0], [2.0, 1.0]])
    )
    neighbours = PermutationIndex.build(embeddings, vectors_per_shard=1).search(
        embeddings, queries_per_block=1
    )
    assert sorted(map(tuple, neighbours.filter("query_id = 0").collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, -1.0),
    ]


def test_inverted_file_distances_match_spearman_footrule():
    rng = np.random.default_rng(5)
    pivots = rng.normal(size=(12, 3))
    vectors = rng.normal(size=(30, 3))
    positions = np.minimum(np.argsort(np.argsort(-vectors @ pivots.T)), 5)
    expected = np.abs(positions[:4, None] - positions).sum(axis=2)
    assert (
        [
            *_footrule_distances(
                _compute_prefixes(vectors[:4], pivots, 5),
                _build_inverted_files(vectors, pivots, 5),
            )
        ]
        == expected
    ).all()
