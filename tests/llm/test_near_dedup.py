import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_values_by_id
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import Workspace
from tillhouse.llm.minhash import HammingIndex
from tillhouse.llm.near_dedup import (
    _find_cell_pairs,
    _build_tiles,
    find_near_duplicates,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.tables import read_corpus_table


def test_near_duplicate_groups_match_brute_force(spark, any_corpus):
    texts = read_values_by_id(any_corpus)
    groups = brute_force.find_near_duplicate_groups(texts, 4)
    expected = {
        doc_id: (
            len(brute_force.build_shingles(text, 4)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            near_duplicate_groups(spark, any_corpus),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )


def test_splitting_groups_into_many_cells_preserves_components(spark, odd_corpus):
    result = find_near_duplicates(
        read_corpus_table(spark, odd_corpus, "documents"),
        threshold=0.85,
        shingles_per_cell=2000,
    )
    assert collect_by_id(
        result, "component_id"
    ) == brute_force.find_near_duplicate_groups(
        read_values_by_id(odd_corpus), 5, Fraction(17, 20)
    )


def test_cells_of_large_resolved_group_pair_only_with_external_cells(spark):
    resolved_cells = [(5, True, part) for part in range(1000)]
    unresolved_cell = (5, False, 0)
    other_group_cell = (9, True, 0)
    schema = "cell struct<hub: bigint, settled: boolean, part: bigint>, signature array<smallint>"
    cells = spark.createDataFrame(
        [
            (cell, [1, 2])
            for cell in (*resolved_cells, unresolved_cell, other_group_cell)
        ],
        schema,
    )
    with Workspace(spark) as workspace:
        cell_pairs = _find_cell_pairs(
            cells, HammingIndex(size=2, chunks=1, max_distance=0), workspace
        )
        assert cell_pairs.count() == 2 * 1002
        tiles = [row.tile for row in _build_tiles(cell_pairs).collect()]
    expected = [
        (unresolved_cell, cell)
        for cell in (unresolved_cell, *resolved_cells, other_group_cell)
    ] + [(cell, other_group_cell) for cell in resolved_cells]
    assert sorted(tiles) == expected


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(size=32, bits=8, chunks=4, max_distance=11)]
)
def test_signatures_within_max_distance_share_a_key(spark, index):
    """Mismatches are spread evenly across chunks (the worst case), so at max_distance + 1 no key is shared."""
    rng = np.random.default_rng(1)
    chunk_size = index.size // index.chunks
    signatures = [rng.integers(100, size=index.size)]
    for distance in [index.max_distance] * 20 + [index.max_distance + 1]:
        positions = np.array(
            [
                chunk * chunk_size + rng.permutation(chunk_size)
                for chunk in rng.permutation(index.chunks)
            ]
        )
        signatures.append(
            signatures[0]
            + np.isin(np.arange(index.size), positions.T.ravel()[:distance])
        )
    signatures_df = spark.createDataFrame(
        list(enumerate(np.array(signatures).tolist())),
        "id int, signature array<smallint>",
    )
    keys = index.keys(signatures_df, "id").collect()
    base_keys = {row.key for row in keys if row.id == 0}
    assert {row.id for row in keys if row.key in base_keys} == set(range(21))
    assert index.share_a_key(signatures[0], np.array(signatures).T).tolist() == [
        True
    ] * 21 + [False]


def test_hamming_index_rejects_incompatible_size_and_chunks():
    with pytest.raises(ValueError):
        HammingIndex(size=100, chunks=16)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 500),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_id(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        "component",
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
