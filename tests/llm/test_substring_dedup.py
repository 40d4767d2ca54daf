import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, collect_by_id, read_values_by_id
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.queries import repeated_substrings
from tillhouse.llm.substring_dedup import dedup_substrings
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.llm.tables import read_corpus_table


def test_substring_dedup_matches_brute_force(spark, any_corpus):
    texts = read_values_by_id(any_corpus)
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (spans, deduped_bytes) in brute_force.find_repeated_bytes(
            texts, 100
        ).items()
    }
    assert (
        collect_by_id(
            repeated_substrings(spark, any_corpus),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_merge_finds_duplicates_across_shards(spark, odd_corpus):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    result = dedup_substrings(
        docs, min_bytes=40, bytes_per_shard=30_000, pieces_per_part=1
    )
    assert collect_by_id(result, "spans", "kept") == brute_force.find_repeated_bytes(
        read_values_by_id(odd_corpus), 40
    )


@pytest.mark.parametrize("min_bytes", [1, 11, 33])
def test_deduplicates_highly_repetitive_text(spark, min_bytes):
    rng = random.Random(9)
    fragments = ["a", "b", "\x00", "ab" * 9, "a" * 20]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        for doc_id in range(60)
    }
    result = dedup_substrings(
        create_documents_df(spark, texts),
        min_bytes,
        bytes_per_shard=5000,
        pieces_per_part=8,
    )
    assert collect_by_id(result, "spans", "kept") == brute_force.find_repeated_bytes(
        texts, min_bytes
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9]), min_size=1).map(
            b"".join
        ),
        min_size=1,
    ),
    st.integers(1, 40),
)
def test_suffix_array_order_and_lcp_match_brute_force(strings, length):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffix_array = SuffixArray(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets([len(string) for string in strings]),
    )
    assert suffix_array.order.tolist() == order
    sorted_prefixes = [suffixes[position][:length] for position in order]
    expected = [
        len(commonprefix(pair)) * (len(pair[1]) == length)
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes)
    ]
    assert suffix_array.common_prefixes(length)[order].tolist() == expected
