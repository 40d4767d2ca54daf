import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_by_id,
    read_corpus_rows,
    read_values_by_id,
)
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.queries import deduplicated_lines


@pytest.mark.parametrize("corpus", ["small_shop", "odd_corpus", "empty_corpus"])
def test_line_dedup_matches_brute_force(spark, request, executed_plans, corpus):
    folder = request.getfixturevalue(corpus)
    texts = read_values_by_id(folder)
    expected = {
        doc_id: (
            "\n".join(lines),
            texts[doc_id].count("\n") + 1,
            texts[doc_id].count("\n") + 1 - len(lines),
        )
        for doc_id, lines in brute_force.remove_repeated_lines(texts).items()
    }
    expected |= {
        doc_id: (None, 0, 0)
        for doc_id, text in read_corpus_rows(folder, "documents")
        if text is None and doc_id is not None
    }
    assert (
        collect_by_id(deduplicated_lines(spark, folder), "text", "n_lines", "n_removed")
        == expected
    )
    assert executed_plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(executed_plans)
    )
    assert not re.search(
        r"\[id=#\d+\] AS levels", "".join(executed_plans)
    ), "every row carries the rarity table"


@pytest.mark.parametrize("threshold, lines_per_bucket", [("0.8", 4096), ("0.6", 8)])
def test_candidate_filters_have_no_false_negatives_with_small_vocabulary(
    spark, threshold, lines_per_bucket
):
    """Many pairs are at or near the similarity threshold, and small buckets make every token a hot key."""
    rng = random.Random(3)
    lines = [
        " ".join(map(str, rng.sample(range(20), rng.randint(1, 14))))
        for _ in range(900)
    ]
    texts = dict(
        enumerate("\n".join(lines[start : start + 3]) for start in range(0, 900, 3))
    )
    expected = brute_force.remove_repeated_lines(texts, Fraction(threshold))
    result = dedup_lines(
        create_documents_df(spark, texts), float(threshold), lines_per_bucket
    )
    assert collect_by_id(result, "text") == {
        doc_id: "\n".join(deduped_lines) for doc_id, deduped_lines in expected.items()
    }


def test_handles_token_hash_collisions_and_extreme_doc_ids(spark):
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    collisions = (
        words.groupBy(F.hash("word"))
        .agg(F.collect_list("word").alias("words"))
        .where("size(words) = 2")
    )
    word_a, word_b = collisions.first().words
    texts = {
        -(2**63): f"{word_a} {word_b} a b\nc d {word_a}\ne f",
        2**63 - 2: f"{word_a} {word_b} a b more\nc d {word_b}\ng h\ng h",
        2**63 - 1: "g h\ne f\ni",
    }
    actual = collect_by_id(dedup_lines(create_documents_df(spark, texts)), "text")
    assert [actual[doc_id] for doc_id in texts] == [
        texts[-(2**63)],
        f"c d {word_b}\ng h",
        "i",
    ]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        dedup_lines(create_documents_df(spark, ["a"]), threshold=0)
