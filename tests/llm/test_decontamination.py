import random
import re
import sys
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_by_id,
    read_corpus_rows,
    read_values_by_id,
)
from tillhouse.llm.decontamination import find_benchmark_hits, measure_contamination
from tillhouse.llm.queries import benchmark_contamination


def test_contamination_matches_brute_force(spark, any_corpus, executed_plans):
    overlap = brute_force.compute_benchmark_overlap(
        read_values_by_id(any_corpus), read_corpus_rows(any_corpus, "benchmark")
    )
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            20 * n_hit >= n_words > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in overlap.items()
    }
    result = benchmark_contamination(spark, any_corpus)
    assert (
        collect_by_id(
            result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert executed_plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(executed_plans)
    )


def test_matches_brute_force_with_frequent_shingles_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.frames.BROADCAST_ROWS", 0)
    rng = random.Random(8)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 60)))
        for doc_id in range(80)
    }
    items = {
        item_id: " ".join(rng.choices("abc", k=rng.randint(4, 9)))
        for item_id in range(10)
    }
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    result = measure_contamination(
        create_documents_df(spark, texts), benchmark, window_words=6, shingle_words=2
    )
    overlap = brute_force.compute_benchmark_overlap(texts, items.items(), 6)
    expected = {
        doc_id: (n_words, n_hit, sorted(item_ids))
        for doc_id, (n_words, n_hit, item_ids) in overlap.items()
    }
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == expected


def test_tokenizes_full_corpus_only_once(spark, sample_corpus, executed_plans):
    result = benchmark_contamination(spark, sample_corpus)
    assert not any("documents.parquet" in path for path in result.inputFiles())
    _, candidate_plan = [
        plan
        for plan in executed_plans
        if re.search(r"FileScan parquet \[doc_id#\w+,text#", plan)
    ]
    assert "LeftSemi" in candidate_plan


def test_counts_each_document_once_and_excludes_clean_or_empty_from_hits(spark):
    rows = [(1, None), (2, ""), (3, " .. "), (4, "a"), (None, "a")]
    rows += [(5, "-x y-"), (5, "-x y-"), (6, "a b"), (6, "z a b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = create_documents_df(spark, ["a", "a b", "a b c d e"]).withColumnRenamed(
        "doc_id", "item_id"
    )
    expected_clean = {
        1: (0, 0, [], False),
        2: (0, 0, [], False),
        3: (0, 0, [], False),
        5: (2, 0, [], False),
    }
    expected_hits = {4: (1, 1, [0], True), 6: (3, 2, [0, 1], True)}
    columns = "n_words", "n_hit", "item_ids", "contaminated"
    assert (
        collect_by_id(measure_contamination(docs, benchmark), *columns)
        == expected_clean | expected_hits
    )
    assert (
        collect_by_id(find_benchmark_hits(docs, benchmark), *columns) == expected_hits
    )


@pytest.fixture(params=["en", "tr"])
def any_locale(spark, request):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale(request.param))
    yield
    locale.setDefault(original_locale)


def test_case_folding_is_ascii_only(spark, any_locale):
    cased_chars = "".join(
        char for char in map(chr, range(sys.maxunicode + 1)) if char.upper() != char
    )
    items = [
        "it is",
        "straße",
        "école",
        "ΟΔΟΣ a",
        "\N{KELVIN SIGN}m",
        "ﬁn",
        f"a{cased_chars}b c",
    ]
    texts = [
        f"{prefix} {convert_case(item)}"
        for item in items
        for convert_case in (str, str.upper, str.lower)
        for prefix in "xé"
    ]
    texts += [
        "ΟΔΟΣ.A",
        "STRAßE",
        "ıt ıs",
        "İT İS",
        *[f"It{chr(code)}iS" for code in range(256)],
    ]
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    overlap = brute_force.compute_benchmark_overlap(
        dict(enumerate(texts)), enumerate(items)
    )
    expected = {
        doc_id: (n_words, n_hit, sorted(item_ids))
        for doc_id, (n_words, n_hit, item_ids) in overlap.items()
    }
    assert (
        collect_by_id(
            measure_contamination(create_documents_df(spark, texts), benchmark),
            "n_words",
            "n_hit",
            "item_ids",
        )
        == expected
    )


def test_matches_passages_with_invalid_utf8(spark):
    # Synthetic malformed UTF-8 sequences.
    invalid_utf8 = [b"a\xed\xa0\x80", b"b\xff", b"c\xe2\x82 d", b"e\xf4\x90\x80\x80"]
    binary_docs = spark.createDataFrame(
        list(enumerate(invalid_utf8)), "doc_id bigint, text binary"
    )
    docs = binary_docs.withColumn("text", binary_docs.text.cast("string"))
    result = measure_contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert collect_by_id(result, "n_hit", "item_ids") == {
        0: (1, [0]),
        1: (1, [1]),
        2: (2, [2]),
        3: (1, [3]),
    }
