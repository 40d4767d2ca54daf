import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_corpus_rows, read_values_by_id
from tillhouse.llm.tables import DOCUMENT_COLUMNS, read_corpus_table


def without_toxic(texts, _):
    return {
        doc_id: text
        for doc_id, text in texts.items()
        if not any(word in text for word in ("zxqwit", "Vrxblot", "wyzzock"))
    }


def without_repeated_lines(texts, _):
    cleaned = {
        doc_id: "\n".join(lines)
        for doc_id, lines in brute_force.remove_repeated_lines(texts).items()
    }
    return {
        doc_id: text
        for doc_id, text in cleaned.items()
        if text == texts[doc_id] or brute_force.words(text)
    }


def without_near_duplicates(texts, _):
    return {
        doc_id: texts[doc_id]
        for doc_id, component_id in brute_force.find_near_duplicate_groups(
            texts, 5
        ).items()
        if doc_id == component_id
    }


def without_contaminated(texts, folder):
    overlap = brute_force.compute_benchmark_overlap(
        texts, read_corpus_rows(folder, "benchmark")
    )
    return {
        doc_id: texts[doc_id]
        for doc_id, (n_words, n_hit, _) in overlap.items()
        if not 20 * n_hit >= n_words > 0
    }


FILTERS = {
    "toxicity": without_toxic,
    "line_dedup": without_repeated_lines,
    "near_dedup": without_near_duplicates,
    "decontamination": without_contaminated,
}


@pytest.mark.parametrize("name", FILTERS)
def test_filter_stage_matches_reference_on_edge_cases(spark, odd_corpus, name):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    texts = read_values_by_id(odd_corpus)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    expected = FILTERS[name](texts, odd_corpus)
    assert 0 < len(expected) < len(texts)
    actual = collect_by_id(
        result.fillna({"text": "", "n_chars": 0}), "text", "n_chars", "source"
    )
    assert actual == {
        doc_id: (text, len(text), "web") for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_pipeline_applies_filters_in_order_then_tokenizes(
    spark, request, library, corpus
):
    folder = request.getfixturevalue(corpus)
    texts = read_values_by_id(folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == [*FILTERS, "bpe"]
    for apply_filter in FILTERS.values():
        texts = apply_filter(texts, folder)
    expected = {
        doc_id: np.array(library.encode(text).ids, "<u4").tobytes()
        for doc_id, text in texts.items()
    }
    assert collect_by_id(corpus_pipeline.run(spark, folder), "ids") == expected
