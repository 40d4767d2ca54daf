import os
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_by_id,
    apply_random_edits,
    insulting,
    make_edge_case_tables,
    prose,
    read_corpus_rows,
    read_values_by_id,
    write_corpus,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import train_toxicity


def test_held_out_precision_and_recall_meet_threshold(spark, sample_corpus):
    corpus_dir = os.path.join(os.path.dirname(sample_corpus), "sf0.1")
    predicted = collect_by_id(
        toxicity_scores(spark, corpus_dir).filter("held_out"), "predicted"
    )
    outcomes = [
        (toxic, predicted[doc_id])
        for doc_id, toxic in read_corpus_rows(corpus_dir, "labels")
        if doc_id in predicted
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9


@pytest.mark.parametrize(
    "original, edits", [(3097, 0), (9369, 3)], ids=["exact", "near"]
)
def test_precision_and_recall_are_robust_to_duplicate_toxic_documents(
    spark, sample_corpus, tmp_path, original, edits
):
    corpus_dir = os.path.join(os.path.dirname(sample_corpus), "sf0.1")
    rng = random.Random(3)
    texts = read_values_by_id(corpus_dir)
    labels = dict(read_corpus_rows(corpus_dir, "labels"))
    # The duplicates and their edits are synthetic. Duplicates make up a third of the rows.
    start_id = max(texts) + 1
    duplicates = {
        start_id + i: apply_random_edits(rng, texts[original], edits)
        for i in range(len(labels) // 2)
    }
    tables = {
        "documents": {doc_id: texts[doc_id] for doc_id in labels} | duplicates,
        "labels": labels | dict.fromkeys(duplicates, 1),
    }
    skewed_corpus = write_corpus(
        tmp_path, {name: list(rows.items()) for name, rows in tables.items()}
    )
    predicted = collect_by_id(
        toxicity_scores(spark, skewed_corpus).filter("held_out"), "predicted"
    )
    outcomes = [
        (toxic, predicted[doc_id])
        for doc_id, toxic in labels.items()
        if doc_id in predicted
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9


def test_feature_selection_keeps_all_predictive_ngrams(spark):
    rng = random.Random(11)
    # The insults are synthetic strings of random letters. Each of the last ten appears in only three documents.
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12)) for _ in range(310)]
    insults_per_doc = [rng.choices(insults[:300], k=40) for _ in range(100)] + [
        [insult] * 2 for insult in insults[300:] * 3
    ]
    texts = [" ".join([prose(rng, 20), *words]) for words in insults_per_doc] + [
        prose(rng, 400) for _ in range(370)
    ]
    labels_df = spark.range(500).selectExpr("id AS doc_id", "id < 130 AS toxic")
    model = train_toxicity(create_documents_df(spark, texts), labels_df)
    unseen_df = create_documents_df(
        spark,
        [f"{prose(rng, 20)} {insult} {insult} {insult}" for insult in insults[300:]],
    )
    assert set(collect_by_id(model.score(unseen_df), "predicted").values()) == {1}
    assert len(model.buckets) > 20 * len(insults)


def test_distributed_training_matches_local_training(spark, monkeypatch):
    rng = random.Random(7)
    docs_df = create_documents_df(
        spark, [(insulting if i % 4 == 0 else prose)(rng, 60) for i in range(40)]
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    local_model = train_toxicity(docs_df, labels_df)
    monkeypatch.setattr("tillhouse.llm.toxicity._LOCAL_VALUES", 0)
    monkeypatch.setattr("tillhouse.llm.toxicity._BLOCK_VALUES", 300)
    distributed_model = train_toxicity(docs_df, labels_df)
    assert local_model.weights.any()
    assert [*distributed_model.weights, distributed_model.intercept] == pytest.approx(
        [*local_model.weights, local_model.intercept], abs=1e-3
    )


def test_near_duplicates_do_not_dominate_training_sample(spark):
    rng = random.Random(7)
    texts = [(insulting if i % 4 == 0 else prose)(rng, 100) for i in range(100)]
    original = prose(rng, 100)
    docs_df = create_documents_df(
        spark, texts + [apply_random_edits(rng, original, 1) for _ in range(9900)]
    )
    labels_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "id < 100 AND id % 4 = 0 AS toxic"
    )
    model = train_toxicity(docs_df, labels_df, max_examples=40)
    assert collect_by_id(
        model.score(create_documents_df(spark, [insulting(rng, 100), prose(rng, 100)])),
        "predicted",
    ) == {0: 1, 1: 0}


def test_scores_all_edge_case_documents_without_label_leakage(
    spark, odd_corpus, tmp_path
):
    actual = collect_by_id(
        toxicity_scores(spark, odd_corpus), "held_out", "score", "predicted"
    )
    texts = read_values_by_id(odd_corpus)
    assert actual.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (brute_force.get_fold(doc_id) == 0) and 0 <= score <= 1
        assert (
            predicted
            == (score >= 0.5)
            == any(
                insult in texts[doc_id] for insult in ("zxqwit", "Vrxblot", "wyzzock")
            )
        )

    tables = make_edge_case_tables()
    tables["labels"] = [
        (doc_id, 1 if brute_force.get_fold(doc_id) == 0 else toxic)
        for doc_id, toxic in tables["labels"]
    ]
    assert (
        collect_by_id(
            toxicity_scores(spark, write_corpus(tmp_path, tables)),
            "held_out",
            "score",
            "predicted",
        )
        == actual
    )


def test_single_toxic_word_does_not_flag_long_document(spark):
    rng = random.Random(7)
    texts = [
        (insulting if i % 4 == 0 else prose)(rng, rng.randint(30, 300))
        for i in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    model = train_toxicity(
        create_documents_df(spark, texts), labels_df, max_examples=80
    )
    unseen_df = create_documents_df(
        spark, [insulting(rng, 5000), prose(rng, 5000) + " zxqwit", ""]
    )
    assert collect_by_id(model.score(unseen_df), "predicted") == {0: 1, 1: 0, 2: 0}


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 7), ([(0, 1), (0, 0)], 3 / 5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, ["some text", None])
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert collect_by_id(model.score(docs_df), "score") == pytest.approx(
        {0: score, 1: score}
    )


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert toxicity_scores(spark, empty_corpus).collect() == []
