"""Tests for the random forest on noisy labels, where tree size grows with the training data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tillhouse.models import churn, forest, trees

FEATURES = ["recency", "monetary", "frequency"]


def create_buyers_df(spark, count):
    """Create synthetic buyers with noisy churn labels.

    Every fifth buyer has identical features. The rest have more distinct monetary values than there are bins.
    """
    recency_expr = "if(id % 5 = 0, 500, pmod(hash(id), 1000))"
    return spark.range(count).selectExpr(
        "id AS customer_id",
        f"{recency_expr} AS recency",
        "if(id % 5 = 0, 1, pmod(hash(id, 1), 100000) / 100) AS monetary",
        "1 AS frequency",
        f"int(pmod(hash(id, 2), 1000) < {recency_expr}) AS churned",
        "id >= 4000 AS held_out",
    )


def collect_scores(scores_df):
    return scores_df.toPandas().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def fitted(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "ROWS_PER_BRANCH", 3000)
        patch.setattr(forest, "ROWS_PER_BLOCK", 1500)
        model, scores_df = churn.fit_churn(
            create_buyers_df(spark, 5000), FEATURES, trees=15
        )
        yield model, collect_scores(scores_df)


def test_deep_trees_are_stored_in_a_table_and_fit_training_data(spark, fitted):
    model, scores = fitted
    forest_model = model.stages[-1]
    num_branch_nodes = (
        sum(len(row.data) for row in forest_model.branches.collect())
        // trees.NODE.itemsize
    )
    assert 15 < sum(map(len, forest_model.trunks)) < num_branch_nodes / 20
    assert (
        list(scores.index) == list(range(5000))
        and scores.churn_probability.between(0, 1).all()
    )
    identical_buyers = scores[scores.index % 5 == 0]
    other_buyers = scores[scores.index % 5 != 0]
    (shared_probability,) = set(identical_buyers.churn_probability)
    assert shared_probability == pytest.approx(
        identical_buyers.churned[~identical_buyers.held_out].mean(), abs=0.02
    )
    is_correct = other_buyers.churn_prediction == other_buyers.churned
    assert (
        is_correct[~other_buyers.held_out].mean() > 0.98
        and 0.63 < is_correct[other_buyers.held_out].mean() < 0.8
    )
    importances = {
        row.feature: row.importance
        for row in churn.feature_importance(spark, model, FEATURES).collect()
    }
    assert (
        importances["recency"] > importances["monetary"] > importances["frequency"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1, abs=0.003)


def test_deep_trees_are_independent_of_held_out_labels_and_partitioning(spark, fitted):
    buyers_df = create_buyers_df(spark, 5000).repartition(7)
    flipped_labels_df = buyers_df.withColumn(
        "churned", buyers_df.churned.bitwiseXOR(buyers_df.held_out.cast("int"))
    )
    scores = collect_scores(
        churn.fit_churn(flipped_labels_df, FEATURES, trees=15).scores
    )
    assert scores.churn_probability.equals(fitted[1].churn_probability)


def test_reloaded_deep_trees_give_same_scores_on_larger_dataset(
    spark, fitted, tmp_path
):
    model, scores = fitted
    model.save(str(tmp_path / "model"))
    reloaded_scores = collect_scores(
        churn.score_churn(
            PipelineModel.load(str(tmp_path / "model")), create_buyers_df(spark, 15_000)
        )
    )
    assert len(reloaded_scores) == 15_000 and reloaded_scores.churn_probability[
        :5000
    ].equals(scores.churn_probability)


@pytest.mark.parametrize("seed", range(5))
def test_split_from_merged_histograms_minimizes_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(40, size=(200, 3))
    labels = rng.integers(2, size=200)
    weights = rng.integers(1, 4, 200)
    points = np.column_stack([bins, 2 * weights + labels]).astype(np.uint16)
    candidate_features = np.array([[2, 0]])

    def compute_impurity(left_mask):
        child_weights = [
            (weights[mask].sum(), weights[mask] @ labels[mask])
            for mask in (left_mask, ~left_mask)
        ]
        return sum(
            positive * (total - positive) / total
            for total, positive in child_weights
            if total
        )

    histograms = [
        trees.merged(
            trees.encode_histogram_entries(points, rows, 0 * rows, candidate_features)
        )
        for rows in np.split(np.arange(200), 4)
    ]
    feature, threshold = trees.find_best_splits(
        np.concatenate(histograms), candidate_features
    )[0, :2]
    min_impurity = min(
        compute_impurity(bins[:, candidate] <= value)
        for candidate in candidate_features[0]
        for value in range(40)
    )
    assert compute_impurity(bins[:, feature] <= threshold) == pytest.approx(
        min_impurity
    )
