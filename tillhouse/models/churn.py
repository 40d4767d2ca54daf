"""Predict churn probability with a random forest."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.features import CHURN_FEATURES, SEED
from tillhouse.models.fitting import (
    FitResult,
    build_sql_transformer,
    build_vector_assembler,
    task_count,
    prepare_training_vectors,
)
from tillhouse.models.forest import Forest, fit_forest
from tillhouse.runtime import literal_dataframe

NUM_TREES = 100

# MLlib's maximum tree depth, with enough bins for daily resolution over more than five years. When the
# features determine the label, the trees become pure after a few levels.
MAX_DEPTH = 30
_SPLIT_POINTS = 2048

# MLlib's training time scales with rows * leaves. Trees that may exceed this many leaves use the table-backed forest.
_LEAVES_ON_DRIVER = 2048


def fit_churn(
    examples: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> FitResult:
    """Fit a classifier for `churned` on the examples that are not `held_out`, then score all examples.

    If the training set has only one class, the model always predicts that class; if it is empty, the model
    predicts 0. When the features are only weakly predictive, tree size grows with the data, and the model
    stores the trees in the checkpoint directory until it is saved.
    """
    train_df = examples.filter(~F.col("held_out"))
    feature_ranges = [F.struct(F.min(name), F.max(name)) for name in features]
    class_stats = (
        train_df.groupBy("churned").agg(F.count("*"), *feature_ranges).collect()
    )
    class_sizes = dict(row[:2] for row in class_stats)
    if len(class_sizes) < 2:
        stages = [
            build_sql_transformer(
                f"{max(class_sizes, default=0)}D AS churn_probability"
            )
        ]
    elif min(
        sum(class_sizes.values()), 2**max_depth
    ) > _LEAVES_ON_DRIVER and not _are_separable(*class_stats):
        vectors = (
            build_vector_assembler(features)
            .transform(train_df)
            .select("features", F.col("churned").alias("label"))
        )
        stages = [
            build_vector_assembler(features),
            fit_forest(
                vectors, len(features), "churn_probability", trees, max_depth, seed
            ),
        ]
    else:
        forest = RandomForestClassifier(
            labelCol="churned",
            numTrees=trees,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            maxDepth=max_depth,
            maxBins=_SPLIT_POINTS,
            seed=seed,
        )
        num_tasks = task_count(sum(class_sizes.values()))
        vectors = prepare_training_vectors(
            train_df, ["customer_id"], features, ["churned"], num_tasks
        )
        stages = [build_vector_assembler(features), forest.fit(vectors)]
    model = PipelineModel(stages)
    return FitResult(model, score_churn(model, examples))


def score_churn(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `churn_probability` and `churn_prediction` (1 if the probability exceeds 0.5, else 0)."""
    scored = model.transform(examples)
    if "churn_probability" not in scored.columns:
        scored = scored.withColumn(
            "churn_probability", vector_to_array("probability")[1]
        )
    prediction = (
        (F.col("churn_probability") > 0.5).cast("int").alias("churn_prediction")
    )
    return scored.select(*examples.columns, "churn_probability", prediction)


def feature_importance(
    spark: SparkSession, model: PipelineModel, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Rank features by normalized impurity decrease. All importances are 0 for a constant model."""
    importances = [0.0] * len(features)
    if isinstance(model.stages[-1], (RandomForestClassificationModel, Forest)):
        importances = [
            round(importance, 3)
            for importance in model.stages[-1].featureImportances.toArray().tolist()
        ]
    ranked = sorted(zip(features, importances), key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return literal_dataframe(spark, "feature string, importance double, rank int", rows)


def _are_separable(stats_a: Row, stats_b: Row) -> bool:
    """Return whether any feature has disjoint ranges in the two classes, so a single split separates them."""
    return any(a[1] < b[0] or b[1] < a[0] for a, b in zip(stats_a[2:], stats_b[2:]))
