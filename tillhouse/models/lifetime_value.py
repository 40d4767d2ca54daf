"""Customer lifetime value (LTV) prediction using gradient-boosted trees."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean
from tillhouse.models.features import LTV_FEATURES, SEED
from tillhouse.models.fitting import (
    FitResult,
    build_sql_transformer,
    build_vector_assembler,
    task_count,
    prepare_training_vectors,
)
from tillhouse.runtime import materialize_with_metrics

TREES = 100
DEPTH = 3
LEARNING_RATE = 0.1

# Maximum bins per feature. Set high enough to separate the few dealers who spend 100x the typical amount.
_SPLIT_POINTS = 1024

# Each boosting pass trains only one tree. Beyond a few tasks, each additional task needs this many rows to
# justify shuffling its histograms 300 times.
_FEW_TASKS = 12
_ROWS_PER_FURTHER_TASK = 100_000


def fit_ltv(
    examples: DataFrame,
    features: Sequence[str] = LTV_FEATURES,
    trees: int = TREES,
    seed: int = SEED,
) -> FitResult:
    """Fit an `ltv` model on the rows not `held_out` and score all rows. Predict 0 if there are no training rows.

    Under squared error, customers with identical features are equivalent to one example with their mean
    label, weighted by their count, so they are aggregated before the 300 boosting passes.
    """
    grouped = examples.filter(~F.col("held_out")).groupBy(*features)
    weighted_df, metrics = materialize_with_metrics(
        grouped.agg(mean("ltv").alias("ltv"), F.count("*").alias("customers"))
    )
    if not metrics["rows"]:
        stages = [build_sql_transformer("0D AS predicted_ltv")]
    else:
        regressor = GBTRegressor(
            labelCol="ltv",
            weightCol="customers",
            predictionCol="predicted_ltv",
            lossType="squared",
            maxIter=trees,
            maxDepth=DEPTH,
            stepSize=LEARNING_RATE,
            maxBins=_SPLIT_POINTS,
            seed=seed,
        )
        num_partitions = min(
            task_count(metrics["rows"]),
            max(_FEW_TASKS, metrics["rows"] // _ROWS_PER_FURTHER_TASK),
        )
        vectors = prepare_training_vectors(
            weighted_df, features, features, ["ltv", "customers"], num_partitions
        )
        stages = [build_vector_assembler(features), regressor.fit(vectors)]
    model = PipelineModel(stages)
    return FitResult(model, score_ltv(model, examples))


def score_ltv(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a `predicted_ltv` column, without rounding or clipping."""
    return model.transform(examples).select(*examples.columns, "predicted_ltv")
