"""Shared helpers for the three customer models: result type, pipeline stages and training data partitioning."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tillhouse.runtime import checkpoint_root

# Training runs hundreds of short passes, so each task needs enough rows to justify its scheduling overhead.
MIN_ROWS_PER_TASK = 3_000
MAX_ROWS_PER_TASK = 1_000_000

# The task count grows with the data up to this target. Beyond it, tasks fill to MAX_ROWS_PER_TASK first.
_TARGET_TASK_COUNT = 64


class FitResult(NamedTuple):
    """A self-contained model that can be saved and loaded, and its scores for all input customers."""

    model: PipelineModel
    scores: DataFrame


def build_sql_transformer(*expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds a column for each SQL expression."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def build_vector_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build a pipeline stage that assembles `columns` into the `features` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def task_count(row_count: int) -> int:
    """Return the number of training tasks, based only on row count so that cluster size cannot affect the model."""
    return max(
        1,
        min(row_count // MIN_ROWS_PER_TASK, _TARGET_TASK_COUNT),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


def prepare_training_vectors(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    extra_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Return the `features` vector and `extra_cols` of the examples, checkpointed for training.

    MLlib generates random numbers per partition and in row order. Partitioning and sorting by `keys`, which
    must uniquely identify a row, makes a seeded fit reproducible regardless of how the examples were read.
    """
    partitioned = examples.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    checkpoint_root(examples.sparkSession)
    return (
        build_vector_assembler(features)
        .transform(partitioned)
        .select("features", *extra_cols)
        .checkpoint()
    )
