"""K-means that updates all initializations and all values of k in a single pass over the data per iteration."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.fitting import task_count
from tillhouse.runtime import checkpoint_root

MAX_ITERATIONS = 300

# A run has converged when updating its centroids reduces its cost by at most this fraction.
TOLERANCE = 1e-5

# Number of points sampled to initialize the centroids. The main iterations then read all points.
INIT_SAMPLE_SIZE = 4096
_INIT_ITERATIONS = 30


@dataclass
class _KMeansRun:
    k: int
    centres: np.ndarray
    cost: float = np.inf
    converged: bool = False


def fit_centroids(
    points: DataFrame,
    row_count: int,
    k_values: Sequence[int],
    num_inits: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """For each k in `k_values`, return the centroids of the run with the lowest sum of squared distances.

    `points` has about `row_count` rows and one standardized column per dimension. Duplicates are merged into
    weighted points. Fewer than k centroids are returned only if there are fewer than k distinct points, and
    cost never increases with k.
    """
    columns = points.columns
    checkpoint_root(points.sparkSession)
    weighted_df = points.groupBy(*columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    weighted_df = (
        weighted_df.repartition(task_count(row_count), *columns)
        .sortWithinPartitions(*columns)
        .checkpoint()
    )
    sample, weights = _sample_for_init(weighted_df, columns, seed)
    rng = np.random.default_rng(seed)
    runs = [
        _KMeansRun(k, _init_centroids(sample, weights, k, rng))
        for k in k_values
        for _ in range(num_inits)
    ]
    _run_lloyd_iterations(weighted_df, runs, sample)
    best_runs = []
    for k in sorted(k_values):
        best_runs.append(
            min((run for run in runs if run.k == k), key=lambda run: run.cost)
        )
        if len(best_runs) > 1 and best_runs[-1].cost > best_runs[-2].cost:
            best_runs[-1] = _KMeansRun(
                k, _pad_centroids(best_runs[-2].centres, k, sample)
            )
            _run_lloyd_iterations(weighted_df, best_runs[-1:], sample)
    return {run.k: run.centres for run in best_runs}


def nearest_centroid_sql(centroids: np.ndarray, columns: Sequence[str]) -> str:
    """Build SQL for the zero-based index of a row's nearest centroid. A SQL string can be saved in a pipeline."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(columns, centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"CAST(array_position(array({distances}), array_min(array({distances}))) - 1 AS INT)"


def _sample_for_init(
    weighted_df: DataFrame, columns: Sequence[str], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Take a weighted priority sample that favours outliers, since a single outlier may need its own cluster."""
    importance = len(columns) + sum(F.col(name) ** 2 for name in columns)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 1) / 2**53
    ranked = weighted_df.select(
        "*", importance, (F.col("weight") * importance / uniform).alias("priority")
    )
    top_rows = np.array(
        ranked.orderBy(F.desc("priority"), *columns).take(INIT_SAMPLE_SIZE + 1)
    )
    threshold = top_rows[INIT_SAMPLE_SIZE:, -1].sum()
    sample, (weights, importances, _) = (
        top_rows[:INIT_SAMPLE_SIZE, :-3],
        top_rows[:INIT_SAMPLE_SIZE, -3:].T,
    )
    return sample, np.maximum(weights, threshold / importances)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centroids[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def _init_centroids(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ on the sample, then refine the centroids locally to save passes over the full dataset."""
    centroids, sampling_weights = sample[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                sample[
                    rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(sample, centroids).min(axis=1)
    for _ in range(_INIT_ITERATIONS):
        member_weights = weights * (
            _squared_distances(sample, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        if not member_weights.any(axis=1).all():
            break
        centroids = member_weights @ sample / member_weights.sum(axis=1, keepdims=True)
    return centroids


def _pad_centroids(centroids: np.ndarray, k: int, sample: np.ndarray) -> np.ndarray:
    while len(centroids) < min(k, len(sample)):
        centroids = np.vstack(
            [
                centroids,
                sample[_squared_distances(sample, centroids).min(axis=1).argmax()],
            ]
        )
    return centroids


def _run_lloyd_iterations(
    weighted_df: DataFrame, runs: Sequence[_KMeansRun], sample: np.ndarray
) -> None:
    """Update `runs` in place with Lloyd's algorithm. Empty clusters are reseeded from the farthest sampled point."""
    for _ in range(MAX_ITERATIONS):
        active_runs = [run for run in runs if not run.converged]
        if not active_runs:
            return
        totals = _cluster_totals(weighted_df, [run.centres for run in active_runs])
        for run_idx, run in enumerate(active_runs):
            stats = totals[totals[:, 0] == run_idx]
            clusters = stats[:, 1].astype(int)
            weights = stats[:, 2]
            means = stats[:, 4:] / stats[:, 2:3]
            gain = weights @ ((means - run.centres[clusters]) ** 2).sum(axis=1)
            run.cost, run.centres = stats[:, 3].sum(), _pad_centroids(
                means, run.k, sample
            )
            run.converged = len(run.centres) == len(means) and (
                gain <= TOLERANCE * run.cost or not run.cost
            )


def _cluster_totals(
    weighted_df: DataFrame, centroids_by_run: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per run and non-empty cluster: run index, cluster index, weight, cost and coordinate sums."""
    names = ["weight", "cost", *weighted_df.drop("weight").columns]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *axes, weights = map(np.asarray, batch.columns)
            for run_idx, centroids in enumerate(centroids_by_run):
                distances = sum(
                    (axis - values[:, None]) ** 2
                    for axis, values in zip(axes, centroids.T)
                )
                nearest, k = distances.argmin(axis=0), len(centroids)
                sums = [
                    np.bincount(nearest, weights * term, k)
                    for term in (1, distances.min(axis=0), *axes)
                ]
                yield pa.record_batch(
                    [np.full(k, run_idx), np.arange(k), *sums],
                    ["start", "cluster", *names],
                )

    partial_sums = weighted_df.mapInArrow(
        aggregate_batches,
        ", ".join(["start bigint, cluster bigint", *(f"{n} double" for n in names)]),
    )
    # Sum as decimals so the result does not depend on task completion order.
    sums = [F.sum(F.col(name).cast("decimal(38,24)")).cast("double") for name in names]
    return np.array(
        sorted(
            partial_sums.filter("weight > 0")
            .groupBy("start", "cluster")
            .agg(*sums)
            .collect()
        )
    )
