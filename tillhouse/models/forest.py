"""A binary random forest classifier whose trees are stored in a DataFrame because they grow with the data.

MLlib collects every node on the driver and rescans all rows for every few thousand nodes. Here only the
*trunks*, the upper nodes with many rows, are split using full scans. The rows of each smaller node are then
shuffled to one task, which grows the entire subtree (*branch*). Scoring also shuffles rows to their branches.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.models import trees
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RangePartitionedWindow
from tillhouse.runtime import checkpoint_root, materialize, materialize_with_metrics

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with more bootstrap samples than this belongs to the trunk.
ROWS_PER_BRANCH = 2**18

# Approximate number of rows per serialized block. A *payload* is the data that one block sends to one node.
ROWS_PER_BLOCK = 2**17

_ROWS_PER_TASK = 4_000_000
_RUN = 256
_NODE = ["tree", "node"]
_BRANCH = "tree bigint, node bigint, gains array<double>, data binary"
_PARCEL = "tree bigint, node bigint, block bigint, data binary"

# CDF of the Poisson distribution with mean 1, used to sample each row's bootstrap weight.
_DRAW_ODDS = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])


class Forest(Transformer, MLReadable, MLWritable):
    """Adds the `output` column: the probability of label 1 for the `features` vector, averaged over all trees."""

    def __init__(
        self,
        output: str,
        rows: int,
        importances: list,
        borders: list,
        trunks: list,
        branches: DataFrame,
    ):
        super().__init__()
        self.featureImportances = DenseVector(importances)
        self.output = output
        self.rows = rows
        self.borders = borders
        self.trunks = trunks
        self.branches = branches

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output = self.output
        borders = self.borders
        trunks = self.trunks
        expanded, names = _with_feature_columns(dataset, len(borders))
        distinct, metrics = materialize_with_metrics(expanded.select(names).distinct())
        block_rows, blocks = _build_blocks(
            distinct.withColumn("label", F.lit(0)), names, borders, metrics["rows"]
        )

        def predict_branch(payloads: pa.Table, branch: pa.Table) -> pa.Table:
            if not payloads.num_rows:
                return payloads.drop_columns("lane")
            nodes = _deserialize_array(branch["data"][0], trees.NODE)
            probs = [
                nodes["share"][
                    trees.find_leaves(nodes, _deserialize_points(data, len(names)))
                ]
                for data in payloads["data"]
            ]
            packed = pa.array(
                [block_probs.tobytes() for block_probs in probs], pa.binary()
            )
            return payloads.drop_columns(["lane", "data"]).append_column("data", packed)

        def average_votes(rows: pa.Table, votes: pa.Table) -> pa.Table:
            rows, points = _bin_block(rows, names, borders)
            total, (tree_ids, node_ids) = np.zeros(len(points), np.int64), (
                votes[name].to_numpy() for name in _NODE
            )
            for tree, trunk in enumerate(trunks):
                leaf_ids = trees.find_leaves(trunk, points)
                vote_indices = np.flatnonzero(tree_ids == tree)
                probs = trunk["share"][leaf_ids]
                for vote_idx, row_indices in zip(
                    vote_indices, _row_indices_by_node(leaf_ids, node_ids[vote_indices])
                ):
                    probs[row_indices] = _deserialize_array(
                        votes["data"][vote_idx], probs.dtype
                    )
                total += probs
            return rows.select(names).append_column(
                output, pa.array(total / (trees.WHOLE * len(trunks)))
            )

        # Salt each branch across several tasks when scoring far more rows than the forest was trained on.
        num_salts = max(1, metrics["rows"] // self.rows)
        total_rows = metrics["rows"] * len(trunks)
        roots = map(tuple, self.branches.select(_NODE).collect())
        payloads = _pack_node_points(
            blocks,
            len(names),
            trunks,
            roots,
            lambda points, _: _serialize_points(points),
        )
        payloads = _repartition_and_group(
            payloads.withColumn("lane", F.col("block") % num_salts),
            [*_NODE, "lane"],
            total_rows,
        )
        replicas = self.branches.withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_salts - 1)))
        )
        votes = payloads.cogroup(
            _repartition_and_group(replicas, [*_NODE, "lane"], total_rows)
        ).applyInArrow(predict_branch, _PARCEL)
        cogrouped = _repartition_and_group(block_rows, ["block"], total_rows).cogroup(
            _repartition_and_group(votes, ["block"], total_rows)
        )
        scores = cogrouped.applyInArrow(
            average_votes, ", ".join(f"{name} double" for name in [*names, output])
        )
        return lookup_join(expanded, materialize(scores), names).select(
            *dataset.columns, output
        )

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        forest = self.instance
        trunks = [trunk.tobytes() for trunk in forest.trunks]
        model_row = (
            forest.output,
            forest.rows,
            forest.featureImportances.tolist(),
            forest.borders,
            trunks,
        )
        schema = "output string, rows bigint, shares array<double>, borders array<array<double>>, trunks array<binary>"
        self.sparkSession.createDataFrame([model_row], schema).write.parquet(
            f"{path}/trunks"
        )
        forest.branches.write.option("maxRecordsPerFile", 32).parquet(
            f"{path}/branches"
        )


class _Reader(MLReader):
    def load(self, path: str) -> Forest:
        *params, trunks = self.sparkSession.read.parquet(f"{path}/trunks").first()
        branches = self.sparkSession.read.parquet(f"{path}/branches")
        return Forest(
            *params, [np.frombuffer(trunk, trees.NODE) for trunk in trunks], branches
        )


def fit_forest(
    examples: DataFrame,
    num_features: int,
    output: str,
    size: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Train `size` trees to predict `label` (0 or 1) from a `features` vector of length `num_features`.

    As in MLlib, each tree uses a Poisson bootstrap of all examples, and each node takes the best Gini split
    from a random feature subset. The result is independent of input order, partitioning and cluster size.
    """
    expanded, names = _with_feature_columns(examples, num_features)
    train_df, metrics = materialize_with_metrics(expanded.select(*names, "label"))
    rows, seed = metrics["rows"], seed % 2**64
    borders = _borders(train_df, names, rows)
    _, blocks = _build_blocks(train_df, names, borders, rows)

    trunks, remaining_depth, gains = (
        [trees.make_leaves(np.arange(1))] * size,
        {},
        np.zeros((size, num_features)),
    )
    impure_nodes = {(tree, 0): rows for tree in range(size)}
    for depth in range(max_depth):
        remaining_depth |= {
            key: max_depth - depth
            for key, weight in impure_nodes.items()
            if weight <= ROWS_PER_BRANCH
        }
        large_nodes, impure_nodes = impure_nodes.keys() - remaining_depth.keys(), {}
        if not large_nodes:
            break
        for tree, node, split in sorted(
            _find_best_splits(blocks, num_features, trunks, large_nodes, seed).collect()
        ):
            trunks[tree], child_ids, weights = trees.apply_splits(
                trunks[tree], np.array([node]), np.array([split])
            )
            impure_nodes |= {
                (tree, child): weight
                for child, weight in zip(child_ids.tolist(), weights)
            }
            gains[tree] += trees.gains_by_feature(np.array([split]), num_features)

    def grow_branch(payloads: pa.Table) -> pa.Table:
        key = _node_key(payloads)
        points = np.concatenate(
            [_deserialize_points(data, num_features) for data in payloads["data"]]
        )
        nodes, branch_gains = trees.grow_tree(
            points, remaining_depth[key], _node_rng(seed, key)
        )
        return pa.table(
            [[value] for value in (*key, branch_gains.tolist(), nodes.tobytes())],
            [*_NODE, "gains", "data"],
        )

    payloads = _pack_node_points(
        blocks,
        num_features,
        trunks,
        remaining_depth,
        lambda points, _: _serialize_points(points),
        seed,
    )
    branches = _checkpoint_blobs(
        _repartition_and_group(payloads, _NODE, rows * size).applyInArrow(
            grow_branch, _BRANCH
        )
    )
    for tree, _, branch_gains in sorted(branches.drop("data").collect()):
        gains[tree] += branch_gains
    importances = sum(
        (tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()),
        np.zeros(num_features),
    )
    return Forest(
        output,
        rows,
        (importances / (importances.sum() or 1)).tolist(),
        borders,
        trunks,
        branches.drop("gains"),
    )


def _find_best_splits(
    blocks: DataFrame, num_features: int, trunks: list, node_keys: set[tuple], seed: int
) -> DataFrame:
    """Find the best split for each trunk node in `node_keys` by combining its per-block histograms."""

    def sample_candidates(key: tuple) -> np.ndarray:
        return trees.sample_features(_node_rng(seed, key), 1, num_features)

    def build_histogram(points: np.ndarray, key: tuple) -> bytes:
        rows = np.arange(len(points))
        return trees.merged(
            trees.encode_histogram_entries(
                points, rows, np.zeros_like(rows), sample_candidates(key)
            )
        ).tobytes()

    def select_split(payloads: pa.Table) -> pa.Table:
        entries = np.concatenate(
            [_deserialize_array(data, np.int64) for data in payloads["data"]]
        )
        split = trees.find_best_splits(entries, sample_candidates(_node_key(payloads)))
        return (
            payloads.select(_NODE)
            .slice(0, 1)
            .append_column("split", pa.array(split.tolist()))
        )

    payloads = _pack_node_points(
        blocks, num_features, trunks, node_keys, build_histogram, seed
    )
    return payloads.groupBy(_NODE).applyInArrow(
        select_split, "tree bigint, node bigint, split array<bigint>"
    )


def _pack_node_points(
    blocks: DataFrame,
    num_features: int,
    trunks: list,
    node_keys: Iterable[tuple],
    pack: Callable,
    seed: int | None = None,
) -> DataFrame:
    """Serialize each block's points per node with `pack`. If `seed` is given, use each tree's bootstrap sample."""
    nodes_by_tree = {
        tree: [node for _, node in group]
        for tree, group in groupby(sorted(node_keys), lambda key: key[0])
    }

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        poisson_lookup = np.searchsorted(
            _DRAW_ODDS, (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint16)
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                points = all_points = _deserialize_points(data, num_features)
                for tree, node_ids in nodes_by_tree.items():
                    if seed is not None:
                        rng = np.random.default_rng([0, tree, block, seed])
                        weights = poisson_lookup[
                            rng.integers(2**16, size=len(all_points))
                        ]
                        in_bag = np.flatnonzero(weights > 0)
                        points = all_points.take(in_bag, axis=0)
                        points[:, -1] += 2 * weights[in_bag]
                    node_rows = zip(
                        node_ids,
                        _row_indices_by_node(
                            trees.find_leaves(trunks[tree], points), node_ids
                        ),
                    )
                    payloads = [
                        (tree, n, block, pack(points.take(idx, axis=0), (tree, n)))
                        for n, idx in node_rows
                        if len(idx)
                    ]
                    if payloads:
                        yield pa.record_batch(
                            list(map(pa.array, zip(*payloads))),
                            [*_NODE, "block", "data"],
                        )

    return blocks.mapInArrow(route_points, _PARCEL)


def _borders(examples: DataFrame, names: Sequence[str], rows: int) -> list[list[float]]:
    """Compute bin borders per feature: midpoints between distinct values, or exact quantiles if values exceed bins."""
    values = examples.select(F.posexplode(F.array(*names)).alias("feature", "value"))
    counts, metrics = materialize_with_metrics(
        values.groupBy("feature", "value").count()
    )
    ranked = RangePartitionedWindow(
        counts, ["value"], ["feature"], metrics["rows"]
    ).sums(
        running={"place": F.lit(1), "so_far": F.col("count")},
        overall={"values": F.lit(1)},
    )
    num_bins = 2**trees.BIN_BITS
    quantile = F.floor((F.col("so_far") - F.col("count")) * num_bins / rows)
    bin_id = F.when(F.col("values") <= num_bins, F.col("place")).otherwise(quantile)
    bin_ranges = np.array(
        sorted(
            ranked.groupBy("feature", bin_id)
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    )
    ranges_by_feature = (
        bin_ranges[bin_ranges[:, 0] == feature] for feature in range(len(names))
    )
    return [
        ((ranges[:-1, 3] + ranges[1:, 2]) / 2).tolist() for ranges in ranges_by_feature
    ]


def _build_blocks(
    examples: DataFrame, names: list[str], borders: list, rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the grouped examples with their `block` ID, and one row of serialized points per block."""

    def pack_block(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": group["block"][:1],
                "data": [_serialize_points(_bin_block(group, names, borders)[1])],
            }
        )

    # Split duplicate examples into short runs so that a frequent example does not skew one block.
    counts = examples.groupBy(*names, "label").count()
    run_offsets = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_RUN))
    counts = counts.withColumn("run", F.explode(run_offsets)).withColumn(
        "count", F.least(F.expr("count - run"), F.lit(_RUN))
    )
    num_blocks = max(1, math.ceil(rows / ROWS_PER_BLOCK))
    block_rows = counts.withColumn(
        "block", F.pmod(F.xxhash64(*names, "label", "run"), F.lit(num_blocks))
    )
    packed = (
        block_rows.repartition(2 * num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block bigint, data binary")
    )
    return block_rows, _checkpoint_blobs(packed)


def _bin_block(
    block: pa.Table, names: list[str], borders: list
) -> tuple[pa.Table, np.ndarray]:
    """Sort a block deterministically and return it with its binned points."""
    block = block.sort_by([(name, "ascending") for name in [*names, "label"]])
    bins = [
        np.searchsorted(feature_borders, block[name].to_numpy())
        for name, feature_borders in zip(names, borders)
    ]
    points = np.column_stack([*bins, block["label"].to_numpy()]).astype(np.uint16)
    return block, points.repeat(block["count"].to_numpy(), axis=0)


def _with_feature_columns(
    df: DataFrame, num_features: int
) -> tuple[DataFrame, list[str]]:
    feature_cols = {
        f"_feature_{i}": vector_to_array("features")[i] for i in range(num_features)
    }
    return df.withColumns(feature_cols), list(feature_cols)


def _checkpoint_blobs(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so it is read back row by row; Parquet would load thousands of large values at once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _repartition_and_group(df: DataFrame, keys: list[str], rows: int) -> GroupedData:
    """Group by `keys` with an explicit partition count so Spark does not coalesce partitions of few, packed rows."""
    num_partitions = max(
        3 * df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / _ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _row_indices_by_node(
    leaf_ids: np.ndarray, node_ids: Sequence[int]
) -> list[np.ndarray]:
    """Return the ascending indices of the rows assigned to each node in `node_ids`."""
    keys = np.sort(leaf_ids << 32 | np.arange(len(leaf_ids)))
    starts = np.asarray(node_ids, np.int64) << 32
    return [
        keys[lo:hi] & 2**32 - 1
        for lo, hi in zip(keys.searchsorted(starts), keys.searchsorted(starts + 2**32))
    ]


def _node_rng(seed: int, key: tuple) -> np.random.Generator:
    return np.random.default_rng([1, *key, seed])


def _node_key(payloads: pa.Table) -> tuple:
    return tuple(payloads[name][0].as_py() for name in _NODE)


def _serialize_points(points: np.ndarray) -> bytes:
    """Serialize points in column-major order, which compresses better."""
    return np.ascontiguousarray(points.T).tobytes()


def _deserialize_points(data: pa.BinaryScalar, num_features: int) -> np.ndarray:
    return np.ascontiguousarray(
        _deserialize_array(data, np.uint16).reshape(num_features + 1, -1).T
    )


def _deserialize_array(data: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(data.as_py(), dtype)
