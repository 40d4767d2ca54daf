"""Approximate maximum inner product search with a permutation index (Amato et al., 2014).

Each vector is represented by an ordered list of its nearest pivots, and is added to each of those pivots'
inverted files along with the pivot's position. Vectors with similar directions have similar pivot orderings.
A query reads the inverted files of its nearest pivots, ranks the entries by Spearman's footrule distance,
and computes exact scores only for the top candidates.

Each shard has its own inverted files and a bounded size regardless of the vector values, so duplicate
vectors cannot cause skew. Queries are grouped into blocks, and every block is run against every shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_lists, lengths_to_offsets
from tillhouse.llm.frames import deduplicate_by_key, stored
from tillhouse.operators.ordering import top_per_group

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 1024

# The arrays that make up a stored shard. `members` and `positions` hold the concatenated inverted files.
_SHARD_ARRAY_DTYPES = {
    "ids": "<i8",
    "vectors": "<f8",
    "file_starts": "<i8",
    "members": "<i4",
    "positions": "<i2",
}
_CALIBRATION_VECTORS = 64


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded vector index consisting of unit-length pivots and a stored table with one row per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 1024,
        prefix: int = 128,
        vectors_per_shard: int = VECTORS_PER_SHARD,
    ) -> "PermutationIndex":
        """Sample `pivots` vectors as pivots and index each valid (vec_id, embedding) by its `prefix` nearest ones."""
        vectors = filter_valid_vectors(embeddings)
        row_count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
        pivot_vectors = np.unique(
            _normalize(_to_matrix(sample["embedding"], dim or 1)), axis=0
        )
        prefix, shard_count = min(prefix, math.ceil(len(pivot_vectors) / 2)), max(
            1, math.ceil(row_count / vectors_per_shard)
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            return _index_shard(shard.sort_by("vec_id"), pivot_vectors, prefix)

        schema = ", ".join(
            ["shard int", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
        )
        shards = (
            vectors.withColumn("shard", _hash_partition_id(shard_count))
            .groupBy("shard")
            .applyInArrow(build_shard, schema)
        )
        return cls(pivot_vectors, prefix, stored(shards), shard_count)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        candidates: int | None = None,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each valid query's approximate top `k`: query_id, rank (1-based), vec_id and score (exact inner product).

        For each query and shard, `candidates` vectors (default 20 * k) are scored exactly. The query's own id is
        excluded, and ties go to the smaller vec_id. If there are fewer than k other vectors, all are returned.
        """
        queries = filter_valid_vectors(queries)
        pivots = self.pivots
        prefix = self.prefix
        block_count = max(1, math.ceil(queries.count() / queries_per_block))
        replicated_queries = queries.withColumn(
            "block", _hash_partition_id(block_count)
        ).withColumn("shard", _explode_partition_ids(self.shard_count))
        replicated_shards = self.shards.withColumn(
            "block", _explode_partition_ids(block_count)
        )

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard, block, pivots, prefix, k, max(k, candidates or 20 * k)
            )

        results = replicated_shards.groupBy("shard", "block").cogroup(
            replicated_queries.groupBy("shard", "block")
        )
        results = results.applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score double"
        )
        return top_per_group(results, ["query_id"], "score", "vec_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(
        self, queries: DataFrame, k: int = 20, candidates: int | None = None
    ) -> float:
        """Return the recall@k of `search` against brute-force search, or 1 if there are no true neighbours."""
        ground_truth = self.search(queries, k, candidates=2**31).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, k, candidates), ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.avg(F.col("rank").isNotNull().cast("int")), F.lit(1.0))
        ).first()[0]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate (vec_id, embedding) by id and drop vectors that are null, zero, or have a null or non-finite component.

    Vectors may differ in dimension: shorter ones are treated as zero-padded.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return deduplicate_by_key(vectors, "vec_id").filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _hash_partition_id(partition_count: int) -> Column:
    return F.pmod(F.hash("vec_id", F.lit(partition_count)), F.lit(partition_count))


def _explode_partition_ids(partition_count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(partition_count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim`. Truncated components would only be multiplied by zero."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _compute_prefixes(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's `prefix` nearest pivots, nearest first."""
    neg_scores = -vectors @ pivots.T
    nearest = np.argpartition(neg_scores, prefix - 1, axis=1)[:, :prefix]
    return np.take_along_axis(
        nearest, np.argsort(np.take_along_axis(neg_scores, nearest, 1), axis=1), 1
    )


def _build_inverted_files(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> dict[str, np.ndarray]:
    """Build each pivot's inverted file: the rows whose prefix contains the pivot, and its position in each prefix."""
    nearest = (
        _compute_prefixes(vectors, pivots, prefix)
        .ravel()
        .astype(np.min_scalar_type(len(pivots)))
    )
    members, positions = np.divmod(np.argsort(nearest, kind="stable"), prefix)
    file_starts = lengths_to_offsets(np.bincount(nearest, minlength=len(pivots)))
    return {"file_starts": file_starts, "members": members, "positions": positions}


def _index_shard(shard: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    vectors = _to_matrix(shard["embedding"], pivots.shape[1])
    arrays = {
        "ids": np.asarray(shard["vec_id"]),
        "vectors": vectors,
        **_build_inverted_files(vectors, pivots, prefix),
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": shard["shard"][:1], **serialized})


def _footrule_distances(
    query_prefixes: np.ndarray, inverted_files: dict[str, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each query's footrule distances to all indexed vectors. A pivot missing from a prefix ranks just after it.

    Two disjoint prefixes have distance prefix * (prefix + 1). Each shared pivot reduces that by
    2 * (prefix - position), using the later of its two positions.
    """
    prefix = query_prefixes.shape[1]
    sizes = np.diff(inverted_files["file_starts"])
    weights = np.zeros(
        (len(sizes), len(inverted_files["members"]) // prefix),
        np.min_scalar_type(prefix),
    )
    weights[np.repeat(np.arange(len(sizes)), sizes), inverted_files["members"]] = (
        prefix - inverted_files["positions"]
    )
    query_weights = np.arange(prefix, 0, -1, dtype=weights.dtype)[:, None].repeat(
        weights.shape[1], axis=1
    )
    for nearest in query_prefixes:
        pivot_weights = weights[nearest]
        overlap = np.minimum(pivot_weights, query_weights, out=pivot_weights).sum(
            axis=0, dtype=np.min_scalar_type(prefix**2)
        )
        yield prefix * (prefix + 1) - 2 * overlap.astype(np.int32)


def _estimate_inner_products(
    query: np.ndarray, distances: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Estimate inner products from footrule distances, preserving the ranking among vectors of equal norm.

    Distances only reflect angles, so they are calibrated against a sample of exact cosines, then scaled by the norms.
    """
    sample = slice(None, None, math.ceil(len(vectors) / _CALIBRATION_VECTORS))
    cosines = vectors[sample] @ query / norms[sample]
    slope = (cosines.std() + 1e-3) / (distances[sample].std() + 1)
    return norms * (cosines.mean() + slope * (distances[sample].mean() - distances))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values, largest first, breaking ties by the smaller index."""
    cutoff = np.partition(values, -k)[-k] if k < len(values) else -np.inf
    indices = np.flatnonzero(values >= cutoff)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    pivots: np.ndarray,
    prefix: int,
    k: int,
    candidates: int,
) -> pa.Table:
    """Return the top k matches in one shard for each query in a block."""
    query_ids, vec_ids, scores = [], [], []
    if shard.num_rows and block.num_rows:
        arrays = {
            name: np.frombuffer(shard[name][0].as_py(), dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        ids = arrays["ids"]
        vectors = arrays["vectors"].reshape(-1, pivots.shape[1])
        queries = _to_matrix(block["embedding"], pivots.shape[1])
        norms = _norms(vectors)
        distances = _footrule_distances(
            _compute_prefixes(queries, pivots, prefix), arrays
        )
        for query_id, query, query_norm, query_distances in zip(
            block["vec_id"].to_pylist(), queries, _norms(queries), distances
        ):
            candidate_rows = np.sort(
                _top_k_indices(
                    _estimate_inner_products(
                        query / (query_norm or 1), query_distances, vectors, norms
                    ),
                    candidates + 1,
                )
            )
            candidate_rows = candidate_rows[ids[candidate_rows] != query_id]
            exact_scores = (vectors[candidate_rows] * query).sum(axis=1)
            top_indices = _top_k_indices(exact_scores, k)
            query_ids += [query_id] * len(top_indices)
            vec_ids += ids[candidate_rows[top_indices]].tolist()
            scores += exact_scores[top_indices].tolist()
    columns = (
        pa.array(query_ids, pa.int64()),
        pa.array(vec_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"])
