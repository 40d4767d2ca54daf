"""Shingle sets, b-bit MinHash signatures and multi-index hashing for Hamming distance search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tillhouse.llm.arrays import (
    split_batches_by_size,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    hash_words,
)

_BATCH_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all pairs of signatures that differ in at most `max_distance` of their `size` symbols.

    Each signature is split into `chunks` chunks. By the pigeonhole principle, such a pair differs in at most
    `max_distance // chunks` symbols of some chunk. Each choice of that many mismatch positions in a chunk gives
    one key, built from the remaining symbols, so the pair is guaranteed to share a key (Norouzi et al., 2012).

    Most pairs slightly beyond `max_distance` also share a key. With the defaults, two sets with a Jaccard
    similarity of 0.8 differ in 19 symbols on average and have a false negative probability of 4e-8.
    """

    size: int = 96
    bits: int = 16
    chunks: int = 16
    max_distance: int = 31

    def __post_init__(self):
        if (
            self.size % self.chunks
            or not 0 <= self.max_distance < self.size
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "Chunks must divide the size, the distance be below it, and a symbol have 1 to 16 bits."
            )

    @property
    def errors_per_chunk(self) -> int:
        return self.max_distance // self.chunks

    def keys(self, signatures: DataFrame, *columns: str) -> DataFrame:
        """Explode each `signature` into one row per index key, returning `columns` and `key`."""
        chunk_width = self.size // self.chunks
        symbols_per_key = chunk_width - self.errors_per_chunk
        chunks = (
            range(start, start + chunk_width)
            for start in range(0, self.size, chunk_width)
        )
        patterns = str(
            [
                list(pattern)
                for chunk in chunks
                for pattern in combinations(chunk, symbols_per_key)
            ]
        )
        exploded_patterns = F.posexplode(
            F.from_json(F.lit(patterns), "array<array<int>>")
        ).alias("number", "pattern")
        symbols = [
            F.col("signature")[F.col("pattern")[i]] for i in range(symbols_per_key)
        ]
        return signatures.select(*columns, "signature", exploded_patterns).select(
            *columns, F.xxhash64("number", *symbols).alias("key")
        )

    def share_a_key(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the columns of `other_signatures` that share an index key with `signature`."""
        mismatches = (other_signatures != signature[:, None]).reshape(
            self.chunks, self.size // self.chunks, -1
        )
        return (mismatches.sum(axis=1, dtype=np.uint16) <= self.errors_per_chunk).any(
            axis=0
        )


def compute_sketches(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Return doc_id, n_shingles, set_id (a 128-bit hash of the shingle set) and MinHash signature per document."""
    permutations, mix_multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(2, index.size), dtype=np.uint32
        )
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        hashes = shingles.astype(np.uint32)
        min_hashes = np.full(index.size, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = (
                permutations[:, None] * hashes[start : start + _SHINGLES_PER_BATCH]
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return ((min_hashes * mix_multipliers) >> (32 - index.bits)).astype(np.int16)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
            symbols = np.concatenate(
                [compute_signature(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_id": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": to_list_array(
                        symbols, np.arange(len(shingle_sets) + 1) * index.size
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, set_id binary, signature array<smallint>",
    )


def with_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `text` column with `shingles`, the distinct 64-bit hashes of its word shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
            column = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", column)

    return df.mapInArrow(
        shingle_batches,
        df.drop("text").schema.toNullable().add("shingles", ArrayType(LongType())),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Fewer than `shingle_words` words form a single shingle."""
    word_hashes, offsets = hash_words(texts)
    hashes_by_length = [word_hashes[:0], word_hashes]
    for length in range(2, shingle_words + 1):
        hashes_by_length.append(
            combine_hashes(hashes_by_length[-1][:-1], word_hashes[length - 1 :])
        )
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        length = min(end - start, shingle_words)
        sorted_hashes = np.sort(hashes_by_length[length][start : end - length + 1])
        shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
    return shingle_sets
