"""Store a corpus as one token ID stream, ordered by doc_id, in patched frame-of-reference (PFOR) blocks.

A token folder contains two tables. Parquet is only the container format: it provides Spark's commit protocol,
so retried tasks leave no partial output, and it works on every file system that Spark supports.

    segments/   one row per run of consecutive documents: first_doc_id, n_tokens, doc_ids, doc_lengths,
                blocks (see `pfor`) and block_starts, the byte offset of each block
    index/      one row per segment: first_doc_id, n_tokens and start, its token offset in the full stream
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tillhouse.llm.frames import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    prepare_texts,
)
from tillhouse.llm.pfor import BLOCK_SIZE, pack, unpack
from tillhouse.llm.tokenizing import (
    BATCH_BYTES,
    TOKEN_ID,
    library_encoder,
    cache_per_worker,
)
from tillhouse.operators.ordering import RangePartitionedWindow

TOKENS_PER_SEGMENT = 1 << 17

SEGMENTS_SCHEMA = (
    "first_doc_id bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,"
    " blocks binary, block_starts array<bigint>"
)
INDEX_SCHEMA = "first_doc_id bigint, n_tokens bigint, start bigint"

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = 90,
    tokens_per_segment: int = TOKENS_PER_SEGMENT,
) -> None:
    """Encode each text with the tokenizers library, append `eos_token_id`, and write a new token folder.

    A null or empty text produces only the EOS token. Documents are never split across segments, regardless of
    length. Rows with a null doc_id are dropped and the rest are deduplicated by doc_id. Empty input produces
    a folder that reads back as empty.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, tokenizer_path, library_encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES)
        )
        for batch in split_batches_by_size(
            encoded, "ids", tokens_per_segment * TOKEN_ID.itemsize
        ):
            yield _build_segment(batch, eos_token_id, percentile)

    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with eager_shuffle_cleanup(spark):
        sorted_docs.mapInArrow(encode_segments, SEGMENTS_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{folder}/segments")
    segment_sizes = _read_segments(spark, folder).select("first_doc_id", "n_tokens")
    end_offsets = RangePartitionedWindow(segment_sizes, ["first_doc_id"]).sums(
        running={"end": F.col("n_tokens")}
    )
    end_offsets.select(
        *segment_sizes.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, start (token offset), n_tokens and ids (binary, little-endian 32-bit)."""

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            lengths = segment["doc_lengths"].values
            offsets = lengths_to_offsets(np.asarray(lengths))
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        _unpack_id_range(segment, 0, offsets[-1]), offsets
                    ),
                }
            )

    segments = _read_segments_with_offsets(spark, folder, _read_index(spark, folder))
    return segments.mapInArrow(
        unpack_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read token offsets [start, stop) as one (start, ids) row per segment, unpacking only the blocks needed."""

    def unpack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            segment_start = segment["start"].as_py()
            local_start = max(start - segment_start, 0)
            local_stop = min(stop - segment_start, segment["n_tokens"].as_py())
            yield pa.record_batch(
                {
                    "start": [segment_start + local_start],
                    "ids": [
                        _unpack_id_range(segment, local_start, local_stop).tobytes()
                    ],
                }
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    filtered_index = _read_index(spark, folder).filter(overlaps)
    min_doc_id, max_doc_id = filtered_index.agg(
        F.min("first_doc_id"), F.max("first_doc_id")
    ).first()
    segments = _read_segments_with_offsets(spark, folder, filtered_index).filter(
        F.col("first_doc_id").between(min_doc_id, max_doc_id)
    )
    return segments.mapInArrow(unpack_slices, "start bigint, ids binary")


def _build_segment(
    documents: pa.RecordBatch, eos_token_id: int, percentile: float
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(documents["ids"])
    offsets //= TOKEN_ID.itemsize
    ids = np.insert(data.view(TOKEN_ID), offsets[1:], eos_token_id)
    blocks, block_starts = pack(ids, percentile)
    return pa.record_batch(
        {
            "first_doc_id": documents["doc_id"][:1],
            "n_tokens": [len(ids)],
            "doc_ids": to_list_array(documents["doc_id"], [0, len(documents)]),
            "doc_lengths": to_list_array(np.diff(offsets) + 1, [0, len(documents)]),
            "blocks": to_binary_array(blocks, [0, len(blocks)]),
            "block_starts": to_list_array(block_starts, [0, len(block_starts)]),
        }
    )


def _unpack_id_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    block_starts = np.asarray(segment["block_starts"].values)[
        start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 1
    ]
    return unpack(np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts)[
        start % BLOCK_SIZE :
    ][: stop - start]


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_segments_with_offsets(
    spark: SparkSession, folder: str, index: DataFrame
) -> DataFrame:
    return _read_segments(spark, folder).join(
        broadcast_if_small(index.drop("n_tokens")), "first_doc_id"
    )
