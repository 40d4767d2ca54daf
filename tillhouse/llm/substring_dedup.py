"""Exact substring deduplication: remove repeats of long byte strings, using one suffix array per shard.

A *window* is a substring of `min_bytes` bytes. A suffix array only finds duplicate windows within its own
shard, so the data is partitioned by content rather than by document:

1. A window's *anchor* is its minimizer, the smallest hash of its shorter substrings, so identical windows have
   the same anchor. Consecutive windows with the same anchor form a *piece*. A piece whose anchor occurs only
   once contains no duplicates.
2. The remaining pieces are sharded by anchor. Each shard's suffix array and longest common prefix (LCP) array
   group identical windows, and every occurrence after the first is a duplicate.
3. Frequent anchors are salted across several shards to avoid skew. These shards emit their first occurrences
   as sorted runs, which are merged by binary search to find cross-shard duplicates.

Hashes only determine where bytes are compared, so the result is exact.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    split_batches_by_size,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tillhouse.llm.frames import (
    Workspace,
    join_wide_rows,
    repartition_if_needed,
    stored,
    prepare_texts,
)
from tillhouse.llm.suffix_array import SuffixArray, sliding_uint64
from tillhouse.operators.joins import lookup_join

BYTES_PER_SHARD = 2 << 20
PIECES_PER_PART = 1024

_BATCH_BYTES = 1 << 16

# Shard output: duplicate spans, plus sorted runs of windows to be merged by `bucket`.
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_SHARD_RESULT_SCHEMA = f"{_SPANS_SCHEMA}, bucket bigint, run binary"


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    bytes_per_shard: int = BYTES_PER_SHARD,
    pieces_per_part: int = PIECES_PER_PART,
) -> DataFrame:
    """Return doc_id, n_bytes, spans (see `find_repeated_spans`) and kept (the bytes outside the spans) per document.

    A span may split a multibyte character, so `kept` is binary. A null or empty text has no bytes, and a text
    shorter than `min_bytes` is unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = prepare_texts(docs)
    spans = find_repeated_spans(texts, min_bytes, bytes_per_shard, pieces_per_part)
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    joined = texts.join(spans.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.col("text").cast("binary").alias("bytes"),
        F.coalesce("spans", empty_spans).alias("spans"),
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "bytes", bytes_per_shard):
            data, offsets = flatten_bytes(batch["bytes"])
            starts, ends = map(np.asarray, batch["spans"].flatten().flatten())
            counts = np.asarray(pc.list_value_length(batch["spans"]))
            keep_mask = np.ones(len(data), bool)
            keep_mask[
                concat_ranges(np.repeat(offsets[:-1], counts) + starts, ends - starts)
            ] = False
            kept_bytes = to_binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)],
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "kept": kept_bytes,
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return joined.mapInArrow(remove_spans, schema)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    bytes_per_shard: int = BYTES_PER_SHARD,
    pieces_per_part: int = PIECES_PER_PART,
) -> DataFrame:
    """Return (doc_id, spans) for documents with duplicates: sorted, maximal (start, end) ranges of repeated UTF-8 bytes.

    A byte is repeated if it lies in a window that also occurs earlier, either in a document with a smaller id or at a
    lower offset in the same one. Windows may overlap but never cross documents, and are matched on the original input.
    """
    texts = prepare_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        with Workspace(docs.sparkSession) as temp_workspace:
            pieces = temp_workspace.store(
                _split_into_pieces(repartition_if_needed(texts), min_bytes)
            )
            repeated_anchors = (
                pieces.groupBy("anchor")
                .agg(F.sum("occurrences").alias("count"))
                .filter("count > 1")
            )
            repeated_anchors = repeated_anchors.select(
                "anchor", F.ceil(F.col("count") / pieces_per_part).alias("parts")
            )
            candidates = workspace.store(
                lookup_join(
                    pieces.drop("occurrences"),
                    temp_workspace.store(repeated_anchors),
                    "anchor",
                )
            )
        shard_results = workspace.store(
            _search_shards(texts, candidates, min_bytes, bytes_per_shard, workspace)
        )

        def merge_bucket(runs: pa.Table) -> pa.Table:
            return _merge_runs(runs["run"].to_pylist(), min_bytes)

        cross_shard_spans = (
            shard_results.filter("run IS NOT NULL")
            .groupBy("bucket")
            .applyInArrow(merge_bucket, _SPANS_SCHEMA)
        )
        return stored(
            _merge_document_spans(
                shard_results.filter("run IS NULL")
                .select(cross_shard_spans.columns)
                .union(cross_shard_spans)
            )
        )


def _split_into_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return (doc_id, start, windows, anchor, occurrences) per piece. `occurrences` is 2 if the anchor repeats within it."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            hashes, anchors = _compute_minimizers(data, min_bytes)
            is_boundary = np.append(mark_run_starts(anchors), True)
            is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_bytes + 1] = True
            boundaries = np.flatnonzero(is_boundary)
            # Cap the piece length, since repetitive text can keep the same anchor indefinitely.
            piece_counts = -(-np.diff(boundaries) // min_bytes)
            starts = np.repeat(
                boundaries[:-1], piece_counts
            ) + min_bytes * concat_ranges(0, piece_counts)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            window_counts = np.diff(starts, append=len(anchors))
            anchor_repeats = np.append(
                (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_boundary[1:-1], False
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "occurrences": 1
                + np.logical_or.reduceat(anchor_repeats, starts).astype(np.int32),
            }
            yield pa.record_batch(columns).filter(
                starts + min_bytes <= offsets[doc_indices + 1]
            )

    eligible_texts = texts.filter(F.octet_length("text") >= min_bytes)
    return eligible_texts.mapInArrow(
        extract_pieces,
        "doc_id bigint, start int, windows int, anchor bigint, occurrences int",
    )


def _compute_minimizers(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the short substring at each position, and the minimum of those hashes in each window."""
    width = min(8, min_bytes)
    hashes = sliding_uint64(data)[: len(data) - width + 1] >> np.uint64(64 - 8 * width)
    while 4 * width <= min_bytes:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width
    minimizers, covered = hashes, 1
    while step := min(covered, min_bytes - width + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return hashes, minimizers


def _search_shards(
    texts: DataFrame,
    candidates: DataFrame,
    min_bytes: int,
    bytes_per_shard: int,
    workspace: Workspace,
) -> DataFrame:
    length = F.col("windows") + (min_bytes - 1)
    is_salted = F.col("parts") > 1
    sizes = candidates.agg(
        F.sum(length), F.sum(F.when(is_salted, F.col("windows"))) * min_bytes
    ).first()
    shard_count, bucket_count = (
        math.ceil((size or 1) / bytes_per_shard) for size in sizes
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), "parts")
    shard = F.pmod(F.xxhash64("anchor", salt), F.lit(shard_count))
    piece = F.struct(
        "start",
        length.alias("length"),
        shard.alias("shard"),
        is_salted.alias("is_spread"),
    )
    pieces_by_doc = workspace.store(
        candidates.groupBy("doc_id").agg(F.collect_list(piece).alias("pieces"))
    )
    joined = join_wide_rows(
        texts.select("doc_id", F.col("text").cast("binary")), pieces_by_doc, "doc_id"
    )
    extracted_pieces = joined.select("doc_id", "text", F.inline("pieces")).select(
        "shard",
        "doc_id",
        "start",
        "is_spread",
        F.substring("text", F.col("start") + 1, F.col("length")).alias("bytes"),
    )

    def sort_and_search(pieces: pa.Table) -> pa.Table:
        return _search_shard(
            pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")]),
            min_bytes,
            bucket_count,
        )

    return extracted_pieces.groupBy("shard").applyInArrow(
        sort_and_search, _SHARD_RESULT_SCHEMA
    )


def _search_shard(pieces: pa.Table, min_bytes: int, bucket_count: int) -> pa.Table:
    """Return a shard's duplicate spans and sorted runs. `pieces` must be in corpus order; only first copies are indexed."""
    doc_ids = np.asarray(pieces["doc_id"])
    starts = np.asarray(pieces["start"], np.int64)
    encoded = pc.dictionary_encode(pieces["bytes"].combine_chunks())
    data, offsets = flatten_bytes(encoded.dictionary)
    codes = np.asarray(encoded.indices)
    is_duplicate_piece = ~mark_run_starts(np.maximum.accumulate(codes))
    piece_spans = _merge_sorted_spans(
        doc_ids[is_duplicate_piece],
        starts[is_duplicate_piece],
        np.diff(offsets)[codes[is_duplicate_piece]],
    )

    suffixes = SuffixArray(data, offsets)
    windows = suffixes.order[suffixes.remaining[suffixes.order] >= min_bytes]
    first_positions = np.minimum.reduceat(
        windows,
        np.flatnonzero(suffixes.common_prefixes(min_bytes)[windows] < min_bytes),
    )
    is_duplicate_window = suffixes.remaining >= min_bytes
    is_duplicate_window[first_positions] = False

    def to_doc_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_ids = suffixes.string_at[positions]
        return (
            doc_ids[~is_duplicate_piece][piece_ids],
            starts[~is_duplicate_piece][piece_ids] + positions - offsets[piece_ids],
        )

    window_spans = _merge_sorted_spans(
        *to_doc_offsets(np.flatnonzero(is_duplicate_window)), min_bytes
    )
    salted_positions = first_positions[
        np.asarray(pieces["is_spread"])[~is_duplicate_piece][
            suffixes.string_at[first_positions]
        ]
    ]
    run = np.empty(len(salted_positions), _run_entry_dtype(min_bytes))
    run["window"] = (
        sliding_window_view(data, min_bytes)[salted_positions]
        .view(f"S{min_bytes}")
        .ravel()
    )
    run["doc_id"], run["start"] = to_doc_offsets(salted_positions)
    return pa.concat_tables(
        [piece_spans, window_spans, _partition_run(run, bucket_count)],
        promote_options="default",
    )


def _run_entry_dtype(min_bytes: int) -> np.dtype:
    return np.dtype([("window", f"S{min_bytes}"), ("doc_id", "<i8"), ("start", "<i4")])


def _partition_run(run: np.ndarray, bucket_count: int) -> pa.Table:
    """Hash-partition a sorted run by window, so merging needs no shared range boundaries. Each partition stays sorted."""
    buckets = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, run["window"].tolist()), np.int64, len(run)
        )
        % bucket_count
    )
    sort_order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[sort_order]))
    partitions = to_binary_array(run[sort_order], np.append(bucket_starts, len(run)))
    return pa.table({"bucket": buckets[sort_order[bucket_starts]], "run": partitions})


def _merge_runs(serialized_runs: list[bytes], min_bytes: int) -> pa.Table:
    """Merge sorted runs of distinct windows pairwise. If a window is in both, report the later occurrence as a duplicate."""
    runs = deque(
        np.frombuffer(run, _run_entry_dtype(min_bytes)).copy()
        for run in serialized_runs
    )
    duplicates = [runs[0][:0]]
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        insertion_points = np.searchsorted(left["window"], right["window"])
        in_both = left["window"].take(insertion_points, mode="clip") == right["window"]
        existing = left[insertion_points[in_both]]
        incoming = right[in_both]
        same_document = incoming["doc_id"] == existing["doc_id"]
        is_earlier = np.where(
            same_document,
            incoming["start"] < existing["start"],
            incoming["doc_id"] < existing["doc_id"],
        )
        left[insertion_points[in_both][is_earlier]] = incoming[is_earlier]
        duplicates += [existing[is_earlier], incoming[~is_earlier]]
        runs.append(np.insert(left, insertion_points[~in_both], right[~in_both]))
    doc_ids, starts = (
        np.concatenate([entries[name] for entries in duplicates], dtype=np.int64)
        for name in ("doc_id", "start")
    )
    sort_order = np.lexsort((starts, doc_ids))
    return _merge_sorted_spans(doc_ids[sort_order], starts[sort_order], min_bytes)


def _merge_sorted_spans(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Table:
    """Merge overlapping or adjacent spans. Starts and ends must both be ascending within each document."""
    ends = starts + lengths
    is_span_start = mark_run_starts(doc_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return pa.table(
        {
            "doc_id": doc_ids[is_span_start],
            "start": starts[is_span_start],
            "end": ends[np.roll(is_span_start, -1)],
        }
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into a sorted array."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opens_at",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    merged = with_starts.select(
        "doc_id", "end", F.max("opens_at").over(window_spec).alias("start")
    )
    merged = merged.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
