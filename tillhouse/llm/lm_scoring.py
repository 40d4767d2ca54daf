"""Score every document with an n-gram language model trained on the corpus itself.

The model keeps every n-gram, so it grows with the corpus and is never collected or broadcast. Instead:

1. Documents are hash-partitioned into blocks of bounded size. Each block counts its distinct n-grams, sorts
   their keys and sends each key range to the shard that owns it.
2. Each shard sums the counts and returns the totals for each block's keys, in request order.
3. Each block uses the responses to build the part of the backoff automaton its texts can reach, then scores them.

Shards own hash ranges of whole n-grams, and a block requests each only once, so frequent words cause no skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, mark_run_starts
from tillhouse.llm.backoff_automaton import BackoffAutomaton, Ngrams, Smoothing
from tillhouse.llm.frames import deduplicate_by_key, coalesce_empty, stored

BYTES_PER_BLOCK = 6 << 20

# Per-document overhead used when sizing blocks. It limits the number of very short documents in a block.
_DOCUMENT_BYTES = 16

_COUNT_REQUEST_SCHEMA = "block int, shard int, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block int, shard int, counts binary, tokens bigint, vocabulary bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Train on all documents except those where `held_out` is true, then score every document.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigram
    log10 probability), score (log10 probability under the full model) and perplexity. Tokens are ASCII-lowercased
    words plus one end token; a null or empty text has only the end token. Without training data, every token is
    out of vocabulary and scores are 0. Rows with a null doc_id are dropped, and the rest are deduplicated by
    doc_id; identical texts with different ids count separately. N-grams are identified by 63-bit hashes.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        coalesce_empty("text").alias("text"),
        is_held_out.alias("held_out"),
    )
    texts = deduplicate_by_key(texts, "doc_id")
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _DOCUMENT_BYTES)).first()[0] or 0
    )
    block_count = max(
        math.ceil(total_bytes / bytes_per_block),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shard_count = block_count * max(order - 1, 1)
    blocks = texts.withColumn("block", F.pmod(F.hash("doc_id"), F.lit(block_count)))

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, order, shard_count)

    requests = blocks.groupBy("block").applyInArrow(
        request_counts, _COUNT_REQUEST_SCHEMA
    )
    responses = stored(
        requests.groupBy("shard").applyInArrow(
            _build_count_responses, _COUNT_RESPONSE_SCHEMA
        )
    )
    train_tokens, vocab_size = (
        total or 0
        for total in responses.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ngrams = Ngrams(block["text"].combine_chunks(), order)
        counts = np.empty(len(ngrams.keys), np.int64)
        counts[np.argsort(ngrams.keys)] = np.concatenate(
            _unpack_byte_planes(block_responses.sort_by("shard")["counts"])
        )
        automaton = BackoffAutomaton(
            ngrams, counts, train_tokens, vocab_size, smoothing
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": ngrams.lengths,
                "n_known": ngrams.per_text(np.sign(automaton.counts[ngrams.tokens])),
                "train_tokens": np.full(len(block), train_tokens, np.int64),
                "base_score": ngrams.per_text(automaton.root_weights[ngrams.tokens]),
                "score": ngrams.per_text(automaton.traverse(ngrams.tokens)),
            }
        )

    scored = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _build_count_requests(block: pa.Table, order: int, shard_count: int) -> pa.Table:
    """Build one request per shard with the block's delta-encoded keys in that range and their training counts."""
    ngrams = Ngrams(block["text"].combine_chunks(), order)
    sort_indices = np.argsort(ngrams.keys)
    keys = ngrams.keys[sort_indices]
    counts = ngrams.counts(~np.asarray(block["held_out"]))[sort_indices]
    shards = ((keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)).astype(
        np.int32
    )
    shard_starts = np.flatnonzero(mark_run_starts(shards))
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[shard_starts] = keys[shard_starts]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shards[shard_starts],
            "keys": _pack_byte_planes(np.split(deltas, shard_starts[1:])),
            "counts": _pack_byte_planes(np.split(counts, shard_starts[1:])),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return the total counts of each request's keys. The first row also has the shard's token and vocabulary counts."""
    requested_keys = [
        np.cumsum(deltas) for deltas in _unpack_byte_planes(questions["keys"])
    ]
    encoded_keys = pc.dictionary_encode(pa.array(np.concatenate(requested_keys)))
    codes = np.asarray(encoded_keys.indices)
    totals = np.zeros(len(encoded_keys.dictionary), np.uint64)
    np.add.at(totals, codes, np.concatenate(_unpack_byte_planes(questions["counts"])))
    unigram_totals = totals[np.asarray(encoded_keys.dictionary) & np.uint64(1) == 1]
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": _pack_byte_planes(
                np.split(
                    totals[codes],
                    lengths_to_offsets([len(keys) for keys in requested_keys])[1:-1],
                )
            ),
            "tokens": is_first * int(unigram_totals.sum()),
            "vocabulary": is_first * np.count_nonzero(unigram_totals),
        }
    )


def _pack_byte_planes(arrays: list[np.ndarray]) -> pa.Array:
    """Serialize integer arrays with byte-stream-split encoding so their leading zeros compress well in the shuffle."""
    return pa.array(
        [
            array.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
            for array in arrays
        ],
        pa.binary(),
    )


def _unpack_byte_planes(buffers: pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
        for buffer in buffers.to_pylist()
    ]
