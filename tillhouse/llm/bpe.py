"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be split
between them. Combined with pre-tokenization, these boundaries produce short fragments that can be encoded
independently. Each task merges all its fragments in vectorized passes and concatenates their token ids.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tillhouse.llm.frames import (
    deduplicate_by_key,
    repartition_if_needed,
    prepare_texts,
)
from tillhouse.llm.tokenizing import (
    BATCH_BYTES,
    TOKEN_ID,
    WHITE_SPACE,
    WordCache,
    encodes_words_independently,
    cache_per_worker,
    to_python_strings,
)

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents into doc_id, n_tokens and ids (binary, little-endian 32-bit).

    The ids match those of the tokenizers library. No special tokens are added, but any that appear in the text
    map to their ids. `with_decoded` adds a `decoded` column with the round-tripped text. Null or empty text
    produces no ids, and text is never truncated. Rows with a null doc_id are dropped, and the rest are
    deduplicated by doc_id.
    """
    get_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids = get_codec().encode(batch["text"])
            token_counts = (
                np.asarray(pc.binary_length(ids), np.int64) // TOKEN_ID.itemsize
            )
            decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "ids": ids,
                    **decoded,
                }
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return repartition_if_needed(prepare_texts(docs)).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, text), keeping special tokens in the text.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return deduplicate_by_key(ids_df, "doc_id").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], "ByteBpe"]:
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    if config["model"].get("ignore_merges") or not encodes_words_independently(config):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return cache_per_worker(df.sparkSession, tokenizer_path, ByteBpe)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code points, and the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


class ByteBpe:
    """Byte-level BPE codec built from a tokenizer file. `encode` and `decode` operate on Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        char_to_byte = _build_char_to_byte_map()
        vocab = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if token not in special_tokens
        }

        self._joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for token in id_to_bytes.values() for pair in zip(token, token[1:])
        }:
            self._joinable[left, right] = True
        self._byte_ids = np.array(
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(pairs), _NO_MERGE)

        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self._specials = pa.array(list(special_tokens), pa.string())
        self._special_ids = np.array([*special_tokens.values()], int)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(
            SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}")
            .replace(r"\s", f"[{WHITE_SPACE}]")
            .replace(r"\S", f"[^{WHITE_SPACE}]")
        )
        self.encode = WordCache(self._encode_words)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError("Token ids take four bytes each.")
        clamped_ids = np.minimum(data.view(TOKEN_ID), len(self._spellings) - 1)
        text, token_starts = flatten_bytes(self._spellings.take(clamped_ids))
        return pa.array(
            to_python_strings(
                to_binary_array(text, token_starts[offsets // TOKEN_ID.itemsize])
            ),
            pa.string(),
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that can never merge with the preceding byte."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def _split(self, word: str) -> list[str]:
        parts = self._special_pattern.split(word)
        pretokens = self._pattern.findall(parts[0])
        for special_token, plain_text in zip(parts[1::2], parts[2::2]):
            pretokens += [special_token, *self._pattern.findall(plain_text)]
        return pretokens

    def _encode_words(self, words: pa.Array) -> pa.Array:
        split_words = [self._split(word) for word in to_python_strings(words)]
        pretokens = pa.array(
            [pretoken for word in split_words for pretoken in word], pa.string()
        )
        data, offsets = flatten_bytes(pretokens)
        is_boundary = self.forced_cuts(data)
        is_boundary[offsets[:-1]] = True

        token_ids = np.full(len(data), -1)
        is_plain = np.ones(len(data), bool)
        special_matches = pc.index_in(pretokens, self._specials)
        special_indices = np.flatnonzero(np.asarray(special_matches.is_valid()))
        token_ids[offsets[special_indices]] = self._special_ids[
            np.asarray(special_matches.drop_null())
        ]
        is_plain[
            concat_ranges(offsets[special_indices], np.diff(offsets)[special_indices])
        ] = False
        for positions, ids in self._merge(
            np.flatnonzero(is_plain),
            self._byte_ids[data[is_plain]],
            is_boundary[is_plain],
        ):
            token_ids[positions] = ids

        word_starts = offsets[lengths_to_offsets([len(word) for word in split_words])]
        return to_binary_array(
            token_ids[token_ids >= 0].astype(TOKEN_ID),
            lengths_to_offsets(token_ids >= 0)[word_starts],
        )

    def _merge(
        self, positions: np.ndarray, ids: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly apply each fragment's lowest-rank merge, yielding (positions, ids) as fragments finish."""
        while len(ids):
            pairs = ids[:-1] << 32 | ids[1:]
            pair_indices = np.searchsorted(self._pairs, pairs)
            can_merge = (self._pairs[pair_indices] == pairs) & ~is_boundary[1:]
            ranks = np.append(
                np.where(can_merge, self._pair_ranks[pair_indices], _NO_MERGE),
                _NO_MERGE,
            )
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_boundary))[
                np.cumsum(is_boundary) - 1
            ]
            is_active = min_ranks != _NO_MERGE
            yield positions[~is_active], ids[~is_active]

            left_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge alternate pairs starting from the left.
            run_starts = np.maximum.accumulate(
                left_indices
                * mark_run_starts(left_indices - np.arange(len(left_indices)))
            )
            left_indices = left_indices[(left_indices - run_starts) % 2 == 0]
            ids[left_indices] = self._merged_ids[ranks[left_indices]]
            is_active[left_indices + 1] = False
            positions = positions[is_active]
            ids = ids[is_active]
            is_boundary = is_boundary[is_active]
