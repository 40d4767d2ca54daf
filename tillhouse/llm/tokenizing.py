"""Shared utilities for byte-level tokenizers: loading tokenizer files and caching encodings per distinct word."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# Token IDs are serialized in binary values as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Size limits for the text a task encodes per batch and for its cache of words and their token IDs.
BATCH_BYTES = 4 << 20
CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 64

# The characters with Unicode's White_Space property.
_UNICODE_SPACE_CODE_POINTS = [
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))

Built = TypeVar("Built")
Encoder = Callable[[pa.Array], pa.Array]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def cache_per_worker(
    spark: SparkSession, path: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates `factory(file contents)` once per Python worker.

    The file is read on the driver and broadcast, so executors need no local copy. A worker retains the
    broadcast value, and the result cached in it, for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"text": Path(path).read_text("utf-8")}
    )

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(broadcast_state.value["text"])
        return broadcast_state.value["built"]

    return get_or_create


def encodes_words_independently(config: dict) -> bool:
    """Return whether all tokens are plain byte sequences that never span a word and the whitespace after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and config["model"]["type"] == "BPE"
        and not any(
            map(
                config["model"].get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in config["model"]["vocab"]) >= 256
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(WHITE_SPACE)
            for token in config["added_tokens"]
        )
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that is guaranteed to follow non-whitespace. No token spans such a boundary."""
    may_end_whitespace = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in (char.encode() for char in WHITE_SPACE):
        may_end_whitespace[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = True
    separator_indices = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[separator_indices] = ~may_end_whitespace[
        data[separator_indices - 2], data[separator_indices - 1]
    ]
    return is_word_start


class WordCache:
    """Encode texts word by word, calling `encode_words` only for cache misses.

    Once the cache reaches `capacity` bytes, new words are encoded but not cached.
    """

    def __init__(self, encode_words: Encoder, capacity: int = CACHE_BYTES):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = _mark_word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        result_indices = np.full(len(distinct_words), -1)
        result_indices[match_indices.drop_null().to_numpy()] = np.arange(
            len(cached_ids)
        )
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        if (
            len(new_words)
            and self._known.nbytes + new_words.nbytes + new_ids.nbytes <= self._capacity
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(result_indices)


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert a string or binary array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def library_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder for whole texts that uses the tokenizers library and adds no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids_per_text = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        )
        return pa.array(
            [np.array(ids, TOKEN_ID).tobytes() for ids in ids_per_text], pa.binary()
        )

    if not encodes_words_independently(json.loads(tokenizer_json)):
        return encode_texts
    # Byte-level tokens have one character per byte, while added tokens are plain text.
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    length_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_byte_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks to reduce tokenizer call overhead.

        Words are concatenated only where that preserves their boundary. Token byte lengths are then used to
        split the IDs by word.
        """
        data, offsets = flatten_bytes(pa.array(to_python_strings(words), pa.string()))
        is_chunk_boundary = ~_mark_word_starts(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids = []
        for chunk in to_python_strings(
            to_binary_array(data, offsets[is_chunk_boundary])
        ):
            ids += tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
        ids = np.array(ids, TOKEN_ID)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        )

    return WordCache(encode_words)
