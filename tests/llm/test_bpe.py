from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, collect_by_id, read_values_by_id
from tillhouse.llm.bpe import ByteBpe, decode_documents, encode_documents
from tillhouse.llm.queries import bpe_round_trip
from tillhouse.llm.tokenizing import (
    WHITE_SPACE,
    WordCache,
    library_encoder,
    get_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *WHITE_SPACE,
    " ",
    "  ",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "a",
    "aaa",
    "the",
    "0",
    "000",
    "...",
    "é",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return ByteBpe(Path(tokenizer_path).read_text("utf-8"))


@pytest.fixture(scope="module")
def word_by_word(tokenizer_path):
    return library_encoder(Path(tokenizer_path).read_text("utf-8"))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_ids_and_decoded_text_match_reference_tokenizer(spark, any_corpus, library):
    expected = {}
    for doc_id, text in read_values_by_id(any_corpus).items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
    assert (
        collect_by_id(
            bpe_round_trip(spark, any_corpus),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    codec, word_by_word, library, texts
):
    expected = [
        packed(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist()
        == word_by_word(pa.array(texts, pa.string())).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == texts


def test_forces_splits_only_between_unmergeable_bytes(codec):
    assert np.flatnonzero(
        codec.forced_cuts(np.frombuffer(b"the cat\x00", np.uint8))
    ).tolist() == [0, 3, 7]


@pytest.mark.parametrize("capacity, encoded_again", [(1000, []), (0, ["one", " two"])])
def test_word_cache_encodes_each_word_once_within_capacity(capacity, encoded_again):
    encoder_calls = []

    def fake_encode(words):
        encoder_calls.append([word.decode() for word in words.to_pylist()])
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    cache = WordCache(fake_encode, capacity)
    texts = pa.array(["one two two", "one"])
    assert (
        cache(texts).to_pylist() == cache(texts).to_pylist() == [b"ONE TWO TWO", b"ONE"]
    )
    assert encoder_calls == [["one", " two"], encoded_again]


def test_decoding_invalid_id_sequences_matches_reference_tokenizer(
    spark, library, tokenizer_path
):
    sequences = [
        [],
        [127],
        [50256, 158, 224, 64],
        [60_000, 64],
        np.random.default_rng(6).integers(300, size=500).tolist(),
    ]
    rows = [*enumerate(map(packed, sequences)), (9, None)]
    decoded = collect_by_id(
        decode_documents(
            spark.createDataFrame(rows, "doc_id bigint, ids binary"), tokenizer_path
        ),
        "text",
    )
    assert decoded == {9: ""} | {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            create_documents_df(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json")
        )
