import glob
import zlib

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, collect_by_id, read_values_by_id
from tillhouse.llm import pfor
from tillhouse.llm.queries import token_file_contents
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillhouse.llm.tokenizing import get_tokenizer_path


def encode_to_bytes(tokenizer, text, eos_id):
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
    ).tobytes()


def test_token_ids_and_offsets_match_reference_tokenizer(spark, any_corpus, library):
    expected, offset = {}, 0
    for doc_id, text in read_values_by_id(any_corpus).items():
        ids = encode_to_bytes(library, text, 2)
        expected[doc_id] = offset, len(ids) // 4, zlib.crc32(ids)
        offset += len(ids) // 4
    assert (
        collect_by_id(
            token_file_contents(spark, any_corpus), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_files_are_sorted_by_doc_id_and_support_range_reads(
    spark, odd_corpus, library, tokenizer_path, tmp_path
):
    folder = str(tmp_path / "tokens")
    write_token_files(
        read_corpus_table(spark, odd_corpus, "documents"),
        folder,
        tokenizer_path,
        7,
        tokens_per_segment=200,
    )
    texts = read_values_by_id(odd_corpus)
    files = sorted(glob.glob(f"{folder}/segments/*.parquet"))
    assert [
        doc_id
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ] == list(texts)
    stream = b"".join(encode_to_bytes(library, text, 7) for text in texts.values())
    for start, stop in [(0, 1), (127, 9000), (50, 50), (len(stream) // 4 - 3, 10**12)]:
        chunks = sorted(read_token_range(spark, folder, start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_non_byte_level_tokenizer_encodes_whole_documents(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Hello  World", "", "it's\n2 o'clock"]
    write_token_files(create_documents_df(spark, texts), str(tmp_path), path, 0)
    expected = {
        doc_id: encode_to_bytes(Tokenizer.from_file(path), text, 0)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(read_token_files(spark, str(tmp_path)), "ids") == expected


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=300),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(values, percentile):
    assert (
        pfor.unpack(*pfor.pack(np.array(values, np.uint32), percentile))[
            : len(values)
        ].tolist()
        == values
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = np.arange(256, dtype=np.uint32) % 8 + 40_000
    values[[3, 77]] = 2**31
    data, block_offsets = pfor.pack(values)
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 4)
    assert np.diff([*block_offsets, len(data)]).tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes,
        header_bytes + bit_plane_bytes,
    ]
    assert (pfor.unpack(data, block_offsets[::-1]) == np.roll(values, 128)).all()
