import io
import zlib
from itertools import accumulate, chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perilscope.llm import batches, queries, token_files
from perilscope.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    get_bit_width,
    pack,
    unpack,
)
from perilscope.llm.token_files import (
    read_manifest,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, edge_case_rows, random_text


def load(filename):
    return Tokenizer.from_buffer(batches.read_tokenizer_file(filename))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return load(queries.WORD_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encode_by_word():
    return token_files.make_text_encoder(
        batches.read_tokenizer_file(queries.WORD_VOCABULARY_FILE), by_word=True
    )


def test_ids_are_packed_lsb_first_at_minimum_bit_width():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_768, 32_769, 49_408)] == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_every_bit_width_round_trips_and_supports_random_access(bits):
    rng = np.random.default_rng(bits)
    blocks = [rng.integers(0, 2**bits, size) for size in (5, 0, 1, 9)]
    assert unpack(pack(blocks[0], bits), bits, 5).tolist() == blocks[0].tolist()
    writer = TokenFileWriter(stream := io.BytesIO(), bits)
    for doc_id, ids in zip((0, -4, None, 2**62), blocks, strict=True):
        writer.add(doc_id, ids)
    with pytest.raises(ValueError, match="Not a complete"):
        TokenFileReader(io.BytesIO(stream.getvalue()))
    writer.finish()

    reader = TokenFileReader(stream)
    all_ids = np.concatenate(blocks).tolist()
    assert reader.doc_ids.tolist() == [0, -4, None, 2**62]
    for start, stop in combinations_with_replacement(range(18), 2):
        assert reader.tokens(start, stop).tolist() == all_ids[start:stop]


@given(
    st.lists(
        st.text() | st.text(" \n\t.,'!<|>stIİΣǅßé\u0301\u00a01"), min_size=1, max_size=4
    )
)
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode_by_word, texts):
    assert encode_by_word(pa.array(texts)).to_pylist() == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_per_word_encoding_matches_across_code_points_when_cache_overflows(
    tokenizer, encode_by_word, monkeypatch
):
    monkeypatch.setattr(batches, "CACHE_BYTES", 2000)
    text = " ".join(
        f"{chr(code_point)} A{chr(code_point)} {chr(code_point) * 2}b"
        for code_point in range(0x600)
    )
    assert encode_by_word(pa.array([text])).to_pylist() == [
        encode_token_ids(tokenizer, text)
    ]


def test_query_checksums_match_reference_tokenizer(spark, data_dir, tokenizer):
    docs = queries.read_documents(spark, data_dir).orderBy("doc_id").collect()
    encoded = [
        np.array([*encode_token_ids(tokenizer, doc.text), 2], "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, ids, start in zip(docs, encoded, offsets)
    ]
    assert (
        sorted(map(tuple, queries.packed_token_checksums(spark, data_dir).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_in_order_across_many_small_files(
    spark, tmp_path, tokenizer
):
    rows = [*edge_case_rows(), *((100 + i, random_text(i, 30)) for i in range(60))]
    output_dir = str(tmp_path / "two words é")
    write_token_files(
        documents(spark, rows[::-1]),
        output_dir,
        queries.WORD_VOCABULARY_FILE,
        2,
        by_word=True,
        file_bytes=200,
    )
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "two words é" / "tokens-unfinished.bin").write_bytes(b"half a file")
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    assert read_manifest(spark, output_dir).count() > 20
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )
    expected = [
        (str(doc_id), [*encode_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    assert sorted((str(row.doc_id), row.ids) for row in stored_rows) == sorted(expected)
    all_ids = list(chain.from_iterable(row.ids for row in stored_rows))
    for start, stop in (3, 700), (len(all_ids) - 2000, len(all_ids) + 5):
        assert (
            read_token_range(spark, output_dir, start, stop).tolist()
            == all_ids[start:stop]
        )


def test_bit_width_fits_custom_tokenizer_and_large_end_id(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    byte_tokenizer = load("byte_bpe_50k.json")
    write_token_files(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))),
        str(output_dir),
        "byte_bpe_50k.json",
        end_id=70_000,
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == [
        [*encode_token_ids(byte_tokenizer, text), 70_000] for text in EDGE_CASE_TEXTS
    ]
    assert {
        TokenFileReader(io.BytesIO(path.read_bytes())).bits
        for path in output_dir.glob("*.bin")
    } == {17}


def test_empty_input_writes_empty_dataset_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, queries.WORD_VOCABULARY_FILE, end_id=2
    )
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), output_dir, queries.WORD_VOCABULARY_FILE, end_id=2
        )
