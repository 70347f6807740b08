import hashlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from perilscope.llm import piece_encoding, queries
from perilscope.llm.batches import read_tokenizer_file
from perilscope.llm.piece_encoding import (
    BacktrackingEncoder,
    SentencePieceCodec,
    encode_and_decode,
)
from tests.llm.support import row_multiset, documents, edge_case_rows, random_text


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(read_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE))


def merged(text, scores):
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        merge_pos = min(pairs)[1]
        symbols[merge_pos : merge_pos + 2] = [
            "".join(symbols[merge_pos : merge_pos + 2])
        ]
    return symbols


def test_backtracks_when_longest_match_is_unreachable_by_bpe_merges():
    encoder = BacktrackingEncoder(
        {"a": 0, "b": 0, "c": 0, "d": 0, "cd": -1, "ab": -2, "abc": -3}
    )
    assert encoder.split("abc") == ["abc"]
    assert encoder.split("abcd") == ["ab", "cd"]


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, 0), min_size=1
    ),
    st.text("abcx"),
)
@settings(max_examples=1500, deadline=None)
def test_backtracking_matches_reference_bpe_for_any_vocabulary_with_ties(scores, text):
    assert BacktrackingEncoder(scores).split(text) == merged(text, scores)


@given(st.lists(st.text() | st.text(" \n\r=-.;)aeht▁é"), min_size=1, max_size=4))
@settings(max_examples=500, deadline=None)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(texts).to_pylist() == library.encode(texts)


@given(st.text() | st.text(" \n.a▁é😀\ufffd\U0001d400"), st.integers(1, 4))
@settings(max_examples=500, deadline=None)
def test_chunked_decoding_matches_single_pass_decoding(
    codec, library, text, chunk_size
):
    ids = library.encode(text)
    with patch.object(piece_encoding, "IDS_PER_DECODE", chunk_size):
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encoding_matches_sentencepiece_for_all_pieces_and_space_runs(codec, library):
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    texts = [
        "".join(pieces),
        " ".join(reversed(pieces)),
        *(" " * n + suffix for n in range(60) for suffix in ("", "the")),
    ]
    assert codec.encode(texts).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_when_pair_cache_overflows(library, monkeypatch):
    monkeypatch.setattr(piece_encoding, "_CACHED_PAIRS", 5)
    texts = [random_text(0, 2000)]
    assert SentencePieceCodec(
        read_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
    ).encode(texts).to_pylist() == library.encode(texts)


def test_encode_and_decode_matches_sentencepiece_for_edge_case_rows(spark, library):
    rows = edge_case_rows()
    actual = encode_and_decode(
        documents(spark, rows), queries.SENTENCEPIECE_MODEL_FILE
    ).collect()
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert list(map(tuple, actual)) == [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in encoded
    ]


def test_query_digests_match_sentencepiece(spark, data_dir, library):
    def compute_digests(doc):
        ids = library.encode(doc.text or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = Counter(
        map(compute_digests, queries.read_documents(spark, data_dir).collect())
    )
    assert row_multiset(queries.piece_digests(spark, data_dir)) == expected


def test_rejects_non_bpe_model():
    # Append a trainer setting to the serialised model to override its type with "unigram".
    with pytest.raises(ValueError, match="Only BPE models"):
        SentencePieceCodec(
            read_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE) + b"\x12\x02\x18\x01"
        ).check_model()


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_and_decode(
            documents(spark, []), queries.SENTENCEPIECE_MODEL_FILE
        ).collect()
        == []
    )
