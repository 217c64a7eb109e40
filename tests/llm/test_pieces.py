"""Tests for the prefix-table encoder against the sentencepiece library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadcrest.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from loadcrest.llm.queries import PIECE_MODEL, sentencepiece_digests
from loadcrest.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    with_clashing_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encode():
    model = SentencePieceModel(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    return lambda texts: model.encode(pa.array(texts, pa.string())).to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text()
        | st.text("aeinrst ", max_size=60)
        | st.text(" ▁=-*._\r", max_size=60),
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(encode, library, texts):
    assert encode(texts) == [library.encode(text) for text in texts]


def test_encoding_matches_sentencepiece_for_concatenated_pieces(encode, library):
    pieces = [library.id_to_piece(index) for index in range(len(library))]
    texts = [
        piece + pieces[index * 7919 % len(pieces)].lstrip("▁")
        for index, piece in enumerate(pieces)
    ]
    assert encode(texts) == library.encode(texts, num_threads=1)


def test_encoding_matches_sentencepiece_for_tied_merges(encode, library):
    texts = [
        f"{prefix}{char * n}{suffix}"
        for char in " =a"
        for n in range(70)
        for prefix, suffix in ("xy", "  ", "\nt")
    ]
    assert encode(texts) == library.encode(texts, num_threads=1)


def test_sample_digests_match_sentencepiece(spark, sample_data, sample_texts, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text)
        joined_ids = ",".join(map(str, ids))
        decoded = library.decode(ids)
        return (
            len(ids),
            hashlib.sha256(joined_ids.encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    assert_rows(
        sentencepiece_digests(spark, sample_data),
        [(n, *compute_digests(text)) for n, text in sample_texts.items()],
    )


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        with_clashing_columns(make_dataframe(spark, rows, "doc_id long, text string")),
        path,
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert encoded_df.collect() == expected
    assert_rows(
        decode_pieces(encoded_df, path),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = make_dataframe(
        spark,
        list(enumerate([None, [None], [-1], [32_000], []])),
        "doc_id long, ids array<long>",
    )
    assert_rows(
        decode_pieces(ids_df, get_tokenizer_path(PIECE_MODEL)),
        enumerate([None, None, None, None, ""]),
    )
