"""Tests for word cache parity with the tokenizers library and lossless grammar and token store round trips."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loadcrest.llm import token_store, tokenizing
from loadcrest.llm.grammar import compress
from loadcrest.llm.queries import stored_token_digests
from loadcrest.llm.token_store import (
    read_token_documents,
    read_token_range,
    write_token_store,
)
from loadcrest.llm.tokenizing import ID_TYPE, LibraryTokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    *"abSTé ÉΣİя'.,<|>=1\n\t\u0301\u0338\u00a0",
    "'re",
    "'LL",
    "\u1100",
    "\u1161",
]
FRAGMENTS += ["<|endoftext|>", "<|EndOfText|>"]


def encode_texts(tokenizer: LibraryTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


@pytest.fixture(scope="module")
def cached(word_tokenizer):
    return LibraryTokenizer(Path(word_tokenizer).read_text())


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4
    )
)
def test_word_splitting_preserves_token_ids(cached, library_ids, texts):
    assert encode_texts(cached, texts) == list(map(library_ids, texts))


def test_unicode_character_tokenization_matches_library(cached, library_ids):
    texts = [f"{c} {c}{c} x{c} {c}x{c}." for c in map(chr, range(0x600))]
    assert encode_texts(cached, texts) == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids(cached, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    for seed in (1, 2, 1):
        text = " ".join(generate_words(seed, 200))
        assert encode_texts(cached, [text]) == [library_ids(text)]


def test_byte_bpe_tokenizer_falls_back_to_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:-2]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(LibraryTokenizer(Path(path).read_text()), texts) == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(repeats, data):
    ids = [token_id for phrase, count in repeats for token_id in phrase * count]
    grammar = compress(np.array(ids, ID_TYPE))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_nested_rule_lengths_match_expansions():
    grammar = compress(np.array([7, 8, 9, 7, 8] * 1000, ID_TYPE))
    expansions = [[token_id] for token_id in grammar.alphabet.tolist()]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    assert [7, 8] in expansions and len(grammar.symbols) < 30
    assert grammar.rule_lengths.tolist() == [
        len(ids) for ids in expansions[len(grammar.alphabet) :]
    ]


@pytest.mark.parametrize("alphabet_size", [61_000, 70_000])
def test_compresses_alphabets_near_and_above_16_bit_limit(alphabet_size):
    ids = np.tile(
        np.random.default_rng(1).permutation(alphabet_size).astype(ID_TYPE), 7
    )
    grammar = compress(ids)
    assert len(grammar.symbols) < len(ids)
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_sample_is_compressed_and_round_trips_in_order(
    spark, sample_data, sample_texts, library_ids, tmp_path
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*library_ids(text), 1], ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(stored_token_digests(spark, sample_data, str(tmp_path)), expected)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * start


def test_edge_case_rows_round_trip_with_random_access(
    spark, word_tokenizer, library_ids, tmp_path
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (40, "again"),
        (40, "again"),
        (2**62, "last"),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, rows[::-1], "doc_id long, text string")
    )
    write_token_store(docs, str(tmp_path), word_tokenizer, end_id=1, shard_tokens=40)
    doc_tokens = [np.array([*library_ids(text), 1], ID_TYPE) for _, text in rows]
    offsets = itertools.accumulate(map(len, doc_tokens), initial=0)
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(rows, offsets, doc_tokens)
    ]

    assert_rows(read_token_documents(spark, str(tmp_path)), expected)
    assert_rows(
        read_token_documents(spark, str(tmp_path), [3, 40, 99]),
        [e for e in expected if e[0] in (3, 40)],
    )
    for start, stop in ((0, 1), (37, 50_001), (9, 9), (60_000, 10**9)):
        actual = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert (
            b"".join(row.ids for row in actual)
            == np.concatenate(doc_tokens)[start:stop].tobytes()
        )


@pytest.mark.parametrize(
    "doc_id, looks_ordered",
    [("39 - id", True), ("id * 7 % 40", False), ("id * 7 % 40", True)],
)
def test_shuffles_only_when_partitions_overlap(
    spark, word_tokenizer, tmp_path, monkeypatch, doc_id, looks_ordered
):
    check_results = []
    original_check = token_store._follow_each_other

    def fake_order_check(spans) -> bool:
        check_results.append(original_check(spans))
        return looks_ordered if len(check_results) == 1 else check_results[-1]

    monkeypatch.setattr(token_store, "_follow_each_other", fake_order_check)
    docs = spark.range(40, numPartitions=4).selectExpr(
        f"{doc_id} AS doc_id", "'two words' AS text"
    )
    write_token_store(docs, str(tmp_path), word_tokenizer, end_id=1, shard_tokens=10)
    assert check_results == [doc_id == "39 - id"] * (1 + looks_ordered)
    assert_rows(
        read_token_documents(spark, str(tmp_path)).select("doc_id", "start"),
        [(n, 3 * n) for n in range(40)],
    )


def test_empty_input_creates_empty_store_and_overwrite_fails(
    spark, word_tokenizer, tmp_path
):
    write_token_store(documents(spark, []), str(tmp_path), word_tokenizer, end_id=1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, ["text"]), str(tmp_path), word_tokenizer, end_id=1
        )
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
