"""Tests for multiway differencing against a reference implementation, and for lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadcrest.llm.packing import (
    partition_documents,
    partition_by_differencing,
    pack_windows,
    pack_documents,
    pack_lengths,
    build_padded_sequences,
)
from loadcrest.llm.queries import packed_piece_digests
from loadcrest.llm.tokenizing import ID_TYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, settings


def reference_loads(sizes: list[int], num_windows: int) -> list[int]:
    partitions = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return [load for load in partitions[0] if load]


def sequence_lengths(pieces, capacity: int) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_differencing_partitions_classic_example_with_difference_of_two():
    assert [
        (load, sorted(items))
        for load, items in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [(14, [0, 2]), (16, [1, 3, 4])]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 50])
def test_differencing_matches_reference_loads(windows):
    sizes = random.Random(windows).sample(range(1, 10**9), 40)
    bins = partition_by_differencing(sizes, windows)
    assert [load for load, _ in bins] == reference_loads(sizes, windows)
    assert all(load == sum(sizes[item] for item in items) for load, items in bins)
    assert sorted(item for _, items in bins for item in items) == list(range(40))


def test_window_count_increases_only_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([4] * 100, 10)) == 50
    assert pack_windows([], 10) == []


def assert_valid_packing(
    windows: list[list[tuple]], lengths: list[int], capacity: int
) -> None:
    packed_lengths = [0] * len(lengths)
    for doc, start, length in sorted(piece for window in windows for piece in window):
        assert start == packed_lengths[doc] and length > 0
        packed_lengths[doc] += length
    assert packed_lengths == lengths and all(
        sum(length for *_, length in window) <= capacity for window in windows
    )


@pytest.mark.parametrize("spread", [0, 100])
@pytest.mark.parametrize("length", [900, 1400, 2100, 3000, 3800, 6200])
def test_padding_stays_low_across_length_distributions(length, spread):
    lengths = [length + random.Random(n).randint(-spread, spread) for n in range(200)]
    windows = pack_lengths(lengths, 4096)
    assert_valid_packing(windows, lengths, 4096)
    assert sum(lengths) > 0.95 * 4096 * len(windows) and sum(
        map(len, windows)
    ) < 3 * len(lengths)


@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 50))
def test_packs_arbitrary_lengths_losslessly_within_padding_limit(lengths, capacity):
    windows = pack_lengths(lengths, capacity)
    assert_valid_packing(windows, lengths, capacity)
    assert (len(windows) - 1) * capacity * 0.97 <= sum(lengths)


def test_packs_sample_losslessly_with_low_padding(
    spark, sample_data, sample_texts, library_ids
):
    pieces = packed_piece_digests(spark, sample_data).collect()
    expected = set()
    for doc_id, text in sample_texts.items():
        ids = np.array([*library_ids(text), 2], ID_TYPE)
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected |= {
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in chunks.items()
        }
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces, 4096)
    assert sum(lengths.values()) > 0.98 * 4096 * len(lengths)


def test_edge_case_rows_round_trip_through_padded_sequences(
    spark, word_tokenizer, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "a " * 31),
        (51, "a " * 32),
        (60, "again"),
        (60, "again"),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )
    packed_df = pack_documents(
        docs, word_tokenizer, end_id=2, capacity=32, part_documents=8
    )
    pieces = packed_df.collect()
    sequences = {
        row[0]: row.ids for row in build_padded_sequences(packed_df, 9, 32).collect()
    }
    for sequence_id, length in sequence_lengths(pieces, 32).items():
        assert np.frombuffer(sequences[sequence_id], ID_TYPE)[length:].tolist() == [
            9
        ] * (32 - length)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 2], ID_TYPE)
        expected.update(
            (doc_id, start, ids[start : start + 32].tobytes())
            for start in range(0, len(ids), 32)
        )
    actual = (
        (
            p.doc_id,
            p.start,
            sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)],
        )
        for p in pieces
    )
    assert Counter(actual) == expected
    empty_df = pack_documents(documents(spark, []), word_tokenizer, end_id=2)
    assert empty_df.isEmpty() and build_padded_sequences(empty_df, 9).isEmpty()


def test_packing_is_independent_of_partitioning_and_batch_size(spark, word_tokenizer):
    docs = documents(spark, [" ".join(generate_words(n, n % 17)) for n in range(200)])
    expected = pack_documents(
        docs, word_tokenizer, 2, capacity=64, part_documents=50
    ).collect()
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        assert_rows(
            pack_documents(
                docs.repartition(5), word_tokenizer, 2, capacity=64, part_documents=50
            ),
            expected,
        )


def test_heavily_duplicated_row_does_not_skew_partitions(
    spark, word_tokenizer, library_ids
):
    rows = (
        [(n, f"text {n}") for n in range(900)]
        + [(7, "again")] * 605
        + [(None, "")] * 40
        + [(8, "text 8")] * 3
    )
    docs = make_dataframe(spark, rows, "doc_id long, text string")
    partitioned_df, num_partitions = partition_documents(docs, part_documents=20)
    assert_rows(partitioned_df.drop("part"), rows)
    assert (
        num_partitions == 78
        and max(size for _, size in partitioned_df.groupBy("part").count().collect())
        < 80
    )
    pieces = pack_documents(
        docs, word_tokenizer, end_id=2, capacity=32, part_documents=20
    ).collect()
    assert sum(sequence_lengths(pieces, 32).values()) == sum(
        len(library_ids(text)) + 1 for _, text in rows
    )
