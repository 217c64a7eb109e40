"""Tests for the Feistel permutation and the shard and slot assignment built on it."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from loadcrest.llm.queries import document_shards
from loadcrest.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    with_clashing_columns,
)
from tests.support import assert_rows, settings


def assert_balanced_and_contiguous(rows, num_shards: int):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, num_shards) for n in range(len(rows))
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1024, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=5)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.row_number_at(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def reference_position(row_number: int, size: int, seed: int) -> int:
    bases = (high_base := math.isqrt(size - 1) + 1), math.ceil(size / high_base)
    digits = list(divmod(row_number, bases[1]))
    for round_index in range(6):
        key = 42
        for value, width in (
            (seed, 8),
            (round_index, 4),
            (digits[1 - round_index % 2], 8),
        ):
            key = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), key)
        digits[round_index % 2] = (
            digits[round_index % 2] + key - (key >> 63 << 64)
        ) % bases[round_index % 2]
    position = digits[0] * bases[1] + digits[1]
    return position if position < size else reference_position(position, size, seed)


def test_shards_and_slots_match_reference_feistel_network(spark):
    sharded_df = assign_shards(documents(spark, ["text"] * 211), 8, seed=3).select(
        "doc_id", "slot", "shard"
    )
    assert_rows(
        sharded_df, [(n, *divmod(reference_position(n, 211, 3), 8)) for n in range(211)]
    )


def test_null_text_has_size_one_and_empty_input_writes_no_shards(spark, tmp_path):
    documents(spark, [None, "é"]).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        document_shards(spark, str(tmp_path)).select("doc_id", "size"), [(0, 1), (1, 3)]
    )
    write_shards(assign_shards(documents(spark, []), 2), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/shard=*"))


def test_trillion_row_permutation_is_uniform_without_overflow(spark):
    size = 10**12 + 1
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 4000, size).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.row_number_at(F.col("position"))
    ).collect()
    bucket_counts = Counter(4 * row.position // size for row in rows)
    assert all(row.back == row.id for row in rows) and all(
        880 < bucket_counts[bucket] < 1120 for bucket in range(4)
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ["copy"] * 500, first_id=100)
    baseline = assign_shards(docs, 7).collect()
    assert all(row.row_number == row.doc_id - 100 for row in baseline)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(assign_shards(docs.repartition(5), 7), baseline)
    assert len(set(baseline) & set(assign_shards(docs, 7, seed=1).collect())) < 10


def test_sample_is_sharded_evenly(spark, sample_data, sample_texts):
    rows = document_shards(spark, sample_data).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_texts.items()
    }


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "same id"),
        (3, "same id"),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, input_rows, "doc_id long, text string")
    )
    rows = assign_shards(
        docs.selectExpr("*", "map(1, 2) AS tags", "NULL AS nothing"), 4
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {row.row_number for row in rows if row.doc_id is None} == {0, 1}
    assert all(
        row.task == row.position == row["dotted.name"] == "extra" and row.tags == {1: 2}
        for row in rows
    )
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            assign_shards(documents(spark, ["text"] * 101), 2), str(tmp_path / "out")
        )
    for shard, size in enumerate((51, 50)):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
