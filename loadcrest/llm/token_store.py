"""Store a tokenized corpus as one stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard:

=============  ==========================================================================================
part           the id of the shard's doc_id range partition; one task writes one partition
first, size    the shard's token offset within its partition, and its token count
doc_ids        the shard's document ids in order, with their token counts in ``doc_lengths``
alphabet       the token id of each terminal symbol (32 bits each)
rules          the pair of symbols that each nonterminal symbol expands to
rule_lengths   each rule's expanded length in tokens (32 bits each), so readers can skip without expanding
symbols        the compressed stream; symbols take 16 bits, or 32 if the alphabet leaves no room for rules
=============  ==========================================================================================

``parts`` holds each partition's global token offset. It is written last, so an incomplete store cannot be read.
All integers in binary columns are unsigned and little-endian.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadcrest.llm.arrays import lengths_to_offsets
from loadcrest.llm.grammar import Grammar, compress, select_symbol_dtype
from loadcrest.llm.tasks import select_id_and_text
from loadcrest.llm.tokenizing import ID_TYPE, load_tokenizer, iter_token_batches
from loadcrest.runtime.paths import as_pattern

SHARD_TOKENS = 1 << 20

_SHARD_SCHEMA = pa.schema(
    {"part": pa.int32(), "first": pa.int64(), "size": pa.int64()}
    | dict.fromkeys(("doc_ids", "doc_lengths"), pa.list_(pa.int64()))
    | dict.fromkeys(Grammar._fields, pa.binary())
)
# Rows are already compressed and about 1 MB each, so check the page size after every row and keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


def _follow_each_other(spans: DataFrame) -> bool:
    """Check that the partitions' id ranges (``low`` to ``high``) are disjoint and numerous enough to use all cores."""
    is_disjoint = F.expr(
        "nvl(lag(high) OVER (ORDER BY low) < low, true) AND low IS NOT NULL AS follows"
    )
    min_partitions = spans.sparkSession.sparkContext.defaultParallelism
    return (
        spans.select(is_disjoint)
        .selectExpr(f"count(*) >= {min_partitions} AND every(follows)")
        .first()[0]
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending doc_id order to a new ``path``.

    Texts are shuffled once, or not at all if they are already range-partitioned by id. A task holds one shard in
    memory at a time: the documents that start within the same window of ``shard_tokens`` tokens.

    A null or empty text is stored as just ``end_id``, and a very long text produces an oversized shard. All rows are
    stored, including duplicates: null ids sort first, and rows with the same id are ordered by a hash of their text.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_tokenizer = load_tokenizer(spark, tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for part, doc_ids, token_ids in iter_token_batches(
            batches, get_tokenizer(), end_id, shard_tokens
        ):
            lengths = [len(ids) for ids in token_ids]
            grammar = compress(np.concatenate(token_ids))
            stored_grammar = grammar._replace(
                rule_lengths=grammar.rule_lengths.astype(ID_TYPE)
            )
            row = (
                part,
                token_offset,
                sum(lengths),
                doc_ids,
                lengths,
                *(array.tobytes() for array in stored_grammar),
            )
            yield pa.record_batch([[value] for value in row], _SHARD_SCHEMA)
            token_offset += sum(lengths)

    def write_shards(partitioned_df: DataFrame, mode: str) -> DataFrame:
        """Write the shards and return one summary row per partition, small enough for one task or a broadcast."""
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "part", F.spark_partition_id()
        )
        shards = sorted_df.mapInArrow(encode_shards, from_arrow_schema(_SHARD_SCHEMA))
        shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{path}/shards", mode
        )
        id_bounds = (
            "min_by(doc_ids[0], first) AS low",
            "max_by(element_at(doc_ids, -1), first) AS high",
        )
        return (
            _read_shards(spark, path)
            .groupBy("part")
            .agg(F.sum("size").alias("size"), *map(F.expr, id_bounds))
        )

    texts = select_id_and_text(docs, id_column, text_column)
    sort_keys = ("doc_id", F.xxhash64("text"))
    min_id = F.expr("if(count(doc_id) = count(*), min(doc_id), NULL) AS low")
    if not _follow_each_other(
        texts.groupBy(F.spark_partition_id()).agg(min_id, F.max("doc_id").alias("high"))
    ):
        partition_stats = write_shards(texts.repartitionByRange(*sort_keys), "error")
    elif not _follow_each_other(partition_stats := write_shards(texts, "error")):
        # After an upstream shuffle, full rows may be partitioned differently from the id-only projection.
        partition_stats = write_shards(
            texts.repartitionByRange(*sort_keys), "overwrite"
        )
    part_start = F.sum("size").over(Window.orderBy("low", "part")) - F.col("size")
    partition_stats.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        as_pattern(f"{path}/shards")
    )


def _read_shards_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, converting ``first`` from a partition-relative to a global token offset."""
    parts = spark.read.schema("part int, part_start long").parquet(
        as_pattern(f"{path}/parts")
    )
    return (
        _read_shards(spark, path)
        .join(F.broadcast(parts), "part")
        .withColumn("first", F.expr("part_start + first"))
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            alphabet, lengths = (
                np.frombuffer(shard[name], ID_TYPE)
                for name in ("alphabet", "rule_lengths")
            )
            rules, symbols = (
                np.frombuffer(shard[name], select_symbol_dtype(len(alphabet)))
                for name in ("rules", "symbols")
            )
            yield shard, Grammar(alphabet, rules.reshape(-1, 2), lengths, symbols)


def read_token_documents(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or only those in ``doc_ids`` without decoding the rest of the stream.

    :returns: ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the token ``ids`` as binary.
    """
    shards = _read_shards_with_global_offsets(spark, path)
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        shards = shards.where(
            F.arrays_overlap(
                "doc_ids", F.lit(sorted(requested_ids)).cast("array<long>")
            )
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            rows = [
                i
                for i, doc_id in enumerate(shard["doc_ids"])
                if requested_ids is None or doc_id in requested_ids
            ]
            offsets = lengths_to_offsets(shard["doc_lengths"])
            starts, stops = offsets[:-1][rows], offsets[1:][rows]
            ids = grammar.expand(starts[0], stops[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(rows),
                    "start": shard["first"] + starts,
                    "n_tokens": stops - starts,
                    "ids": [
                        ids[start:stop].tobytes()
                        for start, stop in zip(starts - starts[0], stops - starts[0])
                    ],
                }
            )

    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one row of ``start`` and binary ``ids`` per overlapping shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            low = max(start - shard["first"], 0)
            high = min(stop - shard["first"], shard["size"])
            yield pa.record_batch(
                {
                    "start": [shard["first"] + low],
                    "ids": [grammar.expand(low, high).tobytes()],
                }
            )

    overlaps = F.greatest("first", F.lit(start)) < F.least(
        F.expr("first + size"), F.lit(stop)
    )
    return (
        _read_shards_with_global_offsets(spark, path)
        .where(overlaps)
        .mapInArrow(decode, "start long, ids binary")
    )
