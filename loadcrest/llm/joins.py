"""Bloom filter and bucketing helpers that avoid shuffling large rows in joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.llm.tasks import make_temp_column_name
from loadcrest.runtime.paths import qualify_path
from loadcrest.runtime.session import get_conf_bytes, get_shuffle_partitions
from loadcrest.runtime.shared import new_shared_path

_BITS_PER_KEY = 3
# Size in Spark of one Bloom filter row: a word index and its 64-bit word.
_BYTES_PER_WORD = 24


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Uses a blocked Bloom filter capped at the session's broadcast threshold. The false positive rate grows with the
    number of keys: it is about 4% at 3 bytes of that threshold per key, and reaches 100% once the filter saturates.
    """
    num_words = (
        get_conf_bytes(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        // _BYTES_PER_WORD
    )
    if num_words < 1:
        return rows
    key_hash = F.xxhash64(key)
    index_col = make_temp_column_name()
    bits_col = make_temp_column_name()
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col(index_col)) & (F.col(bits_col).bitwiseAND(mask) == mask),
        "left_semi",
    )


def repartition_for_bucketing(rows: DataFrame, key: str) -> DataFrame:
    """Hash-partition the rows by ``key`` to match the buckets of ``write_bucketed``."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key)


def write_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write a bucketed table to the shared directory and read it back, so joins on ``key`` do not reshuffle it.

    Expects rows already partitioned by ``repartition_for_bucketing``.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.{make_temp_column_name()}"
    path = qualify_path(spark, new_shared_path(spark, "table"))
    rows.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name, "parquet", path=path
    )
    # Spark only reads bucketing metadata from a catalog. Dropping the table is safe because the DataFrame
    # retains the bucket spec and an external table's files are not deleted.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
