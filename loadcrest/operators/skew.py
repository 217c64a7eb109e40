"""Joins, grouping and ranking that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from loadcrest.functions.columns import identifier
from loadcrest.runtime.session import get_conf_bytes, get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint

# Session config for the row count above which a key is considered hot. It never affects results.
HOT_KEY_SETTING = "spark.loadcrest.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "25000"
# Only the hottest keys get skew handling. Every other key has less than 1 / _MAX_HOT_KEYS of the rows and takes
# the regular path, so no rows are dropped.
_MAX_HOT_KEYS = 20_000


def _estimated_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_sql(
                        f"{value_sql}.{identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"nvl(aggregate({value_sql}, 16L, (total, item) -> total + {_estimated_size_sql('item', data_type.elementType)}), 8)"
    return (
        f"8L + nvl(octet_length({value_sql}), 0)"
        if isinstance(data_type, (StringType, BinaryType))
        else "8L"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold. Maps are not supported."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _estimated_size_sql(identifier(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    return (
        threshold > 0
        and df.selectExpr(f"nvl(sum({row_size_sql}), 0)").first()[0] <= threshold
    )


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{identifier(left)} <=> {identifier(right)}"
        for left, right in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hottest keys by row ``count``, capped so they can be broadcast, or None if no key is hot.

    ``_shares`` is the recommended number of salt buckets for each key.
    """
    spark = key_counts.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, _DEFAULT_HOT_KEY_ROWS))
    num_buckets = F.expr(
        f"int(least(ceil(4 * count / {threshold}), {16 * get_shuffle_partitions(spark)})) AS _shares"
    )
    hot_keys = (
        key_counts.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .select(*keys, num_buckets)
    )
    top_keys = hot_keys.take(_MAX_HOT_KEYS)
    if not top_keys:
        return None
    arrow_table = pa.Table.from_pylist([row.asDict() for row in top_keys])
    return F.broadcast(spark.createDataFrame(arrow_table, hot_keys.schema))


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with regular keys, which are safe to partition by key, and those with ``hot_keys``."""
    return _null_safe_join(rows, hot_keys, keys, "left_anti"), _null_safe_join(
        rows, hot_keys, keys, "left_semi"
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows to every bucket."""
    hot_keys = find_hot_keys(rows.groupBy(*keys).count(), keys)
    if hot_keys is None:
        return _null_safe_join(rows, lookup_df, keys, how)
    # The salt depends only on the row's values, so a retried task sends every row to the same partition.
    salt = F.coalesce(
        F.pmod(F.hash(*map(identifier, rows.columns)), F.col("_shares")), F.lit(0)
    )
    all_salts = F.expr("explode(sequence(0, nvl(_shares, 1) - 1))")
    salted_df = (
        _null_safe_join(rows, hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_shares")
    )
    replicated_df = (
        _null_safe_join(lookup_df, hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_shares")
    )
    return _null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to ``lookup_df``, which has one or a few rows per key, using null-safe equality.

    ``lookup_df`` is materialized and its size estimated first. If it is within the session's broadcast threshold,
    ``rows`` is not shuffled. Otherwise an extra pass counts rows per key, and hot keys are salted for the join.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return _null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    return _salted_join(rows, lookup_df, keys, how)


def rank_within_group(
    rows: DataFrame, group_col: str, order: Sequence[str | Column], sum_col: str
) -> DataFrame:
    """Add ``place``, the 1-based rank in the group by a unique ``order``, and ``total``, the group's sum of ``sum_col``.

    Intended for a few large groups, where a window would move each group into a single partition. Instead, the rows
    are sorted globally and each partition's row numbers are offset by the group's row count in earlier partitions.
    """
    index_cols = {
        "_task": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint(rows.orderBy(group_col, *order).withColumns(index_cols))
    # At most one row per group and partition, so this is safe to broadcast.
    partition_stats = indexed_df.groupBy(group_col, "_task").agg(
        F.count("*").alias("size"),
        F.min("_number").alias("first"),
        F.sum(sum_col).alias("sum"),
    )
    group_window = Window.partitionBy(group_col)
    offset = F.sum("size").over(group_window.orderBy("_task")) - F.expr(
        "size + first - 1"
    )
    offsets = partition_stats.select(
        group_col,
        "_task",
        offset.alias("_shift"),
        F.sum("sum").over(group_window).alias("total"),
    )
    joined_df = indexed_df.join(F.broadcast(offsets), [group_col, "_task"])
    return joined_df.select(*rows.columns, F.expr("_number + _shift AS place"), "total")
