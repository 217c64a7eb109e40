"""Deterministic shuffling into shards of equal row count, using a Feistel permutation of the row numbers.

Implemented entirely with Spark expressions; no Python runs on the executors.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.runtime.shared import checkpoint_to_parquet

_ROUNDS = 6


class FeistelPermutation:
    """An invertible pseudo-random permutation of the integers 0 to ``size`` - 1, determined by ``seed``.

    Each integer is split into two mixed-radix digits whose bases multiply to ``size`` or slightly more. Each round
    adds a hash of one digit to the other, which is invertible for any hash function. Out-of-range results are mapped
    back into range by cycle walking.
    """

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = max(size, 1), seed
        high_base = math.isqrt(self.size - 1) + 1
        self._bases = (high_base, -(-self.size // high_base))

    def _encipher(self, index: Column, direction: int) -> Column:
        bases = [F.lit(base).cast("long") for base in self._bases]
        digits = [F.call_function("div", index, bases[1]), index % bases[1]]
        for round_id in range(_ROUNDS)[::direction]:
            side = round_id % 2
            key = F.pmod(
                F.xxhash64(
                    F.lit(self.seed).cast("long"), F.lit(round_id), digits[1 - side]
                ),
                bases[side],
            )
            digits[side] = F.pmod(digits[side] + direction * key, bases[side])
        return digits[0] * bases[1] + digits[1]

    def _walk(self, index: Column, direction: int) -> Column:
        initial = self._encipher(index.cast("long"), direction)
        # Cycle walking visits each out-of-range value at most once. There are fewer than sqrt(size) such values, and
        # at most that many rows need cycle walking, so the total number of steps is less than the row count.
        steps = F.array_repeat(index, math.prod(self._bases) - self.size)
        cycle_walked = F.aggregate(
            steps,
            initial,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(
                self._encipher(acc, direction)
            ),
        )
        return F.when(initial < self.size, initial).otherwise(cycle_walked)

    def position_of(self, row_number: Column) -> Column:
        """Return the permuted position of a row number."""
        return self._walk(row_number, 1)

    def row_number_at(self, position: Column) -> Column:
        """Return the row number at a permuted position. A shard slot's position is ``slot * shards + shard``."""
        return self._walk(position, -1)


def _add_row_numbers(rows: DataFrame, sort_key: str) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``row_number`` ordered by ``sort_key``, and the row count.

    Each task sorts and numbers one range partition. The result is checkpointed because re-executing the plan could
    produce different range boundaries.
    """
    # Maps are not hashable, so cast them to strings. The hash breaks ties and spreads a hot key across partitions.
    values = (
        F.col(name).cast("string") if "map<" in dtype else F.col(name)
        for name, dtype in rows.dtypes
    )
    order = (
        sort_key,
        F.xxhash64(*(part for value in values for part in (value, value.isNull()))),
    )
    id_columns = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed = checkpoint_to_parquet(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_columns)
    )

    # One row per partition, so this is small enough for an unpartitioned window and a broadcast join.
    partition_stats = indexed.groupBy("task").agg(
        F.count("*").alias("size"), F.min("number").alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("task")) - F.expr("size + first")
    with_offsets = indexed.join(
        F.broadcast(partition_stats.select("task", offset.alias("shift"))), "task"
    )
    return (
        with_offsets.select(*rows.columns, F.expr("number + shift AS row_number")),
        indexed.count(),
    )


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, sort_key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The assignment depends only on the ``row_number`` ordered by ``sort_key``, the row count and ``seed``, so it is
    unaffected by input partitioning, skewed sources or groups of duplicates.

    Null keys sort first. Ties are broken by a hash of the row's values, and duplicate rows each get their own slot.
    Nulls and texts of any length in other columns pass through. Empty input produces empty output. Input columns named
    row_number, shard or slot are replaced; all others are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Use temporary aliases so that input columns cannot collide with internal column names.
    aliases = [f"column_{i}" for i in range(len(rows.columns))]
    void_casts = {
        name: F.lit(None).cast("string")
        for name, (_, dtype) in zip(aliases, rows.dtypes)
        if dtype == "void"
    }
    numbered, row_count = _add_row_numbers(
        rows.toDF(*aliases).withColumns(void_casts),
        aliases[rows.columns.index(sort_key)],
    )
    permuted = numbered.withColumn(
        "position", FeistelPermutation(row_count, seed).position_of(F.col("row_number"))
    )

    shard_exprs = {
        "row_number": "row_number",
        "shard": f"int(position % {shards})",
        "slot": f"position div {shards}",
    }
    passthrough_columns = (
        F.col(alias).alias(name)
        for alias, name in zip(aliases, rows.columns)
        if name.lower() not in shard_exprs
    )
    return permuted.select(
        *passthrough_columns,
        *(F.expr(expr).alias(name) for name, expr in shard_exprs.items()),
    )


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order. Multiple tasks can write each shard. All
    columns are written unchanged, including nulls. Empty shards have no directory, so empty input creates none.
    """
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
