"""Keyed tables that are range-partitioned by key, so that the cost of an upsert scales with its batch size.

An upsert writes only its own rows and tombstones (retired keys), as a delta called a *part*. Parts are periodically
compacted into the ranges. A range is rewritten only once its pending changes reach a set fraction of its rows; other
ranges keep their files. New bounds are sampled from the rewritten rows, so ranges stay balanced regardless of key skew.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loadcrest.runtime import paths
from loadcrest.runtime.session import no_rows

# Compaction threshold: a range is rewritten once it has at least one pending change per this many rows.
_ROWS_PER_CHANGE = 8
_EMPTY_RANGE = {"rows": None, "count": 0, "bytes": 0}


def scan_folders(
    spark: SparkSession, root: str, schema: StructType, folders: Iterable[str | None]
) -> DataFrame:
    """Read the given Parquet directories under ``root``, treating None entries as empty."""
    if patterns := [
        paths.as_pattern(f"{root}/{folder}")
        for folder in dict.fromkeys(folders)
        if folder
    ]:
        return spark.read.schema(schema).parquet(*patterns)
    return no_rows(spark, schema)


def _parse_range_starts(starts: Sequence[str], key_schema: StructType) -> Column:
    return F.from_json(F.lit(f"[{','.join(starts)}]"), ArrayType(key_schema))


def range_number(
    starts: Sequence[str], key_schema: StructType, if_equal: bool = True
) -> Column:
    """Binary search the ascending JSON ``starts`` for a row's range index. ``key_schema`` may be a key prefix."""
    if not starts:
        return F.lit(0)
    bounds = _parse_range_starts(starts, key_schema)
    row_key = F.struct(*key_schema.names)

    def search_step(index: Column, stride: Column) -> Column:
        bound = F.get(bounds, index + stride - 1)
        return F.when(
            bound <= row_key if if_equal else bound < row_key, index + stride
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))]),
        F.lit(0),
        search_step,
    )


class KeyedTable:
    """A snapshot of a keyed table: its ``ranges``, the ``starts`` of all but the first, and uncompacted ``parts``."""

    def __init__(self, spark: SparkSession, root: str, metadata: dict):
        self._spark, self._root = spark, root
        self._schema = StructType.fromJson(metadata["schema"])
        self._key = StructType([self._schema[name] for name in metadata["keys"]])
        self._parts = metadata["parts"]
        self._starts = metadata.get("starts", [])
        self._ranges = metadata.get("ranges", [_EMPTY_RANGE])

    def rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all rows, or prune ranges by the keys or key prefixes in ``keys_df``. Non-matching rows may remain."""
        if keys_df is None or not self._starts:
            return self._current(range(len(self._ranges)))
        prefix_schema = StructType(self._key.fields[: len(keys_df.columns)])
        first_range = range_number(
            self._starts, prefix_schema, if_equal=prefix_schema == self._key
        )
        range_ids_df = keys_df.select(
            F.explode(
                F.sequence(first_range, range_number(self._starts, prefix_schema))
            )
        )
        return self._current(
            [range_id for (range_id,) in range_ids_df.distinct().collect()]
        )

    def waiting_bytes(self) -> int:
        """Return the size in bytes of the rows not yet compacted into ranges."""
        return sum(
            paths.get_total_bytes(self._spark, f"{self._root}/{p['rows']}")
            for p in self._parts
            if p["rows"]
        )

    def folded(self, new_folder: Callable[[], str], range_bytes: int) -> dict:
        """Compact ranges that meet the threshold, merge all other changes into one part, and return the new layout."""
        range_id = range_number(self._starts, self._key)
        changed_keys_df = self._scan(
            self._key,
            (part.get(kind) for part in self._parts for kind in ("rows", "retired")),
        )
        change_counts = dict(
            changed_keys_df.groupBy(range_id.alias("key_range")).count().collect()
        )
        rewrite_ids = {
            n
            for n, count in change_counts.items()
            if count * _ROWS_PER_CHANGE >= self._ranges[n]["count"]
        }
        needs_rewrite = range_id.isin(sorted(rewrite_ids))
        layout = {"parts": [], "starts": self._starts, "ranges": self._ranges}
        if change_counts.keys() - rewrite_ids:
            tombstones_df = self._scan(
                self._key, (part.get("retired") for part in self._parts)
            ).distinct()
            layout["parts"] = [part := {"rows": new_folder(), "retired": new_folder()}]
            for rows, folder in zip((self._current([]), tombstones_df), part.values()):
                rows.filter(~needs_rewrite).hint("rebalance").write.parquet(
                    f"{self._root}/{folder}"
                )
        if rewrite_ids:
            old_ranges = [self._ranges[n] for n in rewrite_ids]
            total_bytes = self.waiting_bytes() + sum(
                key_range["bytes"] for key_range in old_ranges
            )
            row_bytes = total_bytes / (
                sum(change_counts.values())
                + sum(key_range["count"] for key_range in old_ranges)
            )
            layout |= self._rewritten(
                self._current(rewrite_ids).filter(needs_rewrite),
                rewrite_ids,
                row_bytes / range_bytes,
                new_folder(),
            )
        return layout

    def _rewritten(
        self,
        rows: DataFrame,
        rewrite_ids: Collection[int],
        sample_fraction: float,
        folder: str,
    ) -> dict:
        """Write the ``rows`` of the ranges in ``rewrite_ids``, merging adjacent ranges and sampling new bounds."""
        fixed_starts = [
            start
            for n, start in enumerate(self._starts)
            if not (n in rewrite_ids and n + 1 in rewrite_ids)
        ]
        sampled_df = rows.select(*self._key.names).sample(
            min(sample_fraction, 1.0), seed=len(self._ranges)
        )
        bounds_df = sampled_df.union(
            self._spark.range(1).select(
                F.inline(_parse_range_starts(fixed_starts, self._key))
            )
        ).distinct()
        starts = [
            start
            for (start,) in bounds_df.orderBy(*bounds_df.columns)
            .select(F.to_json(F.struct("*")))
            .collect()
        ]

        path = f"{self._root}/{folder}"
        with_range_df = rows.withColumn("key_range", range_number(starts, self._key))
        # Unlike a repartition, rebalancing lets several tasks write a range that contains a hot key.
        sorted_df = with_range_df.hint("rebalance", "key_range").sortWithinPartitions(
            "key_range", *self._key.names
        )
        sorted_df.write.partitionBy("key_range").parquet(path)
        counts = dict(
            self._scan(with_range_df.schema, [folder])
            .groupBy("key_range")
            .count()
            .collect()
        )
        row_bytes = paths.get_total_bytes(self._spark, path) / max(
            sum(counts.values()), 1
        )
        new_ranges = {
            n: {
                "rows": f"{folder}/key_range={n}",
                "count": count,
                "bytes": round(count * row_bytes),
            }
            for n, count in counts.items()
        }
        unchanged_ranges = {
            start: self._ranges[n]
            for n, start in enumerate([None, *self._starts])
            if n not in rewrite_ids
        }
        ranges = [
            unchanged_ranges.get(start) or new_ranges.get(n, _EMPTY_RANGE)
            for n, start in enumerate([None, *starts])
        ]
        return {"starts": starts, "ranges": ranges}

    def _current(self, range_ids: Iterable[int]) -> DataFrame:
        """Read the given ranges and all parts, excluding rows whose key has a tombstone in a later part."""
        layers = [
            [self._ranges[n]["rows"] for n in range_ids],
            *([part["rows"]] for part in self._parts),
        ]
        oldest_seq = next(
            (seq for seq, folders in enumerate(layers) if any(folders)), len(layers)
        )
        tombstone_layers = {
            seq: [part.get("retired")]
            for seq, part in enumerate(self._parts, 1)
            if seq > oldest_seq
        }
        if not any(map(any, tombstone_layers.values())):
            return self._scan(
                self._schema, (folder for folders in layers for folder in folders)
            )
        df = self._scan_aged(self._schema, dict(enumerate(layers)))
        tombstones_df = self._scan_aged(self._key, tombstone_layers)
        is_superseded = [
            df[name] == tombstones_df[name] for name in self._key.names
        ] + [df["_age"] < tombstones_df["_age"]]
        return df.join(tombstones_df, is_superseded, "left_anti").drop("_age")

    def _scan(self, schema: StructType, folders: Iterable[str | None]) -> DataFrame:
        return scan_folders(self._spark, self._root, schema, folders)

    def _scan_aged(
        self, schema: StructType, layers: dict[int, list[str | None]]
    ) -> DataFrame:
        scans = (
            self._scan(schema, folders).withColumn("_age", F.lit(seq))
            for seq, folders in layers.items()
            if any(folders)
        )
        return reduce(DataFrame.union, scans)
