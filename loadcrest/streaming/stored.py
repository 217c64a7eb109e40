"""Join or merge a micro-batch with a stored table at a cost that scales with the batch, not the table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.operators.skew import fits_broadcast
from loadcrest.runtime.shared import checkpoint_to_parquet, checkpoint
from loadcrest.sinks.store import TableChange, Store, upsert

# Maximum number of leading key values pushed down as a scan filter. Above it, the join alone finds the same rows.
_MAX_PUSHDOWN_VALUES = 1000
# IDs that differ only in this many low bits share a range. The widest option cannot exceed _MAX_PUSHDOWN_RANGES.
_RANGE_BITS = (14, 20, 26, 36, 57)
_MAX_PUSHDOWN_RANGES = 128


def _filter_by_batch_ranges(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the table to a bounded number of elem_id ranges that together cover the batch."""
    for bits in _RANGE_BITS:
        bounds = batch.groupBy(F.shiftright("elem_id", bits)).agg(
            F.min("elem_id"), F.max("elem_id")
        )
        if (
            len(ranges := bounds.dropna().take(_MAX_PUSHDOWN_RANGES + 1))
            <= _MAX_PUSHDOWN_RANGES
        ):
            break
    return table.filter(
        " OR ".join(
            f"elem_id >= {low} AND elem_id <= {high}" for _, low, high in ranges
        )
        or "false"
    )


def build_element_index(table: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Prepare a static table for repeated joins on elem_id and return a function mapping a batch to its lookup side.

    A table within the broadcast threshold is broadcast. A larger one is written once, sorted by elem_id, so that each
    batch reads only the row groups overlapping its ID ranges.
    """
    table = checkpoint(table)
    if fits_broadcast(table):
        return lambda batch: F.broadcast(table)
    return partial(
        _filter_by_batch_ranges, checkpoint_to_parquet(table.orderBy("elem_id"))
    )


def read_candidate_rows(store: Store, table: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rows matching the given keys or key prefixes.

    Ranges with no matching key are pruned. The rest are sorted, so the scan skips row groups by the leading key.
    """
    if not store.has_ranges(table):
        return store.read(table)
    leading_key = keys_df.columns[0]
    candidates = store.read(table, near=keys_df)
    key_values = keys_df.select(leading_key).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    if len(key_values) <= _MAX_PUSHDOWN_VALUES:
        candidates = candidates.filter(
            F.col(leading_key).isin([value for (value,) in key_values])
        )
    return candidates


def read_matching_rows(
    store: Store, table: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows matching the batch's keys.

    If the table does not exist yet, return an empty DataFrame with the batch's schema.
    """
    if table not in store:
        return batch.filter("false")
    return read_candidate_rows(store, table, batch.select(*keys)).join(
        batch.select(*keys).distinct(), list(keys), "left_semi"
    )


def merge_batch(
    store: Store,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> TableChange:
    """Aggregate a batch with the stored rows that share its keys and return the result as an upsert."""
    return upsert(
        batch.unionByName(read_matching_rows(store, table, batch, keys))
        .groupBy(*keys)
        .agg(*agg_exprs),
        keys,
    )
