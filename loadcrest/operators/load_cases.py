"""Rank the top N load sets for each element.

Ranking with a window would unpivot and sort twelve rows for every result row. Instead, Spark sorts and shuffles the
wide rows, and each task ranks all twelve columns of a batch with vectorized operations. The ranking runs twice:
a map-side pass prunes rows that cannot reach the top N, so each task emits only a few dozen rows for even the
longest step history, and a second pass after the shuffle produces the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcrest.layouts import AREAS
from loadcrest.operators.maxima import has_keys

_SORT_COLUMNS = ("elem_id", "set_n", "source_db")
_RANKED_DDL = "elem_id bigint, area int, place bigint, set_n bigint, set_value double, source_db string, top_value double"


def _get_ranked_row_indices(rows: pa.RecordBatch, places: int) -> np.ndarray:
    """Return the row index for each [area, rank, element], or -1 where no load set remains.

    ``rows`` must be sorted by ``_SORT_COLUMNS``.
    """
    element_ids = rows["elem_id"].to_numpy()
    set_ids = rows["set_n"].to_numpy()
    is_group_start = np.concatenate([[True], element_ids[1:] != element_ids[:-1]])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    ranked_indices = np.full((len(AREAS), places, len(group_starts)), -1)
    for area_idx, name in enumerate(AREAS):
        values = rows[name].to_numpy(zero_copy_only=False, writable=True)
        for indices_at_rank in ranked_indices[area_idx]:
            max_indices = np.flatnonzero(
                values == np.fmax.reduceat(values, group_starts)[group_ids]
            )
            first_max_indices = max_indices[
                np.diff(group_ids[max_indices], prepend=-1) > 0
            ]
            indices_at_rank[group_ids[first_max_indices]] = first_max_indices
            values[set_ids == set_ids[indices_at_rank][group_ids]] = np.nan
    return ranked_indices


def _filter_top_candidates(rows: pa.RecordBatch, places: int) -> pa.RecordBatch:
    ranked_indices = _get_ranked_row_indices(rows, places)
    return rows.filter(
        np.bincount(ranked_indices[ranked_indices >= 0], minlength=len(rows)) > 0
    )


def _build_ranking_batch(rows: pa.RecordBatch, places: int) -> pa.RecordBatch:
    ranked_indices = _get_ranked_row_indices(rows, places)
    area_idx, rank_idx, element_idx = np.nonzero(ranked_indices >= 0)
    row_idx = ranked_indices[area_idx, rank_idx, element_idx]
    values = np.stack([rows[name].to_numpy(zero_copy_only=False) for name in AREAS])
    return pa.record_batch(
        {
            "elem_id": rows["elem_id"].take(row_idx),
            "area": area_idx.astype(np.int32),
            "place": rank_idx + 1,
            "set_n": rows["set_n"].take(row_idx),
            "set_value": values[area_idx, row_idx],
            "source_db": rows["source_db"].take(row_idx),
            "top_value": values[area_idx, ranked_indices[area_idx, 0, element_idx]],
        }
    )


def _map_element_groups(
    work: Callable[[pa.RecordBatch, int], pa.RecordBatch],
    places: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to complete element groups.

    A batch's last element may continue in the next batch, so it is buffered, keeping only its top N candidates.
    """
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        element_ids = rows["elem_id"].to_numpy()
        if last_group_start := np.searchsorted(element_ids, element_ids[-1]):
            yield work(rows.slice(0, last_group_start), places)
        buffered = [_filter_top_candidates(rows.slice(last_group_start), places)]
    yield from (work(rows, places) for rows in filter(len, buffered))


def get_top_load_cases(results: DataFrame, places: int = 3) -> DataFrame:
    """Return the top load sets by value per element and area column, with their ``margin`` below the maximum.

    A set's value is its maximum across all databases. Ties are broken by lowest set, then by database name.
    """
    rows = (
        results.filter(has_keys())
        .select(*_SORT_COLUMNS, *AREAS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    return (
        rows.mapInArrow(
            partial(_map_element_groups, _filter_top_candidates, places), rows.schema
        )
        .repartition("elem_id")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            partial(_map_element_groups, _build_ranking_batch, places), _RANKED_DDL
        )
        .selectExpr(
            "elem_id",
            f"array{AREAS}[area] AS reinforcement_type",
            "place",
            "set_n",
            "set_value",
            "source_db",
            "top_value - set_value AS margin",
        )
    )
