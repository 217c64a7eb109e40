"""Streaming envelopes, reports and validation of ingested rows.

Running maxima are kept in Spark's state store, one entry per element, and each micro-batch writes only the elements
it updated. Rows are pre-aggregated before the shuffle and static tables are joined after it, so a hot key is
reduced to one row.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcrest.functions.columns import build_column_exprs
from loadcrest.layouts import AREAS, METRICS, REPORT_KEYS, SHEAR_SUMS
from loadcrest.operators.elements import (
    definition,
    get_first_definitions,
    get_shell_ids,
)
from loadcrest.operators.envelopes import (
    has_any_metric,
    to_standard_layout,
    with_shear_sums,
)
from loadcrest.operators.maxima import (
    ROW_KEY,
    envelope,
    has_keys,
    drop_null_element_ids,
)
from loadcrest.operators.reports import build_source_report
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import TableChange, Store, append, upsert
from loadcrest.streaming.runner import start
from loadcrest.streaming.stored import build_element_index, read_matching_rows


def _deduplicate_within_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        yield batch.take(
            indexed.group_by(keys, use_threads=False)
            .aggregate([("row", "min")])["row_min"]
            .to_numpy()
        )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key.

    Arrow batches are deduplicated first, as ``dropDuplicates`` alone would shuffle all rows of a hot key to one task.
    """
    return stream.mapInArrow(
        partial(_deduplicate_within_batches, list(keys)), stream.schema
    ).dropDuplicates(keys)


def track_envelope(
    results: DataFrame, element_rows: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``envelope`` table for the elements of a static table, even if their definitions conflict."""
    lookup_types = build_element_index(
        get_first_definitions(element_rows, "elem_type").select("elem_id", "elem_type")
    )

    def build_changes(maxima: DataFrame) -> dict[str, TableChange]:
        with_metrics = checkpoint(maxima).filter(has_any_metric())
        with_types = with_metrics.join(lookup_types(with_metrics), "elem_id")
        return {"envelope": upsert(to_standard_layout(with_types), ["elem_id"])}

    return [
        start(
            envelope(drop_null_element_ids(results), ["elem_id"], METRICS),
            store,
            "envelope",
            build_changes,
            every,
        )
    ]


def track_shell_sums(
    results: DataFrame, element_rows: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``shell_sums`` table, which holds each shell's maximum shear sum at both ends."""
    lookup_shells = build_element_index(get_shell_ids(element_rows))

    def build_changes(batch: DataFrame) -> dict[str, TableChange]:
        updates = checkpoint(batch)
        return {
            "shell_sums": upsert(
                updates.join(lookup_shells(updates), "elem_id"), ["elem_id"]
            )
        }

    max_sums = envelope(
        with_shear_sums(drop_null_element_ids(results)), ["elem_id"], SHEAR_SUMS
    )
    return [start(max_sums, store, "shell_sums", build_changes, every)]


def track_source_report(
    results: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``report`` table and append rows with no element or load set to ``keyless_rows``."""
    return [
        start(
            build_source_report(results),
            store,
            "report",
            lambda batch: {"report": upsert(batch, REPORT_KEYS)},
            every,
        ),
        start(
            results.filter(~has_keys()),
            store,
            "keyless_rows",
            lambda batch: {"keyless_rows": append(batch)},
            every,
        ),
    ]


def track_element_verification(
    element_rows: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``elements`` table and upsert one row into ``alerts`` per element with conflicting definitions."""
    # Each variant and each database of an element has its own state entry, so entry size stays bounded.
    observations = (
        drop_null_element_ids(element_rows)
        .withColumn("variant", F.unhex(F.sha2(F.to_json(definition()), 256)))
        .selectExpr(
            "elem_id",
            "stack(2, variant, NULL, NULL, source_db) AS (variant, source_db)",
        )
    )
    statuses = (
        deduplicate_stream(observations, observations.columns)
        .groupBy("elem_id")
        .agg(
            F.count("variant").alias("variant_count"),
            F.count("source_db").alias("database_count"),
            F.expr("if(count(variant) = 1, 'verified', 'conflict') AS status"),
        )
    )

    def build_changes(batch: DataFrame) -> dict[str, TableChange]:
        staged = store.stage("elements", batch)
        conflicts = store.read(staged).filter("status = 'conflict'").select("elem_id")
        return {
            "elements": upsert(staged, ["elem_id"]),
            "alerts": upsert(conflicts, ["elem_id"]),
        }

    return [start(statuses, store, "elements", build_changes, every)]


def track_results_and_elements(
    results: DataFrame, element_rows: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``envelope`` table from result and element streams, which may arrive in either order.

    Both update one state entry per element, so early results are buffered as maxima rather than as rows. Values are
    null unless the element is 'verified'; it is 'pending' before its first definition and may end in 'conflict'.
    """
    events = results.select("elem_id", *AREAS, F.lit(True).alias("solved")).unionByName(
        element_rows.select("elem_id", definition().alias("definition")),
        allowMissingColumns=True,
    )
    agg_exprs = [
        F.max("solved").alias("solved"),
        F.min("definition").alias("low"),
        F.max("definition").alias("high"),
    ]
    status = "CASE WHEN low IS NULL THEN 'pending' WHEN low <=> high THEN 'verified' ELSE 'conflict' END AS status"
    masked_envelope = (
        envelope(drop_null_element_ids(events), ["elem_id"], AREAS, *agg_exprs)
        .filter("solved")
        .selectExpr("elem_id", status, "low.elem_type", *AREAS)
        .select(
            "elem_id",
            "status",
            *build_column_exprs(
                "if(status = 'verified', {0}, NULL)", ["elem_type", *AREAS]
            )
        )
    )
    return [
        start(
            masked_envelope,
            store,
            "envelope",
            lambda batch: {"envelope": upsert(batch, ["elem_id"])},
            every,
        )
    ]


def ingest_results(
    results: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Append deduplicated result rows to the ``landed`` table, regardless of how late duplicates arrive.

    The ``seen`` table tracks ingested rows as bitmaps: one bit per row, in blocks of 64 rows of one source table.
    """
    keys = ["source_db", "table_ord", "block"]
    bitmap_columns = {
        "block": F.expr("shiftright(row_ord, 6)"),
        "bit": F.expr("shiftleft(1L, int(row_ord & 63))"),
    }

    def build_changes(batch: DataFrame) -> dict[str, TableChange]:
        rows = checkpoint(batch.dropDuplicates(ROW_KEY)).withColumns(bitmap_columns)
        batch_bitmaps = rows.groupBy(*keys).agg(F.bit_or("bit").alias("bits"))
        stored_bitmaps = checkpoint(
            read_matching_rows(store, "seen", batch_bitmaps, keys)
        )
        new_rows = (
            rows.join(stored_bitmaps, keys, "left")
            .filter("nvl(bits, 0) & bit = 0")
            .select(*batch.columns)
        )
        merged_bitmaps = (
            batch_bitmaps.unionByName(stored_bitmaps)
            .groupBy(*keys)
            .agg(F.bit_or("bits").alias("bits"))
        )
        return {"landed": append(new_rows), "seen": upsert(merged_bitmaps, keys)}

    return [start(results, store, "landed", build_changes, every)]


def daily_ingestion_stats(ingested: DataFrame) -> DataFrame:
    """Return exact counts of ingested rows, databases, elements and rows with a missing key per solver write date."""
    per_element = ingested.groupBy(
        F.to_date("written_at").alias("written_on"), "source_db", "elem_id"
    ).agg(F.count("*").alias("rows"), F.count_if(~has_keys()).alias("keyless"))
    return per_element.groupBy("written_on").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("source_db").alias("database_count"),
        F.count_distinct("elem_id").alias("element_count"),
        F.sum("keyless").alias("keyless_rows"),
    )
