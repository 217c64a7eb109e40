"""Incrementally maintain envelopes while solvers are still writing to their databases and logs.

Each step reads only the changed sources and compares their new partial aggregates with those stored in ``shares``.
Values that only increased, as they do during a run, are merged into the stored ``elements``. An element is recomputed
from all its partials only if a value decreased or was removed, so unchanged sources are never reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcrest.layouts import FILE_KEY, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators import source_shares
from loadcrest.operators.skew import skew_aware_join
from loadcrest.operators.skips import list_skipped_items
from loadcrest.operators.source_shares import (
    ELEMENT_KEY,
    merge_partials,
    build_envelope_rows,
)
from loadcrest.runtime.shared import checkpoint, scratch_mount
from loadcrest.sinks.store import TableChange, Store, upsert
from loadcrest.sources.snapshots import LOG_SUFFIXES
from loadcrest.sources.sqlite import file_ignore_reason
from loadcrest.streaming.feeds import Feed, FileKind, process_file_changes, open_feed
from loadcrest.streaming.stored import read_candidate_rows, read_matching_rows


def watch_databases(
    store: Store,
    source: str,
    table: str = "db_files",
    names: Conventions = DEFAULT_CONVENTIONS,
    batches: int = 1,
) -> Feed:
    """Return a feed of the source databases and logs in a folder, or in a dataset's file table ``table``."""
    kind = FileKind(
        table,
        ".db",
        LOG_SUFFIXES,
        lambda name: file_ignore_reason(name, names.output_databases).isNull(),
    )
    return open_feed(store, source, kind, batches)


def _get_updated_elements(
    store: Store, replaced_files: DataFrame, partials: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the element keys affected by the new ``partials`` of ``replaced_files``, and their remaining rows."""
    if "shares" not in store:
        elements = checkpoint(merge_partials(partials))
        return elements.select(*ELEMENT_KEY), elements
    old_partials = skew_aware_join(
        read_candidate_rows(store, "shares", replaced_files),
        replaced_files,
        FILE_KEY,
        "left_semi",
    )
    deltas = checkpoint(source_shares.compute_partial_deltas(old_partials, partials))
    increased = deltas.filter("NOT has_fallen").drop("has_fallen")
    decreased = deltas.filter("has_fallen")
    to_merge = increased.unionByName(
        read_matching_rows(store, "elements", increased, ELEMENT_KEY)
    )
    if not decreased.isEmpty():
        stored_partials = read_candidate_rows(
            store, "shares", decreased.select("folder")
        )
        current_partials = skew_aware_join(
            stored_partials, replaced_files, FILE_KEY, "left_anti"
        ).unionByName(partials)
        to_merge = to_merge.unionByName(
            current_partials.join(decreased, ELEMENT_KEY, "left_semi").drop("file_name")
        )
    return deltas.select(*ELEMENT_KEY), checkpoint(merge_partials(to_merge))


def _apply_verification(
    store: Store, affected_keys: DataFrame, elements: DataFrame
) -> dict[str, TableChange]:
    """Update ``mismatches``, retract a folder's envelope on its first mismatch, and restore it once none remain."""
    mismatches = source_shares.mismatches(elements)
    is_first = "mismatches" not in store
    previous = (
        mismatches.filter("false")
        if is_first
        else read_candidate_rows(store, "mismatches", affected_keys.select("folder"))
    )
    previous = previous.join(
        affected_keys.withColumn("is_touched", F.lit(True)), ELEMENT_KEY, "left"
    )
    flags = mismatches.selectExpr("folder", "false AS failed", "true AS fails")
    flags = flags.union(previous.selectExpr("folder", "true", "is_touched IS NULL"))
    statuses = checkpoint(
        flags.groupBy("folder").agg(
            F.max("failed").alias("failed"), F.max("fails").alias("fails")
        )
    )
    changed_folders = statuses.filter("failed != fails").select("folder")
    if not is_first and not changed_folders.isEmpty():
        other_elements = skew_aware_join(
            read_candidate_rows(store, "elements", changed_folders),
            changed_folders,
            ["folder"],
            "left_semi",
        )
        other_elements = checkpoint(
            other_elements.join(affected_keys, ELEMENT_KEY, "left_anti")
        )
        affected_keys = affected_keys.union(other_elements.select(*ELEMENT_KEY))
        elements = elements.unionByName(other_elements)
    valid_elements = skew_aware_join(elements, statuses, ["folder"], "left").filter(
        "fails IS NOT TRUE"
    )
    return {
        "envelope": upsert(
            build_envelope_rows(valid_elements, verified=True),
            ELEMENT_KEY,
            retired=affected_keys,
        ),
        "mismatches": upsert(
            mismatches, ELEMENT_KEY, retired=previous.filter("is_touched")
        ),
    }


def track_databases(
    feed: Feed,
    store: Store,
    every: str | None = None,
    names: Conventions = DEFAULT_CONVENTIONS,
    verified: bool = True,
    keeps_vanished: bool = False,
) -> list[StreamingQuery]:
    """Keep the ``envelope`` table in sync with the sources' committed states, and record unusable input in ``skipped``.

    :param verified: include only defined elements of folders without ``mismatches``, and add the shells' shear sums.
    :param keeps_vanished: retain a source's partials after its file is deleted, for folders that get purged.
    """

    def build_table_changes(changed: DataFrame) -> dict[str, TableChange]:
        existing_files = changed.filter("own IS NOT NULL")
        replaced_files = (existing_files if keeps_vanished else changed).select(
            *FILE_KEY
        )
        with scratch_mount(store.spark) as scratch:
            results = checkpoint(
                source_shares.compute_source_partials(
                    feed.committed_files(existing_files, scratch), names
                )
            )
        partials = results.filter("skip IS NULL").drop("skip")
        affected_keys, elements = _get_updated_elements(store, replaced_files, partials)
        changes = {
            "shares": upsert(partials, FILE_KEY, retired=replaced_files),
            "skipped": upsert(
                list_skipped_items(results), FILE_KEY, retired=replaced_files
            ),
            "elements": upsert(elements, ELEMENT_KEY, retired=affected_keys),
        }
        if verified:
            return changes | _apply_verification(store, affected_keys, elements)
        return changes | {
            "envelope": upsert(
                build_envelope_rows(elements, verified=False),
                ELEMENT_KEY,
                retired=affected_keys,
            )
        }

    return process_file_changes(feed, store, build_table_changes, every)
