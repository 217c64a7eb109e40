"""Ingest semicolon-delimited CSV files that are still being written or copied.

Each line is staged once, as soon as it is complete. A step reads only the bytes after each file's saved position.
Lines from deleted files are retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcrest.functions.columns import build_column_exprs
from loadcrest.functions.names import database_part, table_part
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.appended_lines import (
    INITIAL_POSITION,
    advance_positions,
    fingerprint_line,
    compute_chunk_stats,
    extract_new_lines,
)
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import TableChange, Store, append, upsert
from loadcrest.streaming.feeds import Feed, FileKind, process_file_changes, open_feed
from loadcrest.streaming.stored import merge_batch, read_matching_rows

# A marker file with a CSV file's name plus this suffix marks that file as finished.
FINISHED_SUFFIX = ".done"

_FILE_KEY_COLUMNS = list(FILE_KEY)
_LINE_KEY = [*FILE_KEY, "is_ended"]
_LINE_COLUMNS = [
    *FILE_KEY,
    "db_name",
    "table_name",
    "line_no",
    "line_text",
    "is_ended",
    "stage_no",
]
# Per-file counts of accepted and rejected lines: first for all lines, then for terminated lines only.
_ZERO_LINE_COUNTS_EXPR = "named_struct('accepted', 0L, 'rejected', 0L, 'ended_accepted', 0L, 'ended_rejected', 0L)"


def watch_csv_files(store: Store, source: str, batches: int = 1) -> Feed:
    """Return a feed of the files named DB_TABLE.csv in a folder, or in a dataset's csv_files table."""
    companions = {"marker": FINISHED_SUFFIX}
    kind = FileKind(
        "csv_files",
        ".csv",
        companions,
        lambda name: name.endswith(".csv") & name.contains("_"),
    )
    return open_feed(store, source, kind, batches)


def _add_resume_state(feed: Feed, store: Store, files: DataFrame) -> DataFrame:
    """Add each file's saved line counts (``tally``), its resume ``position``, and a ``restart`` reason if reset."""
    initial_position = F.expr(INITIAL_POSITION)
    if "positions" not in store:
        null_columns = {
            "tally": F.expr(f"if(false, {_ZERO_LINE_COUNTS_EXPR}, NULL)"),
            "restart": F.lit(None).cast("string"),
        }
        return files.withColumns({"position": initial_position, **null_columns})
    saved_state = checkpoint(
        files.join(
            read_matching_rows(store, "positions", files, FILE_KEY),
            _FILE_KEY_COLUMNS,
            "left",
        )
    )
    is_truncated = F.expr(
        "size_bytes < greatest(position.size_bytes, position.taken_bytes)"
    )
    last_lines = saved_state.filter(
        F.expr("position.taken_bytes > 0") & ~is_truncated
    ).withColumns(
        {
            "start": F.expr("position.taken_bytes - position.last_line.length"),
            "stop": F.col("position.taken_bytes"),
        }
    )
    fingerprints = (
        feed.whole_lines(last_lines)
        .filter("content IS NOT NULL")
        .select(*FILE_KEY, fingerprint_line(F.col("content")))
    )
    fingerprints = (
        fingerprints.toDF(*FILE_KEY, "found")
        .groupBy(*FILE_KEY)
        .agg(F.max("found").alias("found"))
    )
    restart_reason = F.when(is_truncated, "shorter").when(
        F.expr("found != position.last_line"), "rewritten"
    )
    reset_position = initial_position.withField(
        "stage_no", F.expr("nvl(position.stage_no, 0)")
    )
    position = F.coalesce(
        F.when(restart_reason.isNull(), F.col("position")), reset_position
    )
    resume_state = saved_state.join(
        fingerprints, _FILE_KEY_COLUMNS, "left"
    ).withColumns({"restart": restart_reason, "position": position})
    return checkpoint(resume_state.drop("found"))


def _update_line_counts(
    files: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Add new lines to each file's ``tally`` and subtract those they replace. Keep the old counts in ``old_tally``."""
    lines = accepted.selectExpr(*_LINE_KEY, "true AS is_good").union(
        rejected.selectExpr(*_LINE_KEY, "false")
    )
    new_counts = lines.groupBy(*FILE_KEY).agg(
        F.expr("count_if(is_good) AS accepted"),
        F.expr("count_if(NOT is_good) AS rejected"),
        F.expr("count_if(is_ended AND is_good) AS ended_accepted"),
        F.expr("count_if(is_ended AND NOT is_good) AS ended_rejected"),
    )
    sums = (
        F.expr(
            f"nvl(if(restart IS NULL, tally.ended_{name.removeprefix('ended_')}, 0), 0) + nvl({name}, 0) AS {name}"
        )
        for name in new_counts.columns[len(FILE_KEY) :]
    )
    count_columns = {"old_tally": F.col("tally"), "tally": F.struct(*sums)}
    return (
        files.join(new_counts, _FILE_KEY_COLUMNS, "left")
        .withColumns(count_columns)
        .select(*files.columns, "old_tally")
    )


def track_csv_files(
    feed: Feed,
    store: Store,
    every: str | None = None,
    waits: bool = True,
    keep_empty_last: bool = False,
) -> list[StreamingQuery]:
    """Route new data lines to ``staging`` or ``quarantine``, and maintain ``totals`` per database.

    A file that was truncated, or whose last ingested line has moved or changed, is reprocessed and its earlier lines
    are replaced. It is recorded in ``notices`` as 'shorter' or 'rewritten', and an unreadable file as 'unreadable'.

    :param waits: defer an unterminated last line until its file is marked finished. If such a line is ingested and
        the file grows afterwards, it is replaced by the updated line.
    """

    def build_table_changes(changed: DataFrame) -> dict[str, TableChange]:
        is_finished = F.expr(
            f"{not waits} OR marker IS NOT NULL OR own.version.is_finished IS TRUE AS is_finished"
        )
        existing_files = changed.filter("own IS NOT NULL").select(
            *FILE_KEY, "own", "own.version.size_bytes", is_finished
        )
        files = _add_resume_state(feed, store, existing_files)
        unread_ranges = files.withColumns(
            {"start": F.col("position.taken_bytes"), "stop": F.col("size_bytes")}
        )
        chunks = checkpoint(feed.whole_lines(unread_ranges.filter("start < stop")))
        resume_positions = files.select(*FILE_KEY, "position", "is_finished")
        chunk_stats = checkpoint(
            compute_chunk_stats(chunks, resume_positions, keep_empty_last)
        )

        name, reason = F.col("file_name"), F.col("reason")
        target_columns = {
            "db_name": database_part(name),
            "table_name": table_part(name),
        }
        accepted, rejected = store.stage_split(
            extract_new_lines(chunks, chunk_stats, keep_empty_last).withColumns(
                target_columns
            ),
            staging=(reason.isNull(), _LINE_COLUMNS),
            quarantine=(~reason.isin("header", "blank"), [*_LINE_COLUMNS, "reason"]),
        )
        processed = checkpoint(
            _update_line_counts(
                advance_positions(files, chunk_stats),
                store.read(accepted),
                store.read(rejected),
            )
        )
        had_unterminated = "old_tally.accepted + old_tally.rejected > old_tally.ended_accepted + old_tally.ended_rejected"
        stale_keys = processed.filter(
            f"restart IS NOT NULL OR {had_unterminated}"
        ).selectExpr(
            *FILE_KEY,
            "explode(if(restart IS NULL, array(false), array(false, true))) AS is_ended",
        )
        deltas = processed.withColumns(target_columns).selectExpr(
            "folder",
            "db_name",
            "nvl2(old_tally, 0L, 1L) AS file_count",
            *(
                f"tally.{status} - nvl(old_tally.{status}, 0) AS {status}_lines"
                for status in ("accepted", "rejected")
            ),
        )
        notice_expr = "explode(array_compact(array(restart, if(is_read, NULL, 'unreadable')))) AS reason"
        return {
            "staging": upsert(accepted, _LINE_KEY, retired=stale_keys),
            "quarantine": upsert(rejected, _LINE_KEY, retired=stale_keys),
            "positions": upsert(
                processed.select(*FILE_KEY, "position", "tally"), FILE_KEY
            ),
            "totals": merge_batch(
                store,
                "totals",
                deltas,
                deltas.columns[:2],
                build_column_exprs("sum({0})", deltas.columns[2:]),
            ),
            "notices": append(
                processed.selectExpr(*FILE_KEY, "position.stage_no", notice_expr)
            ),
        }

    return process_file_changes(feed, store, build_table_changes, every)
