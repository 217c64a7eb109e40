"""Jobs that run a dataset's tables through the streaming queries and stop once all available data is processed.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new data. File-based jobs
also accept a directory as the source, and monitor it continuously if ``every`` is a trigger interval such as
'1 minute'. To run any other query continuously, use ``loadcrest.streaming`` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.layouts import (
    AREAS,
    FILE_KEY,
    METRICS,
    SHEAR,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators.reports import REPORT_INPUT_COLUMNS
from loadcrest.runtime.session import run_concurrently
from loadcrest.sinks.store import Store
from loadcrest.sources.tables import read_elements
from loadcrest.streaming import databases, files, results
from loadcrest.streaming.runner import await_queries
from loadcrest.streaming.sources import replay_table

BATCHES = 3


def stream_envelope_wide(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update the wide ``envelope`` as result rows stream in from running solvers."""
    store = Store(spark, output)
    results_df = replay_table(
        spark, source, "result_rows", store, batches, ["elem_id", *METRICS]
    )
    await_queries(
        results.track_envelope(results_df, read_elements(spark, source), store)
    )
    return store.read("envelope")


def stream_source_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the source ``report`` from streamed result rows, routing rows without a key to ``keyless_rows``."""
    store = Store(spark, output)
    results_df = replay_table(
        spark, source, "result_rows", store, batches, REPORT_INPUT_COLUMNS
    )
    await_queries(results.track_source_report(results_df, store))
    return store.read("report")


def stream_shell_sums(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update ``shell_sums``, each shell's summed shear envelope, from streamed result rows."""
    store = Store(spark, output)
    results_df = replay_table(
        spark, source, "result_rows", store, batches, ["elem_id", *SHEAR]
    )
    await_queries(
        results.track_shell_sums(results_df, read_elements(spark, source), store)
    )
    return store.read("shell_sums")


def stream_element_verification(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Verify ``elements`` as their definitions arrive, writing one row to ``alerts`` per conflicting element."""
    store = Store(spark, output)
    await_queries(
        results.track_element_verification(
            replay_table(spark, source, "element_rows", store, batches), store
        )
    )
    return store.read("elements")


def stream_results_await_elements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Update an ``envelope`` from result and definition streams, buffering early results and retracting conflicts."""
    store = Store(spark, output)
    results_df, definitions_df = run_concurrently(
        spark,
        lambda: replay_table(
            spark, source, "result_rows", store, batches, ["elem_id", *AREAS]
        ),
        lambda: replay_table(spark, source, "element_rows", store, batches),
    )
    await_queries(results.track_results_and_elements(results_df, definitions_df, store))
    return store.read("envelope")


def stream_daily_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Append streamed result rows exactly once to ``landed``, and count rows, databases and elements per day."""
    store = Store(spark, output)
    await_queries(
        results.ingest_results(
            replay_table(spark, source, "result_rows", store, batches), store
        )
    )
    return results.daily_ingestion_stats(store.read("landed"))


def stream_database_drop_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
    every: str = "",
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Merge incoming database files into a running ``envelope`` per folder, recording skipped input in ``skipped``.

    Element definitions are not required. A file whose content or write-ahead log changes is reprocessed without
    double counting. Deleting a file from the folder does not remove its contribution.
    """
    store = Store(spark, output)
    feed = databases.watch_databases(store, source, "db_files", names, batches)
    await_queries(
        databases.track_databases(
            feed, store, every, names, verified=False, keeps_vanished=True
        )
    )
    return store.read("envelope")


def stream_live_databases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
    every: str = "",
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Keep each folder's verified ``envelope`` in sync with database updates, deletions and write-ahead log appends.

    ``source`` is a directory, or a dataset with an issue_files table. Maxima can decrease as well as increase, and a
    folder's rows are retracted while it has ``mismatches``. Also publishes the ``changes`` and ``skipped`` tables.
    """
    store = Store(spark, output)
    feed = databases.watch_databases(store, source, "issue_files", names, batches)
    await_queries(databases.track_databases(feed, store, every, names))
    return store.read("envelope")


def stream_csv_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = BATCHES,
    every: str = "",
    keep_empty_last: bool = False,
) -> DataFrame:
    """Route lines of semicolon-delimited files to ``staging`` or ``quarantine``, with ``totals`` per database.

    A file is treated as complete on arrival. Any lines appended to it later are still ingested.
    """
    store = Store(spark, output)
    feed = files.watch_csv_files(store, source, batches)
    await_queries(
        files.track_csv_files(
            feed, store, every, waits=False, keep_empty_last=keep_empty_last
        )
    )
    return store.read("totals")


def follow_csv_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str = "",
    keep_empty_last: bool = False,
) -> DataFrame:
    """Tail semicolon-delimited files that are still being written, staging each complete line exactly once.

    An unterminated last line is held until its file is marked complete, by a sibling NAME.csv.done marker or by a true
    is_finished in its table row. Publishes the same tables as ``stream_csv_import``, and lists in ``notices`` the
    files that were truncated and reingested. Returns the lines of ``staging`` and ``quarantine``, each with the number
    of the file version that completed it.
    """
    store = Store(spark, output)
    await_queries(
        files.track_csv_files(
            files.watch_csv_files(store, source),
            store,
            every,
            keep_empty_last=keep_empty_last,
        )
    )
    accepted_df, rejected_df = (
        store.read(table).select(
            *FILE_KEY,
            "line_no",
            "line_text",
            F.lit(is_accepted).alias("accepted"),
            "stage_no",
        )
        for table, is_accepted in (("staging", True), ("quarantine", False))
    )
    return accepted_df.union(rejected_df)
