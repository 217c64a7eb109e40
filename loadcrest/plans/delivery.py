"""Jobs that deliver output files to stable paths for use by a solver or an archive.

``target`` defaults to the ``delivered`` folder under the output path. Each file appears atomically, and only after all
files have been copied. A rerun overwrites the files it delivers and leaves the rest of the target untouched, so a file
that a later run no longer delivers is not deleted.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.layouts import FILE_KEY, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators import delivered_files, folder_reports, logged_databases
from loadcrest.operators.skew import skew_aware_join
from loadcrest.operators.skips import list_skipped_items
from loadcrest.plans.databases import publish_envelopes
from loadcrest.runtime.session import run_concurrently
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.copies import deliver_databases, deliver_files
from loadcrest.sinks.solver_files import write_report_databases, write_report_files
from loadcrest.sinks.store import Store, files, replace
from loadcrest.sources.database_files import fetch_databases, map_logs_to_databases
from loadcrest.sources.sqlite import file_ignore_reason
from loadcrest.sources.tables import open_database_files, open_raw_database_files
from loadcrest.sources.text_pieces import decode_content, fetch_in_pieces


def _publish_reports(
    database_files: DataFrame, folders: DataFrame, store: Store, names: Conventions
) -> None:
    """Publish report files for every folder, including empty reports, so that stale deliveries are overwritten."""
    analysis = checkpoint(folder_reports.analyze_databases(database_files, names))
    report = folder_reports.select_report_entries(analysis)
    store.publish(
        report_files=files(
            partial(write_report_files, report, names=names, folders=folders)
        ),
        report_databases=files(
            partial(write_report_databases, report, names=names, folders=folders)
        ),
        report_skipped=replace(list_skipped_items(analysis)),
    )


def deliver_folder_outputs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target: str = "",
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Deliver each folder's two envelope databases and its source report (database and CSV) to TARGET/FOLDER.

    A folder with conflicting element definitions gets only its report. Publishes the generated files, ``verdicts``
    with each first mismatch, and the items excluded from the envelopes (``skipped``) and reports (``report_skipped``).
    Publishes and returns ``contents``: row and element counts per table, read back from the delivered files.
    """
    store = Store(spark, output)
    databases = open_database_files(spark, source)
    target = target or f"{store.root}/delivered"
    source_files = databases.listing.filter(
        file_ignore_reason(F.col("file_name"), names.output_databases).isNull()
    )
    folders = checkpoint(source_files.select("folder").distinct())
    database_files = databases.load_all()
    run_concurrently(
        spark,
        lambda: publish_envelopes(database_files, store, names, summed=True),
        lambda: _publish_reports(database_files, folders, store, names),
    )

    output_files = reduce(
        DataFrame.union,
        (
            store.read(dataset).withColumn(
                "origin", F.concat(F.lit(f"{store.folder(dataset)}/"), "path")
            )
            for dataset in ("databases", "report_databases", "report_files")
        ),
    )
    # Skip folders with no source database, such as an earlier delivery nested inside the input.
    delivered = deliver_files(
        skew_aware_join(output_files, folders, ["folder"], "left_semi"), target
    )
    is_csv = F.col("file_name") == names.report_csv_file
    database_summary = delivered_files.summarize_databases(
        fetch_databases(delivered.filter(~is_csv), target), names
    )
    csv_summary = delivered_files.summarize_report_files(
        decode_content(fetch_in_pieces(delivered.filter(is_csv), target)), names
    )
    store.publish(contents=replace(database_summary.union(csv_summary)))
    return store.read("contents")


def consolidate_logged_databases(
    spark: SparkSession, source: str, output: str | None = None, *, target: str = ""
) -> DataFrame:
    """Copy each database to TARGET/FOLDER as a single file with its WAL or journal applied, and report the changes.

    ``source`` is a dataset with an issue_files table, or a directory. Publishes the file listing as ``copies``.
    ``skipped`` lists items that are unreadable with or without their log, plus orphaned logs. Publishes and returns
    ``differences``: rows whose occurrence count differs between the main file alone and the committed state.
    """
    store = Store(spark, output)
    raw_files = open_raw_database_files(spark, source, "issue_files")
    databases = raw_files.listing.filter(F.col("file_name").endswith(".db"))
    log_mapping = checkpoint(map_logs_to_databases(raw_files.listing))
    committed = open_database_files(spark, source, "issue_files").load(databases)
    before = raw_files.load(
        skew_aware_join(databases, log_mapping, FILE_KEY, "left_semi")
    )
    unreadable = checkpoint(logged_databases.find_unreadable_items(before, committed))

    orphan_logs = log_mapping.join(databases, list(FILE_KEY), "left_anti")
    orphan_logs = orphan_logs.selectExpr(
        "folder", "log_name AS file_name", "'log_without_database' AS reason"
    )
    readable = logged_databases.filter_readable_files(committed, unreadable)
    after = skew_aware_join(committed, log_mapping, FILE_KEY, "left_semi")
    store.publish(
        copies=replace(
            deliver_databases(readable, target or f"{store.root}/delivered")
        ),
        skipped=replace(unreadable.unionByName(orphan_logs, allowMissingColumns=True)),
        differences=replace(logged_databases.diff_records(before, after, unreadable)),
    )
    return store.read("differences")
