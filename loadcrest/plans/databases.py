"""Jobs that process folders of solver databases: build envelopes, trace lineage, and ingest and inspect rows.

``source`` is a dataset with a db_files table, or a filesystem directory. Each folder in it is processed independently.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.errors import UnreadableSourceError
from loadcrest.layouts import FILE_KEY, METRICS, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators import (
    database_audits,
    database_rows,
    folder_envelopes,
    folder_reports,
)
from loadcrest.operators.reports import filter_greater_entries
from loadcrest.operators.skips import list_skipped_items
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.solver_files import (
    write_envelope_databases,
    write_report_databases,
    write_report_files,
)
from loadcrest.sinks.store import Store, append, files, replace, upsert
from loadcrest.sources.database_files import database_file_name
from loadcrest.sources.sqlite import file_ignore_reason, scan_databases
from loadcrest.sources.tables import (
    open_database_files,
    open_raw_database_files,
    read_database_files,
)


def publish_envelopes(
    database_files: DataFrame,
    store: Store,
    names: Conventions,
    summed: bool,
    strict: bool = False,
    all_metrics: bool = False,
) -> DataFrame:
    """Publish the envelope ``databases`` for the given files, along with ``verdicts`` and ``skipped``.

    Returns the summed envelope if ``summed`` is set, otherwise the standard envelope.
    """
    summaries = checkpoint(folder_envelopes.summarize_elements(database_files, names))
    validation_df = checkpoint(folder_envelopes.validate_folders(summaries))
    if strict:
        folder_envelopes.raise_on_folder_mismatch(validation_df)
    elements = checkpoint(
        folder_envelopes.get_validated_elements(summaries, validation_df, names)
    )
    envelopes = {
        names.envelope_file: folder_envelopes.envelope_table(elements, names=names)
    }
    if summed:
        envelopes[names.summed_envelope_file] = folder_envelopes.envelope_table(
            elements, summed=True, names=names
        )
    valid_folders = validation_df.filter("status = 'ok'")
    if all_metrics:
        valid_folders = valid_folders.withColumn(
            "metrics_found", F.lit((1 << len(METRICS)) - 1)
        )
    store.publish(
        databases=files(
            partial(
                write_envelope_databases,
                valid_folders,
                elements,
                envelopes,
                names=names,
            )
        ),
        verdicts=replace(validation_df.select(*folder_envelopes.VALIDATION_COLUMNS)),
        skipped=replace(list_skipped_items(summaries)),
    )
    return envelopes[names.summed_envelope_file if summed else names.envelope_file]


def build_envelope_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    all_metrics: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build each folder's Envelope.db, containing its validated elements and the maximum of each metric per element.

    Folders with conflicting element definitions get no database; ``strict`` fails the whole job instead.
    Metrics with no values in a folder are omitted from its database unless ``all_metrics`` is set.
    Publishes ``databases``, ``verdicts`` (with the first mismatch) and ``skipped``, and returns the envelope.
    """
    database_files = read_database_files(spark, source)
    store = Store(spark, output)
    return publish_envelopes(
        database_files,
        store,
        names,
        summed=False,
        strict=strict,
        all_metrics=all_metrics,
    )


def build_summed_envelope_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    all_metrics: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build Envelope.db and, beside it, Envelope_Summed.db, in which shells carry the maximum of their shear sum.

    Works and publishes like ``build_envelope_database``, and returns the summed envelope.
    """
    database_files = read_database_files(spark, source)
    store = Store(spark, output)
    return publish_envelopes(
        database_files,
        store,
        names,
        summed=True,
        strict=strict,
        all_metrics=all_metrics,
    )


def build_verified_elements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build one typed Elements table for each folder whose databases have consistent element definitions.

    Publishes ``elements``, ``verdicts`` and ``skipped``, and returns ``elements``.
    """
    summaries = checkpoint(
        folder_envelopes.summarize_definitions(
            read_database_files(spark, source), names
        )
    )
    validation_df = checkpoint(folder_envelopes.validate_folders(summaries))
    elements = folder_envelopes.elements_table(
        folder_envelopes.get_validated_elements(summaries, validation_df, names)
    )
    store = Store(spark, output)
    store.publish(
        elements=replace(elements),
        verdicts=replace(validation_df),
        skipped=replace(list_skipped_items(summaries)),
    )
    return store.read("elements")


def verify_folder_elements(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Validate that all databases in a folder define each element identically, comparing cells as text.

    Returns each folder's validation result and first mismatch. ``strict`` raises an error naming the element and file.
    """
    summaries = folder_envelopes.summarize_definitions(
        read_database_files(spark, source), names
    )
    validation_df = folder_envelopes.validate_folders(summaries)
    if strict:
        validation_df = checkpoint(validation_df)
        folder_envelopes.raise_on_folder_mismatch(validation_df)
    return validation_df


def analyze_envelope_sources(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Report each element's maximum per reinforcement column, and the file, table and load set it came from.

    Publishes each folder's report as a file in ``reports`` and as a database in ``databases``, along with ``skipped``.
    """
    analysis = checkpoint(
        folder_reports.analyze_databases(read_database_files(spark, source), names)
    )
    report = folder_reports.select_report_entries(analysis)
    Store(spark, output).publish(
        reports=files(partial(write_report_files, report, names=names)),
        databases=files(partial(write_report_databases, report, names=names)),
        skipped=replace(list_skipped_items(analysis)),
    )
    return report


def analyze_sources_resumable(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    last_month: str = "9999-12",
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Incrementally update a stored source report, in one batch per file modification month, oldest first.

    Each batch upserts strictly greater maxima into ``report`` and records its files in ``done_files`` in the same
    commit, so an interrupted job resumes with the remaining files. Files modified after ``last_month`` are deferred.
    A file that is not fully readable or has no tables may still be in transit, so it is listed in ``skipped`` and
    retried. A processed file is never reread; if it or its log has since changed, a later call lists it in ``changed``.
    """
    store = Store(spark, output)
    databases = open_database_files(spark, source)
    pending_files = databases.listing.filter(
        file_ignore_reason(F.col("file_name"), names.output_databases).isNull()
    )
    database_name = database_file_name(F.col("file_name")).alias("file_name")
    last_modified = databases.listing.groupBy("folder", database_name).agg(
        F.max("modified_at").alias("changed_at")
    )
    if "done_files" in store:
        processed_files = store.read("done_files")
        pending_files = pending_files.join(processed_files, list(FILE_KEY), "left_anti")
        store.publish(
            changed=replace(
                last_modified.join(
                    processed_files, list(FILE_KEY), "left_semi"
                ).subtract(processed_files)
            )
        )
    months = pending_files.selectExpr(
        "date_format(date(modified_at), 'yyyy-MM') AS month"
    ).distinct()

    def analyze_batch(batch_files: DataFrame, month: str) -> DataFrame:
        analysis = folder_reports.analyze_databases(
            databases.load(batch_files), names, list_empty=True
        )
        return analysis.withColumn("run_month", F.lit(month))

    # Only the distinct months are collected to the driver.
    for (month,) in sorted(months.filter(F.col("month") <= last_month).collect()):
        month_start = f"TIMESTAMP_NTZ '{month}-01'"
        batch_files = pending_files.filter(
            f"modified_at >= {month_start} AND modified_at < {month_start} + INTERVAL 1 MONTH"
        )
        analysis = checkpoint(analyze_batch(batch_files, month))
        entries = folder_reports.select_report_entries(analysis)
        if "report" in store:
            existing_entries = store.read(
                "report", near=entries.select(*folder_reports.FOLDER_REPORT_KEYS)
            )
            entries = filter_greater_entries(
                existing_entries, entries, folder_reports.FOLDER_REPORT_KEYS
            )
        attempted_files = batch_files.select(*FILE_KEY)
        skipped = list_skipped_items(analysis)
        retryable_files = skipped.filter(
            "reason IN ('unreadable_file', 'unreadable_table', 'no_tables')"
        )
        completed_files = attempted_files.join(
            retryable_files, list(FILE_KEY), "left_anti"
        )
        store.publish(
            report=upsert(entries, folder_reports.FOLDER_REPORT_KEYS),
            done_files=append(
                last_modified.join(completed_files, list(FILE_KEY), "left_semi")
            ),
            skipped=upsert(skipped, FILE_KEY, retired=attempted_files),
        )
    if "report" not in store:
        return folder_reports.select_report_entries(
            analyze_batch(pending_files.filter("false"), "")
        )
    return store.read("report")


def discover_source_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Classify files as sources, previous outputs, unreadable or other before any job reads them.

    Each file is inspected as is, without applying any write-ahead log or rollback journal.
    Publishes unreadable files and their errors as ``rejects``; ``strict`` then raises if there are any.
    """
    classified_files = database_audits.classify_files(
        open_raw_database_files(spark, source).load_all(), names
    )
    rejects = classified_files.filter("status = 'unreadable'").select(
        *FILE_KEY, "error"
    )
    Store(spark, output).publish(rejects=replace(rejects))
    if strict and (first_failure := rejects.orderBy(*FILE_KEY).first()):
        raise UnreadableSourceError.naming(
            first_failure.folder, first_failure.file_name, None, first_failure.error
        )
    return classified_files.drop("error")


def land_database_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Ingest the result rows of all databases into one typed table with lineage columns.

    Upserts and returns ``landed``: re-ingesting a database replaces all of its previous rows and leaves other
    databases' rows unchanged. Publishes this run's skipped files and tables as ``rejects``.
    """
    store = Store(spark, output)
    databases = open_database_files(spark, source)
    landed, rejects = store.stage_split(
        database_rows.extract_landed_rows(databases.load_all(), names).select(
            "*", "skip.reason", "skip.detail"
        ),
        landed=(F.col("row_ord").isNotNull(), database_rows.LANDED_COLUMNS),
        rejects=(
            F.col("reason").isNotNull(),
            ["folder", "source_db", "source_table", "reason", "detail"],
        ),
    )
    # Files that are unreadable in this run keep their previously ingested rows.
    database_key = ["folder", "source_db"]
    unreadable = store.read(rejects).filter("reason = 'unreadable_file'")
    refreshed_databases = (
        databases.listing.select(*FILE_KEY)
        .toDF(*database_key)
        .join(unreadable, database_key, "left_anti")
    )
    store.publish(
        landed=upsert(landed, database_key, refreshed_databases),
        rejects=replace(rejects),
    )
    return store.read("landed")


def query_database_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = ("Beams", "Run Info"),
    all_tables: bool = False,
    strict: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return every cell of the given ``tables`` exactly as stored, regardless of schema and without ingesting them.

    Rows of other tables are not read. ``all_tables`` returns the cells of every table instead, for ad hoc queries.
    Publishes unreadable files and tables with their errors as ``skipped``; ``strict`` then raises if there are any.
    """
    table_filter = None if all_tables else frozenset(tables)
    scan = partial(
        scan_databases,
        read_database_files(spark, source),
        outputs=names.output_databases,
        tables=table_filter,
    )
    unreadable = scan(depth="counts").filter(
        "skipped IN ('unreadable_file', 'unreadable_table')"
    )
    store = Store(spark, output)
    store.publish(
        skipped=replace(
            unreadable.selectExpr(*FILE_KEY, "table_name", "skipped AS reason", "error")
        )
    )
    if strict and (
        first_failure := store.read("skipped").orderBy(*FILE_KEY, "table_name").first()
    ):
        raise UnreadableSourceError.naming(
            first_failure.folder,
            first_failure.file_name,
            first_failure.table_name,
            first_failure.error,
        )
    return database_rows.explode_cells(scan())


def list_database_tables(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Catalog the tables of all databases, showing which ones an envelope and a report would use or skip."""
    return database_audits.build_table_catalog(
        read_database_files(spark, source), names
    )


def envelope_any_numeric_column(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute the envelope of every numeric column found at runtime, including those that the standard layout drops."""
    return database_rows.compute_numeric_column_envelope(
        read_database_files(spark, source), names
    )


def storage_class_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count each column's cells by SQLite storage class, to find the text and null values that envelopes ignore."""
    return database_audits.profile_storage(read_database_files(spark, source))


def text_cells_read_as_numbers(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List the text values in reinforcement columns and the numbers that a source report silently coerces them to."""
    return folder_reports.get_text_conversions(
        read_database_files(spark, source), names
    )


def schema_drift_across_databases(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Detect schema drift: columns present in only some of a folder's tables with the same name."""
    return database_audits.detect_schema_drift(
        read_database_files(spark, source), names
    )
