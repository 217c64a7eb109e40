"""Jobs that validate an envelope handover by detecting changes from CSV conversion, manual edits and newer results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.names import database_part, table_part
from loadcrest.layouts import DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators import exports, folder_envelopes, imports
from loadcrest.operators.cell_changes import find_changed_cells
from loadcrest.operators.issued_envelopes import (
    find_changes_since_issue,
    find_shortfalls,
)
from loadcrest.plans.databases import build_summed_envelope_database
from loadcrest.plans.exports import publish_export
from loadcrest.plans.imports import publish_import
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import Store, replace
from loadcrest.sources.database_files import fetch_databases
from loadcrest.sources.tables import (
    open_database_files,
    read_csv_files,
    read_database_files,
)
from loadcrest.sources.text_pieces import decode_content, fetch_in_pieces


def _read_published_databases(store: Store) -> DataFrame:
    return fetch_databases(store.read("databases"), store.folder("databases"))


def _read_published_csv(store: Store) -> DataFrame:
    return decode_content(fetch_in_pieces(store.read("csv"), store.folder("csv")))


def export_import_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Export and re-import every table, reporting whether its name is preserved and its row counts before and after.

    A name containing an underscore is split incorrectly. Rows are lost due to empty trailing fields, ';' or line
    breaks inside text, duplicate keys, and column names that collide on import.
    Publishes the exported ``csv`` files and ``skipped``.
    """
    store = Store(spark, output)
    exported = publish_export(
        exports.build_plain_export(
            read_database_files(spark, source), per_database=True
        ),
        store,
    )
    imported = imports.parse_database_lines(
        _read_published_csv(store), apart=True, names=names
    ).filter("reason IS NULL")
    imported_counts = imported.groupBy(
        F.expr("folder AS target"), F.expr("file_name AS csv_name")
    ).count()
    imported_table_name = table_part(F.col("csv_name"))
    return (
        exported.filter("first_record = 0")
        .join(imported_counts, ["target", "csv_name"], "left")
        .select(
            "folder",
            "file_name",
            "table_name",
            database_part(F.col("csv_name")).alias("back_db"),
            imported_table_name.alias("back_table"),
            (imported_table_name == F.col("table_name")).alias("name_kept"),
            F.col("row_count").alias("rows_out"),
            F.expr("nvl(count, 0) AS rows_back"),
        )
    )


def build_export_import_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    edited: str = "",
    keep_empty_last: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Run the full handover: build both envelope databases, export and re-import them, and report changed cells.

    Each stage publishes to its own store (``build``, ``export`` and ``import`` under the output path), and a restart
    skips completed stages. To import edited copies instead, rerun with ``edited`` set to a folder with the same
    layout as the export. Publishes and returns ``changes``.
    """
    store = Store(spark, output)
    build_store, export_store, import_store = (
        Store(spark, f"{store.root}/{stage}") for stage in ("build", "export", "import")
    )
    if not build_store.names():
        build_summed_envelope_database(spark, source, build_store.root, names=names)
    originals = _read_published_databases(build_store)
    if not export_store.names():
        publish_export(exports.build_plain_export(originals), export_store)
    if edited or not import_store.names():
        csv_files = (
            read_csv_files(spark, edited)
            if edited
            else _read_published_csv(export_store)
        )
        remapped_files = csv_files.withColumn(
            "folder", exports.export_source_folder(F.col("folder"))
        )
        publish_import(remapped_files, import_store, keep_empty_last, names)
    store.publish(
        changes=replace(
            find_changed_cells(
                originals, _read_published_databases(import_store), names
            )
        )
    )
    return store.read("changes")


def envelope_changes_since_issue(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compare each folder's issued envelope databases with the envelope of its current results, before a rebuild.

    ``source`` is a dataset with an issue_files table, or a directory. Returns each changed cell, plus a status row
    for each item that cannot be compared. A folder with no output rows is unchanged.
    """
    databases = open_database_files(spark, source, "issue_files")
    is_issued_envelope = F.col("file_name").isin(
        names.envelope_file, names.summed_envelope_file
    )
    summaries = checkpoint(
        folder_envelopes.summarize_elements(databases.load_all(), names)
    )
    return find_changes_since_issue(
        databases.load(databases.listing.filter(is_issued_envelope)), summaries, names
    )


def edits_below_demand(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find manual edits that leave an envelope with less steel than its folder's result files require.

    ``source`` is a dataset with an edit_files table, or a directory. Returns each reduced cell, each missing or dropped
    line, and each file or result line that cannot be compared. A folder with no output rows is safe to import.
    """
    return find_shortfalls(read_csv_files(spark, source, "edit_files"), names)
