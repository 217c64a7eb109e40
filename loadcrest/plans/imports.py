"""Jobs that import and validate edited semicolon-delimited files named DB_TABLE.csv.

``source`` is a dataset with a csv_files table, or a directory.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.layouts import PROPERTIES, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators import csv_audits, folder_reports, imports
from loadcrest.operators.envelopes import ENVELOPE_COLUMNS
from loadcrest.operators.skips import list_skipped_items
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.solver_files import write_imported_databases, write_report_files
from loadcrest.sinks.store import Store, files, replace
from loadcrest.sources.tables import read_csv_files


def publish_import(
    csv_files: DataFrame,
    store: Store,
    keep_empty_last: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Import CSV files and publish the ``databases``, their ``tables`` and ``rows``, and the ``dropped`` input."""
    table_key = ["folder", "db_name", "table_name"]
    reason = F.col("reason")
    rows, tables, dropped = store.stage_split(
        imports.parse_database_lines(csv_files, keep_empty_last, names=names),
        rows=(reason.isNull(), [*table_key, "row_no", "line_no", "record_text"]),
        tables=(
            (reason == "header") & F.col("columns").isNotNull(),
            [*table_key, "columns", "line_count"],
        ),
        dropped=(
            reason != "header",
            ["folder", "file_name", "line_no", "reason", "record_text"],
        ),
    )
    store.publish(
        databases=files(
            partial(
                write_imported_databases,
                store.read(tables),
                store.read(rows),
                names=names,
            )
        ),
        tables=replace(tables),
        rows=replace(rows),
        dropped=replace(dropped),
    )


def import_csv_to_databases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep_empty_last: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Import edited CSV files into one database per folder and file name prefix, with one table per file.

    The two standard tables use a fixed schema and key; other tables have their types inferred from line 2. A line with
    an empty trailing field is dropped, matching the solver's tools, unless ``keep_empty_last`` is set. A table whose
    name differs from an earlier one only in case is appended to it, or rejected if the column counts differ.
    Publishes ``databases`` and ``dropped`` (files and lines). Publishes and returns ``rows``: exactly the rows stored.
    """
    store = Store(spark, output)
    publish_import(read_csv_files(spark, source), store, keep_empty_last, names)
    return store.read("rows")


def _publish_with_quarantine(
    lines: DataFrame, output: str | None, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Publish loadable lines as ``table_name`` and lines with any error as ``quarantine``, in a single pass."""
    store = Store(lines.sparkSession, output)
    is_loadable = F.col("reason").isNull()
    has_errors = ~is_loadable | F.col("bad_fields").isNotNull()
    typed_rows, quarantine = store.stage_split(
        lines,
        **{table_name: (is_loadable, columns)},
        quarantine=(
            has_errors,
            ["folder", "file_name", "line_no", "reason", "bad_fields", "line_text"],
        ),
    )
    store.publish(**{table_name: replace(typed_rows)}, quarantine=replace(quarantine))
    return store.read(table_name)


def import_elements_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Load edited Elements files by position into typed columns, keeping each element's first line.

    Publishes and returns ``elements``. Also publishes ``quarantine``.
    """
    lines = imports.parse_standard_table_lines(
        read_csv_files(spark, source), names.elements_table, names
    )
    return _publish_with_quarantine(
        lines,
        output,
        "elements",
        ["folder", "db_name", "elem_id", *PROPERTIES, "line_no"],
    )


def import_envelope_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Load edited Enveloped Reinforcement files by position into typed columns, keeping each element's first line.

    Publishes ``envelope``, which it returns, and ``quarantine``.
    """
    lines = imports.parse_standard_table_lines(
        read_csv_files(spark, source), names.envelope_table, names
    )
    return _publish_with_quarantine(
        lines, output, "envelope", ["folder", "db_name", *ENVELOPE_COLUMNS, "line_no"]
    )


def import_results_repaired(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Load edited result files by column name, tolerating decimal commas, empty trailing fields and byte-order marks.

    Publishes and returns ``results``. Also publishes ``quarantine``.
    """
    lines = imports.parse_result_lines_leniently(read_csv_files(spark, source), names)
    return _publish_with_quarantine(
        lines, output, "results", ["folder", "file_name", "line_no", *ENVELOPE_COLUMNS]
    )


def load_beam_connectivity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each folder's beam.csv, which has no database prefix, into a table of elements and their end nodes.

    Publishes and returns ``links``. Also publishes ``quarantine``.
    """
    lines = imports.parse_beam_lines(read_csv_files(spark, source))
    return _publish_with_quarantine(
        lines, output, "links", ["folder", "elem_id", "node_i", "node_j", "line_no"]
    )


def import_inferred_tables(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Import files with an unknown schema as cells, inferring types from line 2 and casting every compatible field."""
    return imports.parse_inferred_cells(read_csv_files(spark, source), names)


def import_rejected_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Publish and return ``quarantine``: every line that an import would reject, with the reason."""
    store = Store(spark, output)
    store.publish(
        quarantine=replace(
            imports.find_rejected_lines(read_csv_files(spark, source), names)
        )
    )
    return store.read("quarantine")


def analyze_csv_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build the source report directly from edited result files, without creating databases first.

    Publishes ``reports`` (one file per folder) and ``skipped``.
    """
    analysis = checkpoint(
        folder_reports.analyze_csv_files(read_csv_files(spark, source), names)
    )
    report = folder_reports.select_report_entries(analysis)
    Store(spark, output).publish(
        reports=files(partial(write_report_files, report, names=names)),
        skipped=replace(list_skipped_items(analysis)),
    )
    return report


def group_csv_files(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Preview an import: list each file's target database and table, and flag the files that would be skipped."""
    return csv_audits.build_import_plan(read_csv_files(spark, source), names)


def csv_type_inference_audit(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compare each column's type inferred from line 2 alone with the type required by all its values."""
    return csv_audits.audit_type_inference(read_csv_files(spark, source), names)


def csv_header_position_audit(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find standard tables with a modified header, where loading by position would populate the wrong columns."""
    return csv_audits.audit_header_positions(read_csv_files(spark, source), names)


def imported_foreign_key_orphans(
    spark: SparkSession, source: str, *, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find envelope rows with no matching element in their database's Elements file; SQLite does not enforce this."""
    return csv_audits.find_envelope_orphans(read_csv_files(spark, source), names)
