"""Tests for audits and handover checks with custom solver naming conventions."""

from loadcrest.layouts import ELEMENT_FIELDS, ENVELOPE_FIELDS, Conventions
from loadcrest.plans import databases, handover, imports
from tests.support import assert_rows, make_database, make_dataset

CUSTOM_CONVENTIONS = Conventions(
    "bar",
    "case",
    "kind",
    "Parts",
    "Peaks",
    envelope_file="max.db",
    summed_envelope_file="sum.db",
    area_prefix="Asw",
)._replace(shell_type="7", shear_pairs=("Asw1i+Asw1j",))
RESULT_HEADER = ["bar", "case", "Asw1i", "Asw1j"]
SAMPLE_DATABASE = make_database(
    {
        "Parts": [["bar", "kind"], [1, 7]],
        "T": [RESULT_HEADER, [1, 1, 8, "2 cm"], [1, 2, 3, 7]],
    }
)


def make_file_dataset(folder, table: str, files: dict) -> str:
    return make_dataset(
        folder,
        **{
            table: [
                {"file_name": name, "content": content}
                for name, content in files.items()
            ]
        }
    )


def make_standard_csv(layout, *rows: dict) -> str:
    header = [field.header for field in CUSTOM_CONVENTIONS.spelt(layout)]
    return "\n".join(
        map(
            ";".join,
            [header, *([str(row.get(name, 0)) for name in header] for row in rows)],
        )
    )


def test_database_audits_use_custom_conventions(spark, tmp_path):
    previous_output = make_database(
        {"T": [[*RESULT_HEADER, "Extra"], [1, 1, 99, "n/a", 99]]}
    )
    source = make_file_dataset(
        tmp_path, "db_files", {"run.db": SAMPLE_DATABASE, "max.db": previous_output}
    )

    def run_job(job, *columns: str):
        return job(spark, source, names=CUSTOM_CONVENTIONS).select(*columns)

    assert_rows(
        run_job(databases.discover_source_files, "status"),
        [("source",), ("own_output",)],
    )
    roles_df = run_job(
        databases.list_database_tables,
        "table_name",
        "as_columns",
        "builder_role",
        "analyzer_role",
    )
    assert_rows(
        roles_df,
        [("Parts", 0, "elements", "no_key"), *[("T", 2, "results", "results")] * 2],
    )
    assert_rows(
        run_job(databases.envelope_any_numeric_column, "column_name", "max_value"),
        [("Asw1i", 8), ("Asw1j", 7)],
    )
    assert_rows(
        run_job(databases.text_cells_read_as_numbers, "cell_text", "read_as"),
        [("2 cm", 2)],
    )
    assert run_job(databases.schema_drift_across_databases, "column_name").isEmpty()


def test_csv_audits_use_custom_conventions(spark, tmp_path):
    files = {
        "a_Parts.csv": make_standard_csv(ELEMENT_FIELDS, {"bar": 1}).replace(
            "kind", "elemType"
        ),
        "a_Peaks.csv": make_standard_csv(ENVELOPE_FIELDS, {"bar": 1}, {"bar": 2}),
        "a_Elements.csv": "count\n3",
    }
    source = make_file_dataset(tmp_path, "csv_files", files)

    def run_job(job, *columns: str):
        return job(spark, source, names=CUSTOM_CONVENTIONS).select(*columns)

    expected_statuses = [
        ("Parts", "fixed"),
        ("Peaks", "fixed"),
        ("Elements", "inferred"),
    ]
    assert_rows(
        run_job(imports.group_csv_files, "table_name", "status"), expected_statuses
    )
    assert_rows(
        run_job(imports.csv_type_inference_audit, "column_name", "needed_type"),
        [("count", "INTEGER")],
    )
    assert_rows(
        run_job(imports.csv_header_position_audit, "expected_name", "found_name"),
        [("kind", "elemType")],
    )
    assert_rows(
        run_job(imports.imported_foreign_key_orphans, "elem_id", "has_elements_file"),
        [(2, True)],
    )


def test_issued_and_edited_envelope_checks_use_custom_shear_pairs(spark, tmp_path):
    issued_db = make_database({"Peaks": [["bar", "Asw1i", "Asw1j"], [1, 9, 0]]})
    source = make_file_dataset(
        tmp_path, "issue_files", {"run.db": SAMPLE_DATABASE, "sum.db": issued_db}
    )
    changes_df = handover.envelope_changes_since_issue(
        spark, source, names=CUSTOM_CONVENTIONS
    )
    assert_rows(
        changes_df.select("file_name", "metric", "issued_value", "current_value"),
        [("sum.db", "asw1i", 9, 10)],
    )

    edited = make_standard_csv(
        ENVELOPE_FIELDS, {"bar": 1, "kind": 7, "Asw1i": 9, "Asw1j": 7}
    )
    results = ";".join(RESULT_HEADER) + "\n1;1;8;1\n1;2;3;7"
    make_file_dataset(
        tmp_path,
        "edit_files",
        {"run_T.csv": results, "sum_Peaks.csv": edited, "max_Peaks.csv": edited},
    )
    findings_df = handover.edits_below_demand(spark, source, names=CUSTOM_CONVENTIONS)
    assert_rows(
        findings_df.select("file_name", "required_value", "source_set_n"),
        [("sum_Peaks.csv", 10, 2)],
    )


def test_handover_joins_on_custom_element_column(spark, tmp_path):
    source = make_file_dataset(tmp_path, "db_files", {"run.db": SAMPLE_DATABASE})
    diff_df = handover.build_export_import_cycle(
        spark, source, names=CUSTOM_CONVENTIONS
    )
    lost_rows_df = (
        diff_df.filter("table_name = 'Parts'")
        .select("file_name", "elem_id", "change")
        .distinct()
    )
    assert_rows(lost_rows_df, [("max.db", 1, "row_lost"), ("sum.db", 1, "row_lost")])
    # The import maps columns by position, so the only two metrics are loaded into the first two metric columns.
    shifted_df = diff_df.filter("file_name = 'max.db' AND table_name = 'Peaks'").select(
        "elem_id", "column_name", "new_value"
    )
    assert_rows(
        shifted_df,
        [
            (1, "As1Ti", "8.0"),
            (1, "As1Tj", "7.0"),
            (1, "Asw1i", None),
            (1, "Asw1j", None),
        ],
    )
