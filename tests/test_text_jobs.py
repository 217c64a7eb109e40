"""Tests for the output of jobs that process semicolon-delimited files and scripts."""

import pytest

from loadcrest.layouts import ELEMENT_FIELDS
from loadcrest.operators.skew import HOT_KEY_SETTING
from loadcrest.plans import handover, imports, scripts
from loadcrest.sinks.store import Store
from tests.models import scripts as model
from tests.support import (
    assert_rows,
    make_database,
    make_folder,
    open_database,
    published_files,
    settings,
)

EDITED_FILES = {
    "issue_Elements.csv": b"id;type;grade\n7;2;C30\n07;1;C35\n8;2 shell;\n9;x;C40\r\nabc;1;C20\n",
    "issue_Gauges.csv": b"n;width;note\n1;0,5;b\n\n2.0;1.5;007\nx;y\n",
    "_Empty.csv": b"only;header",
    "issue_Twice.csv": b"a;A\n1;2\n",
    "beam.csv": b"Elem;node_i;node_j\n1;10;11\n1;11;12\n2;11;x\n",
}


def test_csv_import_creates_typed_tables_and_is_idempotent(spark, tmp_path):
    source = make_folder(tmp_path / "in", EDITED_FILES)
    store = Store(spark, tmp_path / "out")
    for _ in range(2):
        imports.import_csv_to_databases(spark, source, store.root)
    expected_elements = [
        (*row, *[None] * 13)
        for row in [(7, 2, "C30"), (9, "x", "C40"), ("abc", 1, "C20")]
    ]
    assert {
        name: open_database(content)
        for name, content in published_files(store, "databases").items()
    } == {
        ".db": {"Empty": [[("only", "TEXT"), ("header", "TEXT")]]},
        "issue.db": {
            "Elements": [
                [(field.header, field.type) for field in ELEMENT_FIELDS],
                *expected_elements,
            ],
            "Gauges": [
                [("n", "INTEGER"), ("width", "REAL"), ("note", "TEXT")],
                (1, "0,5", "b"),
                (2, 1.5, "007"),
            ],
        },
    }
    expected_dropped = [
        ("issue_Elements.csv", 3, "duplicate_key"),
        ("issue_Elements.csv", 4, "lost_last_field"),
        ("issue_Gauges.csv", 3, "blank"),
        ("issue_Gauges.csv", 5, "field_count"),
        ("issue_Twice.csv", 1, "repeated_header"),
        ("beam.csv", 1, "no_prefix"),
    ]
    assert_rows(
        store.read("dropped").select("file_name", "line_no", "reason"), expected_dropped
    )


def test_all_returned_rows_are_written_with_and_without_table_packing(
    spark, awkward_data, tmp_path
):
    def read_published_databases() -> dict:
        return {
            name: open_database(db)
            for name, db in published_files(Store(spark, tmp_path), "databases").items()
        }

    imported_df = imports.import_csv_to_databases(spark, awkward_data, tmp_path)
    baseline = read_published_databases()
    assert (
        sum(
            len(table) - 1
            for database in baseline.values()
            for table in database.values()
        )
        == imported_df.count()
    )
    with settings(spark, {HOT_KEY_SETTING: "5"}):
        imports.import_csv_to_databases(spark, awkward_data, tmp_path)
    assert read_published_databases() == baseline


def test_database_contents_match_returned_rows(spark, tmp_path):
    files = {
        "a_Elements.csv": b"id\n9007199254740992\n9007199254740993.0\n7\n7.0000000000000001\n1e999\nInfinity\n",
        "a_Wide.csv": 2 * (";".join(map(str, range(2001))) + "\n").encode(),
        "a_Nul.csv": b"x\0y\n1\n",
        "a_BEAMS.csv": b"n;N\n0;0\n",
        "a_BEAms.csv": b"n;m\n1;2\n",
        "a_Beams.csv": b"narrow\n3\n",
        "a_beams.csv": b"x;y\n\n4;5\n",
    }
    store = Store(spark, tmp_path / "out")
    imported_df = imports.import_csv_to_databases(
        spark, make_folder(tmp_path / "in", files), store.root
    )
    assert_rows(
        imported_df.select("table_name", "row_no", "line_no"),
        [
            ("BEAms", 1, 2),
            ("BEAms", 2, 3),
            *(("Elements", *position) for position in enumerate((2, 3, 4, 6, 7), 1)),
        ],
    )
    tables = open_database(published_files(store, "databases")["a.db"])
    assert tables.keys() == {"BEAms", "Elements"} and tables["BEAms"][1:] == [
        (1, 2),
        (4, 5),
    ]
    assert [row[0] for row in tables["Elements"][1:]] == [
        2**53,
        2**53 + 1,
        7,
        float("inf"),
        "Infinity",
    ]
    expected_dropped = [
        ("a_Elements.csv", 5, "duplicate_key"),
        ("a_Wide.csv", 1, "too_many_columns"),
        ("a_Nul.csv", 1, "nul_in_name"),
        ("a_BEAMS.csv", 1, "repeated_header"),
        ("a_Beams.csv", 1, "name_taken"),
        ("a_beams.csv", 2, "blank"),
    ]
    assert_rows(
        store.read("dropped").select("file_name", "line_no", "reason"), expected_dropped
    )


def test_round_trip_drops_same_rows_as_real_import(spark, tmp_path):
    tables = {
        "Clash": [["x;y", "Y"], ["1;2", 3]],
        "Elements": [["id", "n"], ["k\r", 1], ["k", 2]],
        "A_B": [["n"], [1]],
    }
    result_df = handover.export_import_round_trip(
        spark, make_folder(tmp_path, {"a.db": make_database(tables)})
    )
    expected = [("a", "Clash", 1, 0), ("a", "Elements", 2, 1), ("a_A", "B", 1, 1)]
    assert_rows(
        result_df.select("back_db", "back_table", "rows_out", "rows_back"), expected
    )


def test_keep_empty_last_retains_lines_with_empty_trailing_field(spark, tmp_path):
    imported_df = imports.import_csv_to_databases(
        spark, make_folder(tmp_path, EDITED_FILES), keep_empty_last=True
    )
    assert "8;2 shell;" in {row.record_text for row in imported_df.collect()}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            imports.import_elements_csv,
            [
                (3, "duplicate_key", None),
                (4, "lost_last_field", None),
                (5, None, "elemType"),
                (6, "bad_key", None),
            ],
        ),
        (
            imports.load_beam_connectivity,
            [(3, "duplicate_key", None), (4, "not_whole_numbers", None)],
        ),
    ],
)
def test_invalid_lines_are_quarantined(spark, tmp_path, job, expected):
    job(spark, make_folder(tmp_path / "in", EDITED_FILES), tmp_path / "out")
    assert_rows(
        Store(spark, tmp_path / "out")
        .read("quarantine")
        .select("line_no", "reason", "bad_fields"),
        expected,
    )


def test_csv_analysis_writes_report_and_records_skipped_input(spark, tmp_path):
    files = EDITED_FILES | {
        "wind_A;B.csv": b"elemId;setN;As1\n10;2.9;48,5\n9;;n/a\nx;1;99\n3;1\n"
    }
    imports.analyze_csv_results(
        spark, make_folder(tmp_path / "in", files), tmp_path / "out"
    )
    store = Store(spark, tmp_path / "out")
    (report,) = published_files(store, "reports").values()
    assert report.splitlines()[1:] == [
        b'9;As1;0.0;wind.db;"A;B";0',
        b'10;As1;48.0;wind.db;"A;B";2',
    ]
    skipped_df = store.read("skipped").select("position", "reason")
    reasons = ["standard_table", "no_key", "no_key", "repeated_header", "no_prefix"]
    assert_rows(
        skipped_df,
        [
            (4, "no_number_id"),
            (5, "field_count"),
            *((None, reason) for reason in reasons),
        ],
    )


def test_patching_is_idempotent_and_does_not_modify_input(spark, tmp_path):
    # The last script contains a deliberately undecodable byte.
    originals = {
        "a.mac": "x\r\nМЕТКА\r\ny".encode("cp1251"),
        "sub/_b": "МЕТКА".encode(),
        "c": b"x",
        "d": b"\x98",
    }
    source = make_folder(tmp_path / "in", originals)
    store = Store(spark, tmp_path / "out")
    scripts.patch_text_files(
        spark, source, store.root, marker="МЕТКА", insert="новая\n"
    )
    assert published_files(store, "patched") == {
        "a.mac": "x\nМЕТКА\nновая\ny".encode(),
        "sub/_b": "МЕТКАновая\n".encode(),
    }
    assert_rows(store.read("totals"), [(4, 2, 0, 1, 1)])
    assert all(
        (tmp_path / "in" / name).read_bytes() == content
        for name, content in originals.items()
    )
    rerun_df = scripts.patch_text_files(
        spark, store.folder("patched"), marker="МЕТКА", insert="новая\n"
    )
    assert_rows(rerun_df.select("status"), [("skipped_duplicate",)] * 2)


@pytest.mark.parametrize(
    "options", [{"marker": ""}, {"marker": "a\nb"}, {"insert": ""}, {"insert": "a\r\n"}]
)
def test_invalid_marker_or_insert_raises_value_error(spark, small_data, options):
    with pytest.raises(ValueError):
        scripts.patch_text_files(spark, small_data, **options)


def test_decoding_preserves_file_names_and_records_failures(
    spark, awkward_data, tmp_path
):
    scripts.decode_text_files(spark, awkward_data, tmp_path)
    texts = {
        (folder, name): text
        for folder, name, *_, text in model.decode_text_files(awkward_data)
    }
    expected = {
        "/".join(key).lstrip("/"): text.encode()
        for key, text in texts.items()
        if text is not None
    }
    assert published_files(Store(spark, tmp_path), "decoded") == expected
    assert_rows(
        Store(spark, tmp_path).read("failed"),
        [key for key, text in texts.items() if text is None],
    )
