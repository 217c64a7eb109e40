"""Tests for delivering outputs to fixed paths, with default and custom naming conventions."""

import pytest

from loadcrest.cli import main
from loadcrest.layouts import Conventions
from loadcrest.plans import databases, imports
from loadcrest.plans.delivery import deliver_folder_outputs
from loadcrest.sinks.copies import deliver_files
from loadcrest.sinks.store import Store
from tests.support import (
    assert_rows,
    make_database,
    make_folder,
    open_database,
    published_files,
)

REPORT = "Enveloped_Reinforcement_Analysis"


def solved(value: float, element_type: int = 1) -> bytes:
    results = [
        ["elemId", "setN", "As1Ti", "As1Tj"],
        [1, 1, value, 2.0],
        [9, 1, 3.0, 4.0],
    ]
    return make_database(
        {
            "Elements": [["elemId", "elemType"], [1, element_type], [2, 1]],
            'two\n"lines"': results,
        }
    )


def test_rerun_overwrites_outputs_without_reingesting_them(
    spark, tmp_path, small_pieces
):
    files = {
        "good/a.db": solved(5.0),
        "bad/a.db": solved(5.0),
        "bad/b.db": solved(5.0, 2),
        "to/good/mine.txt": b"keep",
    }
    source = make_folder(tmp_path, files)
    target = tmp_path / "to"
    report_paths = (
        f"{folder}/{REPORT}.{extension}"
        for folder in ("good", "bad")
        for extension in ("db", "csv")
    )
    expected = [(name, "EnvelopedReinforcement", 4, 2) for name in report_paths]
    for name in ("good/Envelope.db", "good/Envelope_Summed.db"):
        expected += [(name, "Elements", 2, 2), (name, "Enveloped Reinforcement", 1, 1)]
    for value in (5.0, 1.0):
        make_folder(tmp_path, {"good/a.db": solved(value)})
        assert_rows(
            deliver_folder_outputs(spark, source, target=str(target)).drop("folder"),
            expected,
        )
        envelope = open_database((target / "good/Envelope.db").read_bytes())[
            "Enveloped Reinforcement"
        ]
        assert envelope[1:] == [(1, 1, 1, value, 2.0)]
        actual_paths = {
            str(path.relative_to(target))
            for path in target.rglob("*")
            if path.is_file()
        }
        assert actual_paths == {"good/mine.txt", *(path for path, *_ in expected)}


def test_cli_options_set_custom_conventions(spark, tmp_path):
    results = [
        ["bar", "case", "elemId", "Sw1i", "Sw2i", "As1Ti"],
        [7, 1, 0, 8.0, 1.0, 50.0],
        [7, 2, 0, 3.0, 7.0, 60.0],
    ]
    stale_output = make_database(
        {"Loads": [results[0], [7, 3, 0, 999.0, 999.0, 999.0]]}
    )
    files = {
        "run.db": make_database({"Parts": [["bar", "kind"], [7, 2]], "Loads": results}),
        "sum.db": stale_output,
    }
    source = make_folder(tmp_path / "in", files)
    options = (
        "--element-column bar --set-column case --type-column kind --elements-table Parts --envelope-table Peaks "
        "--report-table Origins --envelope-file max.db --summed-envelope-file sum.db --report-database-file why.db "
        "--report-csv-file why.csv --area-prefix Sw --shear-pairs Sw1i+Sw2i"
    )
    assert (
        main(["deliver_folder_outputs", source, "--target", source, *options.split()])
        == 0
    )

    plain, summed, report = (
        open_database((tmp_path / f"in/{name}.db").read_bytes())
        for name in ("max", "sum", "why")
    )
    assert [name for name, _ in plain["Peaks"][0]] == [
        "case",
        "bar",
        "kind",
        "As1Ti",
        "Sw1i",
        "Sw2i",
    ]
    assert plain["Peaks"][1:] == [(1, 7, 2, 60.0, 8.0, 7.0)] and summed["Peaks"][
        1:
    ] == [(1, 7, 2, 60.0, 10.0, 0.0)]
    assert [row[:2] for row in plain["Parts"][1:]] == [(7, 2)]
    assert report["Origins"][1:] == [
        (7, "Sw1i", 8.0, "run.db", "Loads", 1),
        (7, "Sw2i", 7.0, "run.db", "Loads", 2),
    ]
    assert (tmp_path / "in/why.csv").read_text().splitlines()[
        1
    ] == "7;Sw1i;8.0;run.db;Loads;1"


def test_rejects_invalid_conventions(spark, small_data):
    for conventions in (
        Conventions(envelope_file="Envelope.sqlite"),
        Conventions(shear_pairs=("Asw1i+Other",)),
    ):
        with pytest.raises(ValueError, match="unlike"):
            deliver_folder_outputs(spark, small_data, names=conventions)


def test_failed_delivery_leaves_no_temp_files_and_target_unchanged(spark, tmp_path):
    source = make_folder(tmp_path / "built", {f"{i}.csv": b"new" for i in range(20)})
    target = make_folder(tmp_path / "to", {"site/0.csv": b"old"})
    origin_expr = f"'file:{source}/' || file_name AS origin"
    manifest_df = spark.range(21).selectExpr(
        "'site' AS folder", "id || '.csv' AS file_name", origin_expr
    )
    with pytest.raises(Exception, match="20.csv"):
        deliver_files(manifest_df, target)
    assert [path.name for path in (tmp_path / "to").rglob("*")] == ["site", "0.csv"]
    assert (tmp_path / "to/site/0.csv").read_bytes() == b"old"


def test_landing_resumable_and_import_jobs_use_custom_conventions(spark, tmp_path):
    conventions = Conventions(
        "bar", "case", "kind", "Parts", "Peaks", envelope_file="max.db", shell_type="7"
    )
    db = make_database(
        {
            "Parts": [["bar", "kind"], [1, 7]],
            "T": [["bar", "case", "Asw1i", "Asw2i"], [1, 4, 8, 1]],
        }
    )
    edits = {
        "a_Parts.csv": b"bar;kind\n1;7\n01;8\n",
        "a_Loads.csv": b"bar;case;As1Ti\n1;4;2.5\n",
    }
    source = make_folder(tmp_path / "in", {"run.db": db, "max.db": db} | edits)
    store = Store(spark, tmp_path / "out")
    cases = [
        (databases.land_database_rows, ["elem_id", "set_n", "asw1i"], [(1, 4, 8)]),
        (
            databases.analyze_sources_resumable,
            ["max_value", "source_db"],
            [(8, "run.db"), (1, "run.db")],
        ),
        (
            databases.build_summed_envelope_database,
            ["elem_type", "asw1i", "asw2i"],
            [(7, 9, 0)],
        ),
        (imports.import_elements_csv, ["elem_id", "elem_type"], [(1, 7)]),
        (imports.import_rejected_lines, ["line_no", "reason"], [(3, "duplicate_key")]),
        (imports.import_results_repaired, ["elem_id", "set_n", "as1ti"], [(1, 4, 2.5)]),
        (
            imports.analyze_csv_results,
            ["element_id", "max_value", "source_set_n"],
            [(1, 2.5, 4)],
        ),
    ]
    for job, columns, expected in cases:
        assert_rows(job(spark, source, names=conventions).select(*columns), expected)
    imports.import_csv_to_databases(spark, source, store.root, names=conventions)
    header, *rows = open_database(published_files(store, "databases")["a.db"])["Parts"]
    assert header[:2] == [("bar", "INT"), ("kind", "INT")] and [
        row[:2] for row in rows
    ] == [(1, 7)]
