"""Tests for the two checks that an issued envelope still covers its results. Each folder is one test case."""

import pytest

from loadcrest.layouts import ENVELOPE_FIELDS
from loadcrest.operators.skew import HOT_KEY_SETTING
from loadcrest.plans.handover import edits_below_demand, envelope_changes_since_issue
from tests.support import assert_rows, make_database, make_dataset, settings

# Bar 1 requires As1Ti = 50. Shell 2 has shear rows (8, 1) and (3, 7): the maxima are 8 and 7, and the maximum sum is 10.
COLUMNS = ["setN", "elemId", "elemType", "As1Ti", "Asw1i", "Asw2i"]
RESULTS = [
    [1, 1, 1, 50.0, None, None],
    [1, 2, 2, None, 8.0, 1.0],
    [2, 2, 2, None, 3.0, 7.0],
    [1, 99, 1, 70.0, 0, 0],
]
ELEMENTS = [["elemId", "elemType"], [1, 1], [2, 2]]
BAR = [1, 1, 1, 50.0, None, None]
SHELL = [1, 2, 2, None, 8.0, 7.0]
SUMMED_SHELL = [1, 2, 2, None, 10.0, 0.0]


def to_file_rows(folders: dict[str, dict]) -> list[dict]:
    return [
        {"folder": f, "file_name": n, "content": c}
        for f, files in folders.items()
        for n, c in files.items()
    ]


def to_csv_text(*rows: list) -> str:
    return "".join(
        ";".join("" if cell is None else str(cell) for cell in row) + "\n"
        for row in rows
    )


def make_edited_csv(*rows: list, last: str = "1") -> str:
    header = [field.header for field in ENVELOPE_FIELDS]
    return to_csv_text(
        header,
        *(
            [*(dict(zip(COLUMNS, row)).get(name) for name in header[:-1]), last]
            for row in rows
        )
    )


@pytest.mark.parametrize("threshold", ["10mb", "-1"], ids=["broadcast", "salted"])
def test_reports_only_unsafe_edits(spark, tmp_path, threshold):
    plain_file = "Envelope_Enveloped Reinforcement.csv"
    summed_file = "Envelope_Summed_Enveloped Reinforcement.csv"
    valid_files = {"run_T.csv": to_csv_text(COLUMNS, *RESULTS, [3, 1, 1, "61,5", 0, 0])}
    valid_files |= {"Envelope_Elements.csv": to_csv_text(*ELEMENTS)}
    valid_files |= {
        plain_file: make_edited_csv(BAR, SHELL),
        summed_file: make_edited_csv(BAR, SUMMED_SHELL),
    }
    cases = {
        "correct": {},
        "raised": {plain_file: make_edited_csv([1, 1, 1, 60.0], SHELL)},
        "deleted": {plain_file: make_edited_csv(SHELL)},
        "lost": {
            plain_file: make_edited_csv(SHELL)
            + make_edited_csv([1, 1, 1, 2.0], last="").splitlines()[1]
        },
        "respelt": {plain_file: make_edited_csv([1, "01", 1, 2.0], BAR, SHELL)},
        "comma": {plain_file: make_edited_csv([1, 1, 1, "50,5"], SHELL)},
        "lowered sum": {summed_file: make_edited_csv(BAR, [1, 2, 2, None, 8.0, 0.0])},
        "emptied": {plain_file: ""},
        "unsolved": {"run_T.csv": to_csv_text(COLUMNS)},
        "noted": {
            "run_U.csv": to_csv_text(
                ["elemId", "Note", "As1Ti"], [1, "see;there", 80.0]
            ),
            "run_Info.csv": "a\n;;",
        },
    }
    source = make_dataset(
        tmp_path,
        edit_files=to_file_rows(
            {name: valid_files | case for name, case in cases.items()}
        ),
    )
    bar_demand = (50.0, "run_T.csv", 2, 1)
    nulls = [None] * 8
    expected = [
        ("deleted", plain_file, "line_absent", 1, None, "As1Ti", None, *bar_demand),
        ("lost", plain_file, "line_lost", 1, 3, "As1Ti", None, *bar_demand),
        ("respelt", plain_file, "too_low", 1, 2, "As1Ti", 2.0, *bar_demand),
        ("comma", plain_file, "too_low", 1, 2, "As1Ti", None, *bar_demand),
        (
            "lowered sum",
            summed_file,
            "too_low",
            2,
            3,
            "Asw1i",
            8.0,
            10.0,
            "run_T.csv",
            4,
            2,
        ),
        ("emptied", plain_file, "unreadable_file", *nulls),
        ("noted", "run_U.csv", "unreadable_line", None, 2, *nulls[2:]),
        *(
            ("unsolved", name, "no_results", *nulls)
            for name in (plain_file, summed_file)
        ),
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold, HOT_KEY_SETTING: "1"}
    ):
        assert_rows(edits_below_demand(spark, source), expected)


def test_reports_changed_and_incomparable_issued_envelopes(spark, tmp_path):
    def make_issued_envelope(*rows: list) -> bytes:
        return make_database({"Enveloped Reinforcement": [COLUMNS, *rows]})

    plain_file = "Envelope.db"
    summed_file = "Envelope_Summed.db"
    result_files = {
        "run.db": make_database({"Elements": ELEMENTS, "T": [COLUMNS, *RESULTS]})
    }
    valid_files = result_files | {
        plain_file: make_issued_envelope(BAR, SHELL),
        summed_file: make_issued_envelope(BAR, SUMMED_SHELL),
    }
    cases = {
        "correct": valid_files,
        "outdated": valid_files
        | {
            plain_file: make_issued_envelope([1, 1, 1, 60.0, None, None], SHELL),
            summed_file: make_issued_envelope(BAR, [*SHELL[:5], 0.0]),
        },
        "empty": valid_files | {plain_file: b""},
        "cut short": valid_files | {plain_file: valid_files[plain_file][:-9]},
        "disagreeing": valid_files
        | {"z.db": make_database({"Elements": [ELEMENTS[0], [2, 1]]})},
        "half copied": valid_files | {"z.db": result_files["run.db"][:-9]},
        "never issued": result_files,
    }
    nulls = [None] * 4
    expected = [
        ("outdated", plain_file, 1, "as1ti", 60.0, 50.0, False, "changed"),
        ("outdated", summed_file, 2, "asw1i", 8.0, 10.0, True, "changed"),
        ("empty", plain_file, 1, "as1ti", None, 50.0, True, "changed"),
        ("empty", plain_file, 2, "asw1i", None, 8.0, True, "changed"),
        ("empty", plain_file, 2, "asw2i", None, 7.0, True, "changed"),
        ("cut short", plain_file, None, *nulls, "unreadable_issue"),
        ("disagreeing", "z.db", 2, *nulls, "mismatch"),
        ("half copied", "z.db", None, *nulls, "unreadable_source"),
        ("never issued", None, None, *nulls, "no_issue"),
    ]
    assert_rows(
        envelope_changes_since_issue(
            spark, make_dataset(tmp_path, issue_files=to_file_rows(cases))
        ),
        expected,
    )
