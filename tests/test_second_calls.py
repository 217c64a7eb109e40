"""Tests for rerunning stateful jobs after their input has changed."""

import os
from datetime import datetime

from loadcrest.plans import databases, elements, reports, streams
from loadcrest.sinks.store import Store
from tests.support import assert_rows, make_database, make_dataset, make_folder

MARCH = datetime(2024, 3, 5)


def make_database_with_value(value: float) -> bytes:
    return make_database({"T": [["elemId", "setN", "As1Ti"], [1, 1, value]]})


def test_report_run_is_appended_for_new_results_but_not_on_retry(spark, tmp_path):
    def run_report(*rows: dict):
        source = make_dataset(
            tmp_path / "in",
            result_rows=[{"elem_id": 1, "set_n": 1} | row for row in rows],
        )
        history_df = reports.append_report_runs(spark, source, tmp_path / "out")
        return history_df.filter("reinforcement_type = 'as1ti'").select(
            "run_no", "max_value"
        )

    assert_rows(run_report({"as1ti": 5.0}), [(1, 5), (2, 5)])
    for _ in range(2):
        assert_rows(
            run_report({"as1ti": 5.0}, {"as1ti": 99.0, "written_at": MARCH}),
            [(1, 5), (2, 5), (3, 99)],
        )


def test_withdrawn_databases_are_excluded_from_later_upserts(spark, tmp_path):
    values = {"a_draft.db": 99.0, "a_old.db": 50.0, "a.db": 5.0}
    rows = [
        {"elem_id": 1, "set_n": 1, "source_db": db, "as1ti": v, "written_at": MARCH}
        for db, v in values.items()
    ]
    source = make_dataset(tmp_path / "in", result_rows=rows)
    output = tmp_path / "out"
    for suffix in ("_draft.db", "_old.db"):
        reports.withdraw_source_databases(spark, source, output, suffix=suffix)
    merged_df = reports.merge_report_upsert(spark, source, output).filter(
        "reinforcement_type = 'as1ti'"
    )
    assert_rows(
        merged_df.select("max_value", "source_db", "outcome"), [(5, "a.db", "kept")]
    )


def test_rejected_rows_are_retained_across_runs(spark, tmp_path):
    for width in (350.0, 400.0, 400.0):
        rows = [
            {"elem_id": 1, "b1": 300.0},
            {"elem_id": 1, "b1": width, "written_at": MARCH},
        ]
        merged_df = elements.merge_element_registry(
            spark, make_dataset(tmp_path, element_rows=rows), tmp_path / "out"
        )
        assert_rows(merged_df.select("b1", "refused_rows"), [(300, 1)])
    assert_rows(
        Store(spark, tmp_path / "out").read("refused").select("b1"), [(350,), (400,)]
    )


def test_partially_copied_file_is_ingested_when_complete(spark, tmp_path):
    db_bytes = make_database_with_value(99.0)
    store = Store(spark, tmp_path / "out")
    copy_states = (
        (b"", [], ["no_tables"]),
        (db_bytes[:-9], [], ["unreadable_file"]),
        (db_bytes, [99], []),
    )
    for content, maxima, reasons in copy_states:
        source = make_dataset(
            tmp_path / "in", db_files=[{"file_name": "a.db", "content": content}]
        )
        assert_rows(
            databases.analyze_sources_resumable(spark, source, store.root).select(
                "max_value"
            ),
            zip(maxima),
        )
        assert_rows(store.read("skipped").select("reason"), zip(reasons))


def test_processed_file_with_newer_wal_is_reported_as_changed(spark, tmp_path):
    files = [
        {"file_name": name, "content": make_database_with_value(5.0)}
        for name in ("a.db", "b.db")
    ]
    for rows in (
        files,
        [*files, {"file_name": "a.db-wal", "content": b"", "modified_at": MARCH}],
    ):
        databases.analyze_sources_resumable(
            spark, make_dataset(tmp_path / "in", db_files=rows), tmp_path / "out"
        )
    assert_rows(
        Store(spark, tmp_path / "out").read("changed"), [("site", "a.db", MARCH)]
    )


def test_stream_ingests_rows_added_to_single_file_table(spark, tmp_path):
    for values in ([5.0], [5.0, 99.0]):
        rows = [{"elem_id": 1, "as1ti": value} for value in values]
        source = make_dataset(
            tmp_path / "in", result_rows=rows, element_rows=[{"elem_id": 1}]
        )
        assert_rows(
            streams.stream_envelope_wide(spark, source, tmp_path / "out").select(
                "as1ti"
            ),
            [values[-1:]],
        )


def test_stream_ingests_new_files_from_directory(spark, tmp_path):
    for count, value in ((1, 5.0), (2, 99.0), (2, 99.0)):
        source = make_folder(
            tmp_path / "in", {f"_run {count}.db": make_database_with_value(value)}
        )
        envelope_df = streams.stream_database_drop_folder(
            spark, source, tmp_path / "out [100%]"
        )
        assert_rows(envelope_df.select("file_count", "as1ti"), [(count, value)])


def test_stream_ingests_partially_copied_database_exactly_once_when_complete(
    spark, tmp_path
):
    db_bytes = make_database_with_value(99.0)
    store = Store(spark, tmp_path / "out")
    # The first two states simulate a copy in progress.
    copy_states = [
        (b"", [], ["no_tables"]),
        (db_bytes[:-9], [], ["unreadable_file"]),
        *[(db_bytes, [(1, 99)], [])] * 2,
    ]
    for mtime, (content, expected, reasons) in enumerate(copy_states, 1):
        source = make_folder(tmp_path / "in", {"a.db": content})
        os.utime(f"{source}/a.db", (mtime, mtime))
        envelope_df = streams.stream_database_drop_folder(spark, source, store.root)
        assert_rows(envelope_df.select("file_count", "as1ti"), expected)
        assert_rows(store.read("skipped").select("reason"), zip(reasons))
