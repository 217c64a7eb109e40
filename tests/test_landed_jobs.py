"""Tests for the stored output and idempotency of jobs that read landed rows."""

import pytest

from loadcrest.errors import ElementMismatchError, MissingColumnError
from loadcrest.operators.reports import build_custom_report
from loadcrest.plans import elements, envelopes, reports
from loadcrest.sinks.store import Store
from tests.support import (
    assert_rows,
    make_dataset,
    published_files,
    read_rows,
    sql_result,
)


def test_wide_envelope_quarantines_conflicts_and_orphans(spark, tmp_path):
    source = make_dataset(
        tmp_path / "in",
        element_rows=[
            {"elem_id": 1},
            {"elem_id": 2, "b1": 300},
            {"elem_id": 2, "b1": 350, "source_db": "b.db"},
        ],
        result_rows=[{"elem_id": elem_id, "as1ti": 4.0} for elem_id in (1, 2, 3, None)],
    )
    with pytest.raises(
        ElementMismatchError, match="Element 2 differs between 'a.db' and 'b.db'"
    ):
        envelopes.envelope_wide(spark, source, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()
    for _ in range(2):
        assert_rows(
            envelopes.envelope_wide(spark, source, tmp_path / "out").select(
                "elem_id", "as1ti"
            ),
            [(1, 4.0)],
        )
    store = Store(spark, tmp_path / "out")
    assert_rows(store.read("elements").select("elem_id"), [(1,)])
    assert_rows(store.read("conflicts"), [(2, "a.db", "b.db")])
    assert_rows(
        store.read("orphans").select("row_ord", "reason"),
        [(3, "unknown_element"), (4, "null_id")],
    )


def test_replacing_one_database_envelope_preserves_others(spark, tmp_path):
    def merge(name: str, *rows):
        results = [dict(zip(("source_db", "elem_id", "as1ti"), row)) for row in rows]
        merged_df = envelopes.merge_partial_envelopes(
            spark, make_dataset(tmp_path / name, result_rows=results), tmp_path / "out"
        )
        return merged_df.select("elem_id", "database_count", "as1ti")

    assert_rows(
        merge("all", ("a.db", 1, 9.0), ("a.db", 2, 1.0), ("b.db", 1, 5.0)),
        [(1, 2, 9.0), (2, 1, 1.0)],
    )
    assert_rows(merge("rerun", ("a.db", 1, 3.0)), [(1, 2, 5.0)])


def test_report_is_also_written_as_sorted_csv(spark, small_data, tmp_path):
    report_rows = sorted(
        reports.envelope_source_report(spark, small_data, tmp_path).collect()
    )
    store = Store(spark, tmp_path)
    parts = [
        content.decode().splitlines()
        for name, content in sorted(published_files(store, "report_csv").items())
        if name.endswith(".csv")
    ]
    assert {part[0] for part in parts} == {
        "Element_ID;Reinforcement_Type;Max_Value;Source_DB;Source_Table;Source_SetN"
    }
    assert [line for part in parts for line in part[1:]] == [
        ";".join(map(str, row)) for row in report_rows
    ]
    null_key_rows = [
        row
        for row in read_rows(small_data, "result_rows")
        if None in (row["elem_id"], row["set_n"])
    ]
    assert store.read("keyless_rows").count() == len(null_key_rows) > 0


@pytest.mark.parametrize(
    ("nulls", "expected"), [("zero", (0.0, "b", 2)), ("ignore", (-1.0, "a", 1))]
)
def test_custom_report_supports_arbitrary_column_names_and_both_null_policies(
    spark, nulls, expected
):
    df = spark.createDataFrame(
        [("E1", 1, "a", -1.0), ("E1", 2, "b", None)],
        ["bar id", "set.n", "run", "Usage, `pct`"],
    )
    assert_rows(
        build_custom_report(df, "bar id", "set.n", "run", ["Usage, `pct`"], nulls),
        [("E1", "Usage, `pct`", *expected)],
    )


def test_error_lists_missing_columns(spark, small_data):
    with pytest.raises(MissingColumnError, match="no column L_PARTKEY, setN;"):
        reports.envelope_report_custom_columns(
            spark, small_data, element="L_PARTKEY", load_set="setN"
        )


def test_report_upsert_is_idempotent_without_historical_rows(
    spark, awkward_data, tmp_path
):
    merged_rows = reports.merge_report_upsert(
        spark, awkward_data, tmp_path / "out"
    ).collect()
    assert {row.outcome for row in merged_rows} == {"inserted", "updated", "kept"}
    batch_rows = [
        row
        for row in read_rows(awkward_data, "result_rows")
        if row["written_at"].month >= 3
    ]
    rerun_df = reports.merge_report_upsert(
        spark,
        make_dataset(tmp_path / "batch", result_rows=batch_rows),
        tmp_path / "out",
    )
    assert_rows(rerun_df, [(*row[:6], row.max_value, "kept") for row in merged_rows])
    assert_rows(
        Store(spark, tmp_path / "out").read("report"), [row[:6] for row in merged_rows]
    )


def test_retried_runs_are_not_appended_twice(spark, awkward_data, tmp_path):
    reports.append_report_runs(spark, awkward_data, tmp_path)
    assert_rows(
        reports.append_report_runs(spark, awkward_data, tmp_path),
        sql_result(awkward_data, "append_report_runs")[1],
    )


def test_source_withdrawal_is_idempotent(spark, awkward_data, tmp_path):
    entries = reports.withdraw_source_databases(spark, awkward_data, tmp_path).collect()
    assert {row.outcome for row in entries} == {"kept", "replaced", "deleted"}
    remaining_rows = [row[:6] for row in entries if row.outcome != "deleted"]
    assert_rows(
        reports.withdraw_source_databases(spark, awkward_data, tmp_path),
        [(*row, row[2], "kept") for row in remaining_rows],
    )
    assert_rows(Store(spark, tmp_path).read("report"), remaining_rows)


def test_element_registry_merge_is_idempotent(spark, awkward_data, tmp_path):
    entries = elements.merge_element_registry(spark, awkward_data, tmp_path).collect()
    assert {row.outcome for row in entries} == {
        "conflict",
        "inserted",
        "confirmed",
        "untouched",
    }
    assert_rows(elements.merge_element_registry(spark, awkward_data, tmp_path), entries)
    store = Store(spark, tmp_path)
    assert store.read("registry").count() == len(entries)
    assert store.read("refused").count() == sum(row.refused_rows for row in entries)
