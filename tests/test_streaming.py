"""Streaming results must match batch results despite restarts, crashes, and duplicate or out-of-order files."""

import pytest
from pyspark.errors import StreamingQueryException

from loadcrest.plans import streams
from loadcrest.sinks.store import Store
from loadcrest.streaming import results
from loadcrest.streaming.sources import watch_table
from loadcrest.streaming.stored import build_element_index
from tests.models import databases
from tests.support import assert_rows, read_rows, settings, sql_result, write_rows

INPUT_TABLES = ("result_rows", "element_rows")
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_input_part(
    dataset: str, input_dir, table: str, part_index: int, rows: slice
) -> None:
    write_rows(
        input_dir / f"{table}.parquet" / f"part-{part_index}.parquet",
        table,
        read_rows(dataset, table)[rows],
    )


def run_with_interruptions(
    spark, monkeypatch, dataset, base_dir, job, streamed, static=()
):
    """Process the later rows first, crash after publishing, then restart with the earlier rows and some duplicates."""
    input_dir = base_dir / "in"
    output_dir = base_dir / "out"
    original_publish = Store.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("made-up crash")

    for table in static:
        write_input_part(dataset, input_dir, table, 0, slice(None))
    for table in streamed:
        write_input_part(dataset, input_dir, table, 0, slice(40, None))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patcher.setattr(Store, "publish", publish_and_crash)
        job(spark, input_dir, output_dir)
    for table in streamed:
        write_input_part(dataset, input_dir, table, 1, slice(60))
    return job(spark, input_dir, output_dir), Store(spark, output_dir)


@pytest.mark.parametrize(
    ("job", "streamed", "static"),
    [
        (streams.stream_envelope_wide, INPUT_TABLES[:1], INPUT_TABLES[1:]),
        (streams.stream_shell_sums, INPUT_TABLES[:1], INPUT_TABLES[1:]),
        (streams.stream_results_await_elements, INPUT_TABLES, ()),
        (streams.stream_daily_intake, INPUT_TABLES[:1], ()),
    ],
)
def test_interrupted_streams_match_reference_sql(
    spark, monkeypatch, awkward_data, tmp_path, job, streamed, static
):
    result_df, _ = run_with_interruptions(
        spark, monkeypatch, awkward_data, tmp_path, job, streamed, static
    )
    assert_rows(result_df, sql_result(awkward_data, job.__name__)[1])


def test_micro_batch_reads_only_matching_key_ranges_of_large_element_table(spark):
    sparse_ids_df = spark.range(-300, 300).selectExpr("shiftleft(id, 54) AS elem_id")
    with settings(spark, NO_BROADCAST):
        lookup_elements = build_element_index(
            spark.range(1, 100_000).toDF("elem_id").union(sparse_ids_df)
        )
    batch_df = spark.sql("SELECT explode(array(5L, 7L, NULL, 90000L)) AS elem_id")
    assert_rows(lookup_elements(batch_df), [(5,), (6,), (7,), (90_000,)])
    assert sparse_ids_df.exceptAll(lookup_elements(sparse_ids_df)).isEmpty()
    assert lookup_elements(batch_df.filter("false")).isEmpty()


def test_streaming_envelope_is_unchanged_with_broadcast_disabled(spark, awkward_data):
    with settings(spark, NO_BROADCAST):
        result_df = streams.stream_envelope_wide(spark, awkward_data)
    assert_rows(result_df, sql_result(awkward_data, "stream_envelope_wide")[1])


def test_streaming_report_quarantines_rows_with_null_keys(
    spark, monkeypatch, awkward_data, tmp_path
):
    result_df, store = run_with_interruptions(
        spark,
        monkeypatch,
        awkward_data,
        tmp_path,
        streams.stream_source_report,
        INPUT_TABLES[:1],
    )
    assert_rows(result_df, sql_result(awkward_data, "envelope_source_report")[1])
    null_key_rows = [
        row
        for row in read_rows(tmp_path / "in", "result_rows")
        if None in (row["elem_id"], row["set_n"])
    ]
    assert store.read("keyless_rows").count() == len(null_key_rows)


def test_each_conflict_emits_exactly_one_alert(
    spark, monkeypatch, awkward_data, tmp_path
):
    job = streams.stream_element_verification
    result_df, store = run_with_interruptions(
        spark, monkeypatch, awkward_data, tmp_path, job, INPUT_TABLES[1:]
    )
    _, expected = sql_result(awkward_data, job.__name__)
    assert_rows(result_df, expected)
    assert_rows(
        store.read("alerts").select("elem_id"),
        [row[:1] for row in expected if row[-1] == "conflict"],
    )


def test_databases_are_ingested_exactly_once(
    spark, monkeypatch, awkward_data, tmp_path
):
    job = streams.stream_database_drop_folder
    result_df, store = run_with_interruptions(
        spark, monkeypatch, awkward_data, tmp_path, job, ["db_files"]
    )
    assert_rows(result_df, databases.stream_database_drop_folder(awkward_data))
    unreadable = [
        row[:2]
        for row in databases.discover_source_files(awkward_data)
        if row[2] == "unreadable"
    ]
    assert_rows(
        store.read("skipped")
        .filter("reason = 'unreadable_file'")
        .select("folder", "file_name"),
        unreadable,
    )


def test_lines_are_staged_or_quarantined_exactly_once(
    spark, monkeypatch, awkward_data, tmp_path
):
    result_df, store = run_with_interruptions(
        spark,
        monkeypatch,
        awkward_data,
        tmp_path,
        streams.stream_csv_import,
        ["csv_files"],
    )
    _, expected = sql_result(awkward_data, "stream_csv_import")
    assert_rows(result_df, expected)
    assert store.read("staging").count() == sum(row[3] for row in expected)
    assert store.read("quarantine").count() == sum(row[4] for row in expected)


def test_element_status_transitions_from_pending_to_verified_to_conflict(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")
    for table in INPUT_TABLES:
        (tmp_path / table).mkdir()
    input_streams = [
        watch_table(spark, str(tmp_path / table), table) for table in INPUT_TABLES
    ]
    (query,) = results.track_results_and_elements(
        *input_streams, store, every="100 milliseconds"
    )
    steps = [
        ("result_rows", {"as1ti": 4.0}, ("pending", None)),
        ("element_rows", {"b1": 300.0}, ("verified", 4.0)),
        ("element_rows", {"b1": 350.0}, ("conflict", None)),
    ]
    try:
        for batch_id, (table, row, expected) in enumerate(steps):
            write_rows(tmp_path / f"{batch_id}.parquet", table, [row | {"elem_id": 1}])
            (tmp_path / table / f"{batch_id}.parquet").hardlink_to(
                tmp_path / f"{batch_id}.parquet"
            )
            while not store.done("envelope", batch_id):
                query.processAllAvailable()
            assert_rows(store.read("envelope").select("status", "as1ti"), [expected])
    finally:
        query.stop()
