"""Tests for range-partitioned keyed tables: upsert rewrites, lookup pruning and the catalog report table."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from loadcrest.plans.reports import merge_report_table
from loadcrest.sinks.key_ranges import range_number
from loadcrest.sinks.report_table import ReportTable
from loadcrest.sinks.store import Store, replace, upsert
from tests.support import assert_rows, make_dataset, settings


@pytest.fixture
def small_ranges(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16kb",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def get_input_folders(rows) -> set[Path]:
    return {Path(file).parent for file in rows.inputFiles()}


def values(spark, rows: list[tuple], columns: str):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS given({columns})"
    ).coalesce(1)


def test_range_lookup_by_full_key_or_key_prefix(spark):
    lower_bounds = ['{"a":"b","n":5}', '{"a":"b","n":9}', '{"a":"я","n":0}']
    key_schema = StructType.fromDDL("a string, n int")
    keys_df = values(spark, [("a", 7), ("b", 4), ("b", 5), ("b", 10), ("я", 0)], "a, n")
    prefix_schema = StructType(key_schema.fields[:1])
    range_columns = (
        range_number(lower_bounds, key_schema),
        range_number(lower_bounds, prefix_schema, False),
        range_number(lower_bounds, prefix_schema),
    )
    assert_rows(
        keys_df.select(*range_columns),
        [(0, 0, 0), (0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 2, 3)],
    )


def test_untouched_ranges_are_not_rewritten_over_forty_batches(
    spark, tmp_path, small_ranges
):
    def make_batch(start: int, end: int, batch_id: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS batch", "xxhash64(id) AS noise"
        )

    store = Store(spark, tmp_path)
    store.publish(table=upsert(make_batch(0, 20_000, 0), ["id"]))
    folders_before = get_input_folders(store.read("table"))
    affected_folders = get_input_folders(
        store.read("table", near=spark.range(5000, 7000))
    )
    assert 3 * len(affected_folders) < len(folders_before)
    for i in range(40):
        store.publish(
            table=upsert(make_batch(5000 + 50 * i, 5050 + 50 * i, i + 1), ["id"])
        )
    folders_after = get_input_folders(Store(spark, tmp_path).read("table"))
    assert (
        folders_before - affected_folders <= folders_after
        and affected_folders - folders_after
    )
    expected = (
        (key, (key - 4950) // 50 if 5000 <= key < 7000 else 0) for key in range(20_000)
    )
    assert_rows(store.read("table").select("id", "batch"), expected)


def test_sparse_changes_defer_range_compaction(spark, tmp_path, small_ranges):
    store = Store(spark, tmp_path, compact_after=1)
    df = spark.range(8000).selectExpr("id", "xxhash64(id) AS value")
    store.publish(table=upsert(df, ["id"]))
    folders_before = get_input_folders(store.read("table"))
    store.publish(
        table=upsert(spark.range(0, 8000, 2000).selectExpr("id", "0L AS value"), ["id"])
    )
    store.publish(table=upsert(df.filter("false"), ["id"], retired=spark.range(0, 2)))
    assert (
        folders_before < get_input_folders(store.read("table"))
        and store.read("table").count() == 7998
    )
    assert_rows(
        store.read("table").filter("value = 0").select("id"),
        [(2000,), (4000,), (6000,)],
    )


def test_random_upserts_with_duplicate_keys_match_reference_model(spark, tmp_path):
    store, rng, expected = Store(spark, tmp_path, compact_after=1), random.Random(4), []
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "600b",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        for batch_id, batch_size in enumerate([300, 3, 3, 2, 60, 1, 1]):
            rows = [
                (rng.choice("abя"), rng.randrange(20), batch_id)
                for _ in range(batch_size)
            ]
            deleted_keys = {
                (rng.choice("abя"), rng.randrange(20)) for _ in range(batch_size)
            }
            expected = [row for row in expected if row[:2] not in deleted_keys] + rows
            change = upsert(
                values(spark, rows, "a, n, batch"),
                ["a", "n"],
                values(spark, list(deleted_keys), "a, n"),
            )
            store.publish(table=change)
    assert_rows(store.read("table"), expected)
    pruned_df = store.read("table", near=spark.sql("SELECT 'b' AS a"))
    assert_rows(pruned_df.filter("a = 'b'"), [row for row in expected if row[0] == "b"])


def test_discards_only_superseded_folders_from_current_run(spark, tmp_path):
    Store(spark, tmp_path).publish(table=replace(spark.range(1)))
    store, (previous_run_folder,) = (
        Store(spark, tmp_path),
        (tmp_path / "table").iterdir(),
    )
    for count in (2, 3):
        store.publish(table=replace(spark.range(count)))
    store.discard_superseded()
    assert set((tmp_path / "table").iterdir()) == {
        previous_run_folder,
        Path(store.folder("table").removeprefix("file:")),
    }
    assert store.read("table").count() == 3


def test_catalog_merge_shuffles_only_incoming_batch(spark, tmp_path):
    def merge_maxima(*maxima: float):
        rows = [
            {"elem_id": 1, "set_n": n, "as1ti": value} for n, value in enumerate(maxima)
        ]
        source = make_dataset(tmp_path / "in", result_rows=rows)
        merge_report_table(
            spark, source, tmp_path / "out", table="tower_report", cutoff="2000-01-01"
        )
        return spark.sql(
            "SELECT max_value, source_set_n FROM tower_report WHERE reinforcement_type = 'as1ti'"
        )

    assert_rows(merge_maxima(5.0), [(5, 0)])
    assert_rows(merge_maxima(1.0, 9.0), [(9, 1)])
    assert_rows(merge_maxima(9.0), [(9, 1)])
    assert spark.table("tower_report_entries").count() == 13

    report = ReportTable(spark, "tower_report", f"{tmp_path}/out/entries", 8)
    batch_df = spark.range(9).selectExpr(
        "id AS element_id", "string(id) AS reinforcement_type", "1D AS max_value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = report.gains(batch_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("Range")
        and "Bucketed: true" in plan
    )
