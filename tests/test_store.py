"""Tests for atomic output publishing and the shared working folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadcrest.errors import SharedFolderError
from loadcrest.runtime import paths
from loadcrest.runtime.shared import shared_folder
from loadcrest.sinks.store import Store, append, files, replace, upsert
from tests.support import assert_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key bigint, value string"
    ).coalesce(1)


def test_replace_and_append_are_visible_to_new_reader(spark, frame, tmp_path):
    store = Store(spark, tmp_path)
    for key in range(5):
        store.publish(
            latest=replace(frame((key, "x"))), history=append(frame((key, "x")))
        )
    assert_rows(Store(spark, tmp_path).read("latest"), [(4, "x")])
    assert_rows(
        Store(spark, tmp_path).read("history"), [(key, "x") for key in range(5)]
    )


def test_failed_write_publishes_no_changes(spark, frame, tmp_path):
    def failing_writer(_):
        raise OSError("disk full")

    Store(spark, tmp_path).publish(table=replace(frame((1, "old"))))
    with pytest.raises(OSError, match="disk full"):
        Store(spark, tmp_path).publish(
            "second", table=replace(frame((1, "new"))), folder=files(failing_writer)
        )
    store = Store(spark, tmp_path)
    assert_rows(store.read("table"), [(1, "old")])
    assert store.names() == ["table"] and not store.done("second")


def test_publish_is_idempotent_per_batch(spark, frame, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        Store(spark, tmp_path).publish(
            "batch", batch_id, table=append(frame((batch_id, "x")))
        )
    assert_rows(Store(spark, tmp_path).read("table"), [(0, "x"), (1, "x")])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_and_deletions_with_and_without_compaction(
    spark, frame, tmp_path, compact_after
):
    store = Store(spark, tmp_path, compact_after)
    store.publish(table=upsert(frame((1, "a"), (2, "a"), (2, "b"), (3, "a")), ["key"]))
    snapshot_df = store.read("table")
    store.publish(table=upsert(frame((2, "c"), (4, "c")), ["key"]))
    store.publish(
        table=upsert(frame((4, "d")), ["key"], retired=frame((3, ""), (4, "")))
    )
    assert_rows(store.read("table"), [(1, "a"), (2, "c"), (4, "d")])
    store.publish(table=upsert(frame((3, "e")), ["key"]))
    assert_rows(store.read("table"), [(1, "a"), (2, "c"), (3, "e"), (4, "d")])
    assert snapshot_df.count() == 4


def test_appends_are_compacted_and_empty_appends_are_skipped(spark, tmp_path):
    store = Store(spark, tmp_path, compact_after=3)
    part_counts = []
    for i in range(10):
        store.publish(table=append(spark.range(i, i + 1, numPartitions=1)))
        part_counts.append(
            len({Path(file).parent for file in store.read("table").inputFiles()})
        )
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    files_before = set(store.read("table").inputFiles())
    store.publish(table=append(spark.range(0)))
    assert set(store.read("table").inputFiles()) == files_before
    assert_rows(store.read("table"), zip(range(10)))


def test_stage_split_routes_rows_to_multiple_tables(spark, frame, tmp_path):
    store, key = Store(spark, tmp_path), F.col("key")
    low, high, empty = store.stage_split(
        frame((1, "a"), (2, "b"), (3, "c"), (None, "d")),
        low=(key <= 2, ["key", "value"]),
        high=(key >= 2, ["value"]),
        none=(key > 9, ["key"]),
    )
    assert_rows(store.read(low), [(1, "a"), (2, "b")])
    assert_rows(store.read(high), [("b",), ("c",)])
    assert store.read(empty).columns == ["key"] and store.read(empty).isEmpty()


def test_publish_preserves_existing_files(spark, frame, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "mine.txt").write_text("keep me")
    Store(spark, tmp_path).publish(table=replace(frame((1, "a"))))
    paths_before = set(tmp_path.rglob("*"))
    Store(spark, tmp_path).publish(table=replace(frame((2, "b"))))
    assert (tmp_path / "table" / "mine.txt").exists() and paths_before < set(
        tmp_path.rglob("*")
    )


def test_output_path_supports_special_characters(spark, frame, tmp_path):
    store = Store(spark, tmp_path / "run [1] {a,b} 100%*")
    store.publish(table=replace(frame((1, "a"))))
    assert_rows(store.read("table"), [(1, "a")])


def test_manifest_is_never_overwritten(spark, tmp_path):
    assert paths.create_small_file(spark, f"{tmp_path}/1.json", "first")
    assert not paths.create_small_file(spark, f"{tmp_path}/1.json", "second")
    assert paths.read_small_file(spark, f"{tmp_path}/1.json") == "first"


def test_outputs_default_to_configured_shared_folder(spark):
    assert Path(Store(spark).root.removeprefix("file:")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_when_not_configured():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SharedFolderError):
        shared_folder(cluster_session)
