"""Tests for streaming ingestion of semicolon-delimited files that are still being written."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from loadcrest.plans.streams import follow_csv_files, stream_csv_import
from loadcrest.sinks.store import Store
from loadcrest.streaming.files import track_csv_files, watch_csv_files
from loadcrest.streaming.runner import await_queries
from tests.models.semicolon import parse
from tests.support import assert_rows, make_folder, read_rows


def test_randomly_split_files_emit_each_line_once_when_complete(
    spark, awkward_data, tmp_path, small_pieces
):
    rng = random.Random(3)
    rows = [
        row
        for row in read_rows(awkward_data, "csv_files")
        if row["content"] is not None
    ]
    contents = {
        (row["folder"], row["file_name"]): row["content"].encode() for row in rows[::3]
    }
    offsets = {
        key: [*sorted(rng.choices(range(len(content) + 1), k=2)), len(content)]
        for key, content in contents.items()
    }
    for stage in range(3):
        files = {
            "/".join(key).lstrip("/"): content[: offsets[key][stage]]
            for key, content in contents.items()
        }
        markers = {f"{path}.done": b"" for path in files if stage == 2}
        lines_df = follow_csv_files(
            spark, make_folder(tmp_path / "in", files | markers), tmp_path / "out"
        )

    def get_expected_stage(key: tuple[str, str], line_no: int) -> int:
        return 1 + sum(
            contents[key][:offset].count(b"\n") < line_no for offset in offsets[key][:2]
        )

    parsed = {key: parse(*key, content.decode()) for key, content in contents.items()}
    expected = [
        (*key, line_no, line, line_no in file.kept, get_expected_stage(key, line_no))
        for key, file in parsed.items()
        for line_no, line in file.data.items()
        if line and file.db is not None
    ]
    assert {row[-2:] for row in expected} == {
        (is_valid, stage) for is_valid in (True, False) for stage in (1, 2, 3)
    }
    assert_rows(lines_df, expected)


def test_partial_line_is_deferred_and_truncated_or_rewritten_file_is_reloaded(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")

    def ingest_files(**files: bytes):
        source = make_folder(
            tmp_path / "in",
            {f"{name}_T.csv": content for name, content in files.items()},
        )
        return follow_csv_files(spark, source, store.root).selectExpr(
            "left(file_name, 1)", "line_no", "line_text"
        )

    # Deliberately corrupt: byte 0x98 is invalid in every supported encoding.
    cp1251_content = "x;y\n1;узел\n".encode("cp1251") + b"2;\x98\n"
    first_df = ingest_files(
        a=b"x;y\n1;2\n3;", b=b"x;y\n1;2\nbad\n", c=b"x;y\n1;2\n", d=cp1251_content
    )
    unchanged_rows = [("a", 2, "1;2"), ("d", 2, "1;узел"), ("d", 3, "2;\x98")]
    assert_rows(
        first_df, [*unchanged_rows, ("b", 2, "1;2"), ("b", 3, "bad"), ("c", 2, "1;2")]
    )
    second_df = ingest_files(a=b"x;y\n1;2\n3;4\n5", b=b"x\n7\n", c=b"x;y\n10;2\n3;4\n")
    assert_rows(
        second_df,
        [
            *unchanged_rows,
            ("a", 3, "3;4"),
            ("b", 2, "7"),
            ("c", 2, "10;2"),
            ("c", 3, "3;4"),
        ],
    )
    assert_rows(
        store.read("notices").select("file_name", "reason"),
        [("b_T.csv", "shorter"), ("c_T.csv", "rewritten")],
    )
    assert_rows(
        store.read("quarantine").select("file_name", "reason"),
        [("d_T.csv", "undecodable")],
    )
    assert_rows(
        store.read("totals").drop("folder"),
        [("a", 1, 2, 0), ("b", 1, 1, 0), ("c", 1, 2, 0), ("d", 1, 1, 1)],
    )


def test_import_resumes_partially_copied_file_after_crash(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path / "out")
    original_publish = Store.publish
    content = b"x;y\n1;2\n30;40\n5;6"

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("made-up crash")

    source = make_folder(
        tmp_path / "in", {"a_T.csv": content[:9], "a_U.csv": content[:12]}
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patcher.setattr(Store, "publish", publish_and_crash)
        stream_csv_import(spark, source, store.root)
    assert_rows(store.read("totals"), [("", "a", 2, 3, 1)])
    totals_df = stream_csv_import(
        spark,
        make_folder(tmp_path / "in", {"a_T.csv": content, "a_U.csv": content}),
        store.root,
    )
    assert_rows(totals_df, [("", "a", 2, 6, 0)])
    assert_rows(
        store.read("staging").select("line_no", "line_text"),
        [(2, "1;2"), (3, "30;40"), (4, "5;6")] * 2,
    )
    assert store.read("quarantine").isEmpty()


def test_range_compaction_preserves_ingested_lines(spark, tmp_path):
    store = Store(spark, tmp_path / "out", compact_after=1)
    content = b"x;y\n1;2\nbad\n30;40\n5;6"
    for length in (9, 16, len(content)):
        source = make_folder(tmp_path / "in", {"a_T.csv": content[:length]})
        await_queries(
            track_csv_files(watch_csv_files(store, source), store, waits=False)
        )
    assert_rows(
        store.read("staging").select("line_no", "line_text"),
        [(2, "1;2"), (4, "30;40"), (5, "5;6")],
    )
    assert_rows(store.read("quarantine").select("line_no", "line_text"), [(3, "bad")])
    assert_rows(store.read("totals"), [("", "a", 1, 3, 1)])


def test_empty_folder_returns_no_lines_and_missing_folder_raises(spark, tmp_path):
    assert follow_csv_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileNotFoundError):
        follow_csv_files(spark, tmp_path / "missing")
