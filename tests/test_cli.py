"""Tests for the command-line interface."""

from loadcrest.cli import main
from loadcrest.sinks.store import Store
from tests.support import assert_rows, make_folder, published_files


def test_runs_job_with_options_and_prints_output_path(spark, tmp_path, capsys):
    source = make_folder(tmp_path / "in", {"a.mac": b"MARK\n"})
    output = str(tmp_path / "out")
    options = [
        "--output",
        output,
        "--marker",
        "MARK",
        "--insert",
        "new\n",
        "--keep-result",
    ]
    assert main(["patch_text_files", source, *options]) == 0
    store = Store(spark, output)
    assert published_files(store, "patched") == {"a.mac": b"MARK\nnew\n"}
    assert_rows(store.read("result").select("status"), [("successful",)])
    assert store.folder("patched") in capsys.readouterr().out


def test_missing_folder_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["build_envelope_database", str(tmp_path / "missing")]) == 1
    assert "No such file or folder" in capsys.readouterr().err
