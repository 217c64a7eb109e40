"""Tests for the corpus job CLI."""

import pyarrow.parquet as pq

from loadcrest.llm.__main__ import main
from tests.support import read_rows


def test_job_writes_complete_output(spark, small_data, tmp_path, capsys):
    main(["license_notices", small_data, str(tmp_path / "out")])
    written_ids = set(pq.read_table(tmp_path / "out")["doc_id"].to_pylist())
    assert written_ids == {row["doc_id"] for row in read_rows(small_data, "documents")}
    assert "coverage" in capsys.readouterr().out
