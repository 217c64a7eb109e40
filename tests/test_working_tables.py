"""Intermediate tables are deleted once the result is materialized, leaving the rest of the shared folder intact."""

from pathlib import Path

import pytest

from loadcrest.runtime.session import run_concurrently
from loadcrest.runtime.shared import checkpoint_to_parquet, materialize_with_cleanup
from tests.support import assert_rows


def count_tables(folder: Path) -> int:
    return len(list(folder.rglob("_SUCCESS")))


def test_nested_and_concurrent_steps_clean_up_intermediate_tables(
    spark, empty_shared_folder
):
    existing_df = checkpoint_to_parquet(spark.range(3))

    def double_ids():
        return checkpoint_to_parquet(existing_df.selectExpr("2 * id AS id"))

    def build_result():
        nested_df, sibling_df = run_concurrently(
            spark, lambda: materialize_with_cleanup(spark, double_ids), double_ids
        )
        assert count_tables(empty_shared_folder) == 3
        return nested_df.union(sibling_df)

    assert_rows(materialize_with_cleanup(spark, build_result), [(0,), (2,), (4,)] * 2)
    assert count_tables(empty_shared_folder) == 2 and existing_df.count() == 3


def test_failed_steps_are_cleaned_up_and_later_checkpoints_are_retained(
    spark, empty_shared_folder
):
    def checkpoint_and_crash():
        checkpoint_to_parquet(spark.range(3))
        raise RuntimeError("made-up crash")

    with pytest.raises(RuntimeError, match="made-up crash"):
        materialize_with_cleanup(spark, checkpoint_and_crash)
    assert not any(empty_shared_folder.iterdir())
    checkpoint_to_parquet(spark.range(3))
    assert [path.name.split("-")[0] for path in empty_shared_folder.iterdir()] == [
        "table"
    ]
